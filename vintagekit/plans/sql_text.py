"""SQL text fragments shared by the result statements (DuckDB dialect).

The result statements state, in plain SQL over the stored tables, what several
jobs return.  They are written as aggregates plus joins, independently of the
window-based Spark plans, so the two forms check each other.
"""

from __future__ import annotations

LONG_MAX_SQL = "9223372036854775807"
LONG_MIN_SQL = "-9223372036854775808"

_WS = r"^[\t\n\x0B\f\r ]*"


def lenient_sql(col: str) -> str:
    """Lenient integer reading of a text column, as a DuckDB expression."""
    digits = f"regexp_extract({col}, '{_WS}[+-]?0*([0-9]+)', 1)"
    sign = f"regexp_extract({col}, '{_WS}([+-]?)[0-9]', 1)"
    return (
        f"CAST(CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN {digits} = '' THEN 0 "
        f"WHEN length({digits}) > 19 THEN CASE WHEN {sign} = '-' THEN {LONG_MIN_SQL} ELSE {LONG_MAX_SQL} END "
        f"ELSE greatest(least(CAST({sign} || {digits} AS HUGEINT), {LONG_MAX_SQL}), {LONG_MIN_SQL}) END AS BIGINT)"
    )


def clamped_sum_sql(*cols: str) -> str:
    """Sum of bigint expressions, NULL if any is NULL, clamped to 64 bits."""
    total = " + ".join(f"CAST({c} AS HUGEINT)" for c in cols)
    return clamp_sql(total)


def clamp_sql(expr: str) -> str:
    """Clamp a HUGEINT expression to 64 bits and cast it to BIGINT (NULL stays NULL;
    greatest/least skip NULL arguments)."""
    return (f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE "
            f"CAST(greatest(least({expr}, {LONG_MAX_SQL}), {LONG_MIN_SQL}) AS BIGINT) END")


def sum_sql(col: str) -> str:
    """Aggregate sum of a bigint column, clamped to 64 bits (NULL if all NULL)."""
    return clamp_sql(f"sum(CAST({col} AS HUGEINT))")


GRAD_COUNT_SQL = clamped_sum_sql(
    lenient_sql("y1_ipeds_count"), lenient_sql("y5_ipeds_count"), lenient_sql("y10_ipeds_count")
)

TOTAL_ROW_FILTER_SQL = "inst_level = 'I' AND grad_cohort = '0000' AND cipcode = '00'"

MONTH_SQL = (
    "CASE substr(vintage, 7) WHEN '1' THEN '01' WHEN '2' THEN '04' "
    "WHEN '3' THEN '07' WHEN '4' THEN '10' END"
)
DATE_RELEASE_SQL = f"(substr(vintage, 2, 4) || '-' || {MONTH_SQL})"

# Total rows of every release with the summed lenient count.
TOTAL_COUNTS_SQL = f"""
SELECT vintage, institution, degree_level, {GRAD_COUNT_SQL} AS grad_count
FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}
"""


def first_appearance_sql(counts_sql: str, keys: tuple[str, ...] = ("institution", "degree_level")) -> str:
    """First rows per key, zeros backfilled from the earliest non-zero release,
    zeros removed; written as aggregates joined back (NULL-safe on keys)."""
    k = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in keys)

    return f"""
WITH tc AS ({counts_sql}),
first AS (SELECT {k}, min(vintage) AS vintage FROM tc GROUP BY {k}),
nzv AS (SELECT {k}, min(vintage) AS vintage FROM tc WHERE grad_count <> 0 GROUP BY {k}),
donor AS (
  SELECT {", ".join("n." + c for c in keys)}, min(t.grad_count) AS donor
  FROM nzv n JOIN tc t ON {on("t", "n")} AND t.vintage = n.vintage
  WHERE t.grad_count <> 0 GROUP BY {", ".join("n." + c for c in keys)}),
fr AS (SELECT t.* FROM tc t JOIN first f ON {on("t", "f")} AND t.vintage = f.vintage),
bf AS (
  SELECT fr.vintage, {", ".join("fr." + c for c in keys)},
         CASE WHEN fr.grad_count = 0 THEN coalesce(d.donor, 0) ELSE fr.grad_count END AS grad_count
  FROM fr LEFT JOIN donor d ON {on("fr", "d")})
SELECT * FROM bf WHERE grad_count IS NULL OR grad_count <> 0
"""


FIRST_APPEARANCE_ROWS_SQL = first_appearance_sql(TOTAL_COUNTS_SQL)

CLEAN_CROSSWALK_SQL = """
SELECT opeid, min(ipedsmatch) AS unitid FROM crosswalk_rows
WHERE source IS DISTINCT FROM '5' GROUP BY opeid
"""

ONE_LOCATION_SQL = """
SELECT UNITID, min_rec.NAME AS name, min_rec.STFIP AS st, min_rec.LAT AS lat, min_rec.LON AS lon
FROM (SELECT UNITID, min({'NAME': NAME, 'STFIP': STFIP, 'LAT': LAT, 'LON': LON}) AS min_rec
      FROM school_locations GROUP BY UNITID)
"""

MAP_DETAIL_SQL = f"""
WITH fa AS ({FIRST_APPEARANCE_ROWS_SQL}),
xw AS ({CLEAN_CROSSWALK_SQL}),
loc AS ({ONE_LOCATION_SQL})
SELECT fa.institution AS opeid, fa.grad_count, {DATE_RELEASE_SQL.replace('vintage', 'fa.vintage')} AS date_release,
       fa.degree_level, loc.name, loc.st, loc.lat, loc.lon
FROM fa JOIN xw ON fa.institution = xw.opeid JOIN loc ON xw.unitid = loc.UNITID
WHERE loc.name IS NOT NULL
"""
