"""Jobs over the landed release history (``release_rows``).

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL
over the same tables (registered as views under their own names); the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.functions.counts import lenient_long
from vintagekit.functions.release_label import (
    quarter_start_month,
    release_quarter,
    release_year,
    release_year_month,
)
from vintagekit.operators import history as H
from vintagekit.operators.relational import (
    TOTAL_ROW_CODES,
    delete_zero,
    keep_codes,
    keep_nonzero,
)
from vintagekit.operators.sorting import with_sorted_position
from vintagekit.plans.sql_text import (
    DATE_RELEASE_SQL,
    FIRST_APPEARANCE_ROWS_SQL,
    GRAD_COUNT_SQL,
    MONTH_SQL,
    TOTAL_COUNTS_SQL,
    TOTAL_ROW_FILTER_SQL,
    clamp_sql,
    first_appearance_sql,
    lenient_sql,
    sum_sql,
)
from vintagekit.sources.tables import read_table

KEYS = list(H.KEYS)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "release_rows")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.total_counts_long(_history(spark, tables_dir))


# --- total rows and counts -------------------------------------------------

FILTER_TOTAL_ROWS_SQL = f"""
SELECT vintage, institution, degree_level, y1_ipeds_count, y5_ipeds_count, y10_ipeds_count
FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}
"""


def filter_total_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-institution, all-cohort, all-program rows, exact text match."""
    rows = keep_codes(_history(spark, tables_dir), TOTAL_ROW_CODES)
    return rows.select("vintage", "institution", "degree_level",
                       "y1_ipeds_count", "y5_ipeds_count", "y10_ipeds_count")


TOTAL_COUNTS_LONG_SQL = TOTAL_COUNTS_SQL


def total_counts_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per total row of every release with its three counts summed."""
    return _counts(spark, tables_dir)


LENIENT_INT_CAST_SQL = f"""
WITH t AS (
  SELECT y1_ipeds_count AS text FROM release_rows
  UNION SELECT y5_ipeds_count FROM release_rows
  UNION SELECT y10_ipeds_count FROM release_rows)
SELECT text, {lenient_sql("text")} AS value FROM t
"""


def lenient_int_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct count text (NULL once) with its lenient integer value."""
    h = _history(spark, tables_dir)
    texts = h.select(F.explode(F.array("y1_ipeds_count", "y5_ipeds_count", "y10_ipeds_count")).alias("text"))
    distinct = texts.distinct()
    return distinct.select("text", lenient_long("text").alias("value"))


SUM_COUNT_COLUMNS_SQL = f"""
SELECT vintage, institution, degree_level,
       {lenient_sql("y1_ipeds_count")} AS y1, {lenient_sql("y5_ipeds_count")} AS y5,
       {lenient_sql("y10_ipeds_count")} AS y10, {GRAD_COUNT_SQL} AS grad_count
FROM release_rows
"""


def sum_count_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with its three counts read leniently and their clamped sum."""
    h = H.with_count_parts(_history(spark, tables_dir))
    return h.select("vintage", "institution", "degree_level", "y1", "y5", "y10", "grad_count")


FILTER_NONZERO_SQL = f"SELECT * FROM ({TOTAL_COUNTS_SQL}) WHERE grad_count <> 0"


def filter_nonzero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total-count rows whose count is known and not zero: backfill candidates."""
    return keep_nonzero(_counts(spark, tables_dir))


DERIVE_COLUMNS_SQL = f"""
SELECT vintage, institution, degree_level, {GRAD_COUNT_SQL} AS grad_count,
       substr(vintage, 2, 4) AS year, substr(vintage, 7) AS quarter, {MONTH_SQL} AS month,
       {DATE_RELEASE_SQL} AS date_release
FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}
"""


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows with grad_count and the year, quarter, month and date of the release."""
    return H.with_release_date(_counts(spark, tables_dir), parts=True)


def sort_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long counts ordered by release, institution, degree level, with 1-based positions."""
    counts = _counts(spark, tables_dir)
    ranked = with_sorted_position(counts, ["vintage", "institution", "degree_level"], "position")
    return ranked.select("position", "vintage", "institution", "degree_level", "grad_count")


# --- release labels ----------------------------------------------------------

SPLIT_RELEASE_LABEL_SQL = """
SELECT DISTINCT vintage, substr(vintage, 2, 4) AS year, substr(vintage, 7) AS quarter FROM release_rows
"""


def split_release_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct release label with its year and quarter text."""
    labels = _history(spark, tables_dir).select("vintage").distinct()
    return labels.select("vintage", release_year("vintage").alias("year"), release_quarter("vintage").alias("quarter"))


QUARTER_START_MONTH_SQL = f"""
SELECT DISTINCT substr(vintage, 7) AS quarter, {MONTH_SQL} AS month FROM release_rows
"""


def quarter_start_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct quarter text with the two-digit month its quarter starts in."""
    quarters = _history(spark, tables_dir).select(release_quarter("vintage").alias("quarter")).distinct()
    return quarters.select("quarter", quarter_start_month("quarter").alias("month"))


RELEASE_YEAR_MONTH_SQL = f"SELECT DISTINCT vintage, {DATE_RELEASE_SQL} AS date_release FROM release_rows"


def release_year_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct release label dated as yyyy-mm of its quarter's first month."""
    labels = _history(spark, tables_dir).select("vintage").distinct()
    return labels.select("vintage", release_year_month("vintage").alias("date_release"))


# --- earliest releases and first appearance ---------------------------------

EARLIEST_RELEASE_SQL = f"""
SELECT institution, degree_level, min(vintage) AS vintage FROM ({TOTAL_COUNTS_SQL}) GROUP BY 1, 2
"""


def earliest_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest release label per institution and degree level."""
    return H.earliest_release(_counts(spark, tables_dir))


EARLIEST_NONZERO_RELEASE_SQL = f"""
SELECT institution, degree_level, min(vintage) AS vintage FROM ({TOTAL_COUNTS_SQL})
WHERE grad_count <> 0 GROUP BY 1, 2
"""


def earliest_nonzero_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest release label per key among known, non-zero counts."""
    return H.earliest_nonzero_release(_counts(spark, tables_dir))


FIRST_RELEASE_ROWS_SQL = f"""
WITH tc AS ({TOTAL_COUNTS_SQL}),
f AS (SELECT institution, degree_level, min(vintage) AS vintage FROM tc GROUP BY 1, 2)
SELECT tc.vintage, tc.institution, tc.degree_level, tc.grad_count FROM tc JOIN f
  ON tc.institution = f.institution AND tc.degree_level = f.degree_level AND tc.vintage = f.vintage
"""


def first_release_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total row of each key in its first release, ties kept."""
    return H.first_release_rows(_counts(spark, tables_dir))


FIRST_NONZERO_ROWS_SQL = f"""
WITH tc AS ({TOTAL_COUNTS_SQL}),
f AS (SELECT institution, degree_level, min(vintage) AS vintage FROM tc WHERE grad_count <> 0 GROUP BY 1, 2)
SELECT tc.vintage, tc.institution, tc.degree_level, tc.grad_count FROM tc JOIN f
  ON tc.institution = f.institution AND tc.degree_level = f.degree_level AND tc.vintage = f.vintage
"""


def first_nonzero_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total row of each key in its earliest release with a non-zero count."""
    return H.first_nonzero_rows(_counts(spark, tables_dir))


BACKFILL_ZERO_COUNTS_SQL = f"""
WITH fr AS ({FIRST_RELEASE_ROWS_SQL}),
dn AS ({FIRST_NONZERO_ROWS_SQL}),
d AS (SELECT institution, degree_level, min(grad_count) AS donor FROM dn WHERE grad_count <> 0 GROUP BY 1, 2)
SELECT fr.vintage, fr.institution, fr.degree_level,
       CASE WHEN fr.grad_count = 0 THEN coalesce(d.donor, 0) ELSE fr.grad_count END AS grad_count
FROM fr LEFT JOIN d ON fr.institution = d.institution AND fr.degree_level = d.degree_level
"""


def backfill_zero_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-release rows with zero counts replaced by the earliest non-zero donor."""
    counts = _counts(spark, tables_dir)
    return H.backfill_zero_counts(H.first_release_rows(counts), H.first_nonzero_rows(counts))


DELETE_ZERO_COUNTS_SQL = f"SELECT * FROM ({BACKFILL_ZERO_COUNTS_SQL}) WHERE grad_count IS NULL OR grad_count <> 0"


def delete_zero_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled first rows without exact zeros (unknown counts stay)."""
    counts = _counts(spark, tables_dir)
    filled = H.backfill_zero_counts(H.first_release_rows(counts), H.first_nonzero_rows(counts))
    return delete_zero(filled)


FIRST_APPEARANCE_SQL = f"""
SELECT vintage, institution, degree_level, grad_count, substr(vintage, 2, 4) AS year,
       substr(vintage, 7) AS quarter, {MONTH_SQL} AS month, {DATE_RELEASE_SQL} AS date_release
FROM ({FIRST_APPEARANCE_ROWS_SQL})
"""


def first_appearance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and count with which each institution and degree level first appeared."""
    return H.first_appearance(_counts(spark, tables_dir), date_parts=True)


_BY_PROGRAM_COUNTS_SQL = f"""
SELECT vintage, institution, degree_level, cipcode, {GRAD_COUNT_SQL} AS grad_count
FROM release_rows WHERE inst_level = 'I' AND grad_cohort = '0000'
"""
FIRST_APPEARANCE_BY_PROGRAM_SQL = f"""
SELECT vintage, institution, degree_level, cipcode, grad_count, {DATE_RELEASE_SQL} AS date_release
FROM ({first_appearance_sql(_BY_PROGRAM_COUNTS_SQL, ("institution", "degree_level", "cipcode"))})
"""


def first_appearance_by_program_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First appearance per institution, degree level and program (any cipcode)."""
    keys = ("institution", "degree_level", "cipcode")
    counts = H.total_counts_long(_history(spark, tables_dir), keys=keys,
                                 codes={"inst_level": "I", "grad_cohort": "0000"})
    fa = H.first_appearance(counts, keys=keys, date_parts=False)
    return fa.select("vintage", *keys, "grad_count", "date_release")


BACKFILL_AUDIT_SQL = f"""
WITH tc AS ({TOTAL_COUNTS_SQL}),
f AS (SELECT institution, degree_level, min(vintage) AS first_vintage FROM tc GROUP BY 1, 2),
z AS (SELECT DISTINCT f.* FROM f JOIN tc ON tc.institution = f.institution
        AND tc.degree_level = f.degree_level AND tc.vintage = f.first_vintage AND tc.grad_count = 0),
nz AS (SELECT institution, degree_level, min(vintage) AS donor_vintage FROM tc WHERE grad_count <> 0 GROUP BY 1, 2),
dc AS (SELECT nz.*, (SELECT min(grad_count) FROM tc WHERE tc.institution = nz.institution
        AND tc.degree_level = nz.degree_level AND tc.vintage = nz.donor_vintage AND tc.grad_count <> 0) AS donor_count
       FROM nz)
SELECT z.institution, z.degree_level, z.first_vintage, dc.donor_vintage, dc.donor_count,
       CASE WHEN dc.donor_vintage IS NULL THEN 'dropped' ELSE 'backfilled' END AS outcome
FROM z LEFT JOIN dc ON z.institution = dc.institution AND z.degree_level = dc.degree_level
"""


def backfill_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose first-release count was zero: donor release and count, or dropped."""
    return H.backfill_audit(_counts(spark, tables_dir))


# --- release-to-release views ------------------------------------------------

LATEST_RELEASE_COUNTS_SQL = f"""
WITH tc AS ({TOTAL_COUNTS_SQL}),
l AS (SELECT institution, degree_level, max(vintage) AS vintage FROM tc GROUP BY 1, 2)
SELECT tc.vintage, tc.institution, tc.degree_level, tc.grad_count,
       {DATE_RELEASE_SQL.replace("vintage", "tc.vintage")} AS date_release
FROM tc JOIN l ON tc.institution = l.institution AND tc.degree_level = l.degree_level AND tc.vintage = l.vintage
"""


def latest_release_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total row of each key in its most recent release, dated."""
    rows = H.latest_release_rows(_counts(spark, tables_dir))
    return H.with_release_date(rows, parts=False)


COUNT_CHANGE_BETWEEN_RELEASES_SQL = f"""
WITH g AS (SELECT institution, degree_level, vintage, {sum_sql("grad_count")} AS grad_count
           FROM ({TOTAL_COUNTS_SQL}) GROUP BY 1, 2, 3),
p AS (SELECT a.institution, a.degree_level, a.vintage, max(b.vintage) AS prev_vintage
      FROM g a LEFT JOIN g b ON a.institution = b.institution AND a.degree_level = b.degree_level
        AND b.vintage < a.vintage GROUP BY 1, 2, 3)
SELECT g.institution, g.degree_level, g.vintage, g.grad_count, p.prev_vintage,
       pg.grad_count AS prev_grad_count,
       {clamp_sql("CAST(g.grad_count AS HUGEINT) - pg.grad_count")} AS delta
FROM g JOIN p ON g.institution = p.institution AND g.degree_level = p.degree_level AND g.vintage = p.vintage
LEFT JOIN g pg ON pg.institution = g.institution AND pg.degree_level = g.degree_level AND pg.vintage = p.prev_vintage
"""


def count_change_between_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and release: summed count, the previous release's count and the change."""
    return H.count_changes(_counts(spark, tables_dir))


KEY_PRESENCE_GAPS_SQL = f"""
WITH tc AS ({TOTAL_COUNTS_SQL}),
r AS (SELECT vintage, row_number() OVER (ORDER BY vintage) AS idx FROM (SELECT DISTINCT vintage FROM release_rows)),
k AS (SELECT institution, degree_level, min(vintage) AS first_vintage, max(vintage) AS last_vintage,
             count(DISTINCT vintage) AS n_present FROM tc GROUP BY 1, 2)
SELECT k.institution, k.degree_level, k.first_vintage, k.last_vintage, k.n_present,
       (rl.idx - rf.idx + 1) - k.n_present AS n_missing
FROM k JOIN r rf ON rf.vintage = k.first_vintage JOIN r rl ON rl.vintage = k.last_vintage
"""


def key_presence_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: first and last release, releases present, and releases missed between."""
    h = _history(spark, tables_dir)
    return H.key_presence_gaps(H.total_counts_long(h), h.select("vintage"))


RELEASE_KEY_DIFF_SQL = f"""
WITH p AS (SELECT DISTINCT vintage, institution, degree_level FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}),
r AS (SELECT vintage, lag(vintage) OVER (ORDER BY vintage) AS prev FROM (SELECT DISTINCT vintage FROM release_rows)),
cur AS (SELECT r.vintage, p.institution, p.degree_level FROM r JOIN p ON p.vintage = r.vintage WHERE r.prev IS NOT NULL),
prv AS (SELECT r.vintage, p.institution, p.degree_level FROM r JOIN p ON p.vintage = r.prev)
SELECT vintage, institution, degree_level, 'added' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
UNION ALL
SELECT vintage, institution, degree_level, 'dropped' FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur)
"""


def release_key_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys added or dropped between each release and the one before it."""
    h = _history(spark, tables_dir)
    presence = keep_codes(h, TOTAL_ROW_CODES).select("vintage", *KEYS)
    return H.release_key_diff(presence, h.select("vintage"))


INSTITUTION_RELEASE_SUMMARY_SQL = f"""
SELECT institution, count(DISTINCT vintage) AS n_releases, min(vintage) AS first_vintage,
       max(vintage) AS last_vintage, count(*) AS n_rows,
       count(*) FILTER (WHERE {TOTAL_ROW_FILTER_SQL}) AS n_total_rows,
       count(DISTINCT degree_level) FILTER (WHERE {TOTAL_ROW_FILTER_SQL}) AS n_degree_levels
FROM release_rows GROUP BY institution
"""


def institution_release_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per institution: releases present, first and last, rows and total rows, degree levels."""
    h = _history(spark, tables_dir)
    is_total = (F.col("inst_level") == "I") & (F.col("grad_cohort") == "0000") & (F.col("cipcode") == "00")
    return h.groupBy("institution").agg(
        F.count_distinct("vintage").alias("n_releases"),
        F.min("vintage").alias("first_vintage"),
        F.max("vintage").alias("last_vintage"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_total, F.lit(1))).alias("n_total_rows"),
        F.count_distinct(F.when(is_total, F.col("degree_level"))).alias("n_degree_levels"),
    )


