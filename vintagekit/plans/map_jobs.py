"""Jobs that build, slice and check the growth map.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame; ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.functions.counts import clamp_decimal, sum_clamped_agg
from vintagekit.operators.lookup import (
    drop_code,
    lookup,
    record_conflicts,
    unmatched,
    value_conflicts,
)
from vintagekit.operators.margins import (
    MAP_POINT,
    append_margin,
    margin_sum,
    subtotal_mismatches,
)
from vintagekit.operators.relational import delete_null
from vintagekit.plans.growth_map import (
    LOCATION_FIELDS,
    attach_locations,
    crosswalk_ids,
    NO_MATCH_SOURCE,
    clean_crosswalk,
    first_appearance_rows,
    growth_map,
    map_detail_rows,
    one_location_per_key,
    project_map_rows,
)
from vintagekit.plans.sql_text import (
    CLEAN_CROSSWALK_SQL,
    DATE_RELEASE_SQL,
    FIRST_APPEARANCE_ROWS_SQL,
    MAP_DETAIL_SQL,
    ONE_LOCATION_SQL,
    TOTAL_ROW_FILTER_SQL,
    clamp_sql,
    sum_sql,
)
from vintagekit.sources.tables import read_table

DEFAULT_AS_OF = "R2021Q4"


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "release_rows"),
        read_table(spark, tables_dir, "crosswalk_rows"),
        read_table(spark, tables_dir, "school_locations"),
    )


def _first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_appearance_rows(read_table(spark, tables_dir, "release_rows"))


# --- crosswalk and locations -------------------------------------------------

DELETE_NONMATCH_SOURCE_SQL = "SELECT * FROM crosswalk_rows WHERE source IS DISTINCT FROM '5'"


def delete_nonmatch_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows except those coded as having no match."""
    xw = read_table(spark, tables_dir, "crosswalk_rows")
    kept = drop_code(xw, "source", NO_MATCH_SOURCE)
    return kept.select("opeid", "opeid6", "ipedsmatch", "instnm", "source", "xwalk_year")


CROSSWALK_ONE_PER_KEY_SQL = CLEAN_CROSSWALK_SQL


def crosswalk_one_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned crosswalk with one location id (the smallest) per institution id."""
    return clean_crosswalk(read_table(spark, tables_dir, "crosswalk_rows"))


LOCATIONS_ONE_PER_KEY_SQL = ONE_LOCATION_SQL


def locations_one_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location file reduced to one record (the smallest) per location id."""
    return one_location_per_key(read_table(spark, tables_dir, "school_locations"))


CROSSWALK_CONFLICTS_SQL = """
SELECT opeid, count(*) AS n_rows, count(DISTINCT ipedsmatch) AS n_unitids, min(ipedsmatch) AS chosen_unitid
FROM crosswalk_rows WHERE source IS DISTINCT FROM '5'
GROUP BY opeid HAVING count(DISTINCT ipedsmatch) >= 2
"""


def crosswalk_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution ids the cleaned crosswalk maps to several location ids."""
    kept = drop_code(read_table(spark, tables_dir, "crosswalk_rows"), "source", NO_MATCH_SOURCE)
    c = value_conflicts(kept, "opeid", "ipedsmatch")
    return c.select("opeid", "n_rows", F.col("n_values").alias("n_unitids"), F.col("chosen").alias("chosen_unitid"))


LOCATION_CONFLICTS_SQL = """
WITH v AS (SELECT UNITID, NAME, STFIP, LAT, LON, count(*) AS n FROM school_locations GROUP BY ALL),
m AS (SELECT UNITID, sum(n) AS n_records, count(*) AS n_variants,
             min({'NAME': NAME, 'STFIP': STFIP, 'LAT': LAT, 'LON': LON}) AS c
      FROM v GROUP BY UNITID HAVING count(*) >= 2)
SELECT UNITID, CAST(n_records AS BIGINT) AS n_records, n_variants, c.NAME AS chosen_name, c.STFIP AS chosen_st,
       c.LAT AS chosen_lat, c.LON AS chosen_lon FROM m
"""


def location_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids with several differing records, and the record the map uses."""
    locs = read_table(spark, tables_dir, "school_locations")
    c = record_conflicts(locs, "UNITID", LOCATION_FIELDS)
    return c.select(
        "UNITID", F.col("n_records").cast("bigint").alias("n_records"), "n_variants",
        F.col("_chosen.f0").alias("chosen_name"), F.col("_chosen.f1").alias("chosen_st"),
        F.col("_chosen.f2").alias("chosen_lat"), F.col("_chosen.f3").alias("chosen_lon"),
    )


# --- lookups on first appearances ---------------------------------------------

CROSSWALK_LOOKUP_SQL = f"""
WITH fa AS ({FIRST_APPEARANCE_ROWS_SQL}), xw AS ({CLEAN_CROSSWALK_SQL})
SELECT fa.vintage, fa.institution, fa.degree_level, fa.grad_count, xw.unitid
FROM fa LEFT JOIN xw ON fa.institution = xw.opeid
"""


def crosswalk_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-appearance rows with their location id, NULL where untranslatable."""
    first = _first(spark, tables_dir)
    xw = clean_crosswalk(read_table(spark, tables_dir, "crosswalk_rows"))
    out = lookup(first, xw, "institution", "opeid", "left")
    return out.select("vintage", "institution", "degree_level", "grad_count", "unitid")


GEOCODE_LOOKUP_SQL = f"""
WITH cl AS ({CROSSWALK_LOOKUP_SQL}), loc AS ({ONE_LOCATION_SQL})
SELECT cl.*, loc.name, loc.st, loc.lat, loc.lon FROM cl LEFT JOIN loc ON cl.unitid = loc.UNITID
"""


def _geocoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, crosswalk, locations = _inputs(spark, tables_dir)
    first = first_appearance_rows(history)
    with_id = lookup(first, clean_crosswalk(crosswalk), "institution", "opeid", "left")
    return lookup(with_id, one_location_per_key(locations), "unitid", "UNITID", "left")


def geocode_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk-lookup rows with name, state and coordinates from one location record."""
    return _geocoded(spark, tables_dir).select(
        "vintage", "institution", "degree_level", "grad_count", "unitid", "name", "st", "lat", "lon")


DELETE_UNRESOLVED_SQL = f"""
SELECT vintage, institution, degree_level, grad_count, unitid, name FROM ({GEOCODE_LOOKUP_SQL})
WHERE unitid IS NOT NULL AND name IS NOT NULL
"""


def delete_unresolved_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up rows without those whose location id or name stayed NULL."""
    rows = delete_null(delete_null(_geocoded(spark, tables_dir), "unitid"), "name")
    return rows.select("vintage", "institution", "degree_level", "grad_count", "unitid", "name")


CROSSWALK_IDS_SQL = f"""
WITH fa AS ({FIRST_APPEARANCE_ROWS_SQL}), xw AS ({CLEAN_CROSSWALK_SQL})
SELECT fa.vintage, fa.institution, fa.degree_level, fa.grad_count,
       {DATE_RELEASE_SQL.replace("vintage", "fa.vintage")} AS date_release, xw.unitid
FROM fa JOIN xw ON fa.institution = xw.opeid
"""


def crosswalk_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First appearances translated to location ids; untranslatable rows dropped."""
    history, crosswalk, _ = _inputs(spark, tables_dir)
    out = crosswalk_ids(first_appearance_rows(history), crosswalk)
    return out.select("vintage", "institution", "degree_level", "grad_count", "date_release", "unitid")


ATTACH_LOCATIONS_SQL = f"""
WITH ci AS ({CROSSWALK_IDS_SQL}), loc AS ({ONE_LOCATION_SQL})
SELECT ci.*, loc.name, loc.st, loc.lat, loc.lon FROM ci JOIN loc ON ci.unitid = loc.UNITID
WHERE loc.name IS NOT NULL
"""


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, crosswalk, locations = _inputs(spark, tables_dir)
    return attach_locations(crosswalk_ids(first_appearance_rows(history), crosswalk), locations)


def attach_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translated first appearances with name, state and coordinates; misses dropped."""
    return _located(spark, tables_dir).select(
        "vintage", "institution", "degree_level", "grad_count", "date_release", "unitid",
        "name", "st", "lat", "lon")


PROJECT_RENAME_SQL = MAP_DETAIL_SQL


def project_rename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located first appearances shaped into the eight map columns."""
    return project_map_rows(_located(spark, tables_dir))


UNMATCHED_KEY_AUDIT_SQL = f"""
WITH fa AS ({FIRST_APPEARANCE_ROWS_SQL}), xw AS ({CLEAN_CROSSWALK_SQL}), loc AS ({ONE_LOCATION_SQL})
SELECT 'crosswalk' AS stage, fa.institution, CAST(NULL AS VARCHAR) AS unitid, count(*) AS n_rows
FROM fa WHERE fa.institution NOT IN (SELECT opeid FROM xw WHERE opeid IS NOT NULL) OR fa.institution IS NULL
GROUP BY fa.institution
UNION ALL
SELECT 'location', fa.institution, xw.unitid, count(*)
FROM fa JOIN xw ON fa.institution = xw.opeid LEFT JOIN loc ON xw.unitid = loc.UNITID
WHERE loc.name IS NULL GROUP BY fa.institution, xw.unitid
"""


def unmatched_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions lost at the crosswalk and at the location lookup, with rows lost."""
    history, crosswalk, locations = _inputs(spark, tables_dir)
    first = first_appearance_rows(history)
    xw = clean_crosswalk(crosswalk)
    lost_xw = unmatched(first, xw, "institution", "opeid").groupBy("institution").agg(
        F.count(F.lit(1)).alias("n_rows"))
    translated = lookup(first, xw, "institution", "opeid", "inner")
    located = lookup(translated, one_location_per_key(locations), "unitid", "UNITID", "left")
    lost_loc = located.filter(F.col("name").isNull()).groupBy("institution", "unitid").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return lost_xw.select(
        F.lit("crosswalk").alias("stage"), "institution", F.lit(None).cast("string").alias("unitid"), "n_rows",
    ).unionByName(lost_loc.select(F.lit("location").alias("stage"), "institution", "unitid", "n_rows"))


# --- margins and the map ------------------------------------------------------

MARGIN_SUM_SQL = f"""
SELECT opeid, date_release, name, st, lat, lon, {sum_sql("grad_count")} AS grad_count
FROM ({MAP_DETAIL_SQL}) GROUP BY ALL
"""


def margin_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per map point and release date, graduates summed across degree levels."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    return margin_sum(detail).select(*MAP_POINT, "grad_count")


GROWTH_MAP_SQL = f"""
WITH d AS ({MAP_DETAIL_SQL})
SELECT * FROM d
UNION ALL
SELECT opeid, {sum_sql("grad_count")} AS grad_count, date_release, '00' AS degree_level, name, st, lat, lon
FROM d GROUP BY opeid, date_release, name, st, lat, lon
"""
APPEND_MARGIN_ROWS_SQL = GROWTH_MAP_SQL


def append_margin_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map detail rows plus one '00' subtotal row per map point and date."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    return append_margin(detail, margin_sum(detail), "degree_level", "00")


def growth_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: first appearance, count and location per key, plus subtotal rows."""
    return growth_map(*_inputs(spark, tables_dir))


def growth_map_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The map as it looked when release ``as_of`` came out (releases up to it only).

    The release filter is a plain comparison on the partition/label column, so it
    is pushed into the Parquet scan (and prunes partitions of a stored history).
    """
    history, crosswalk, locations = _inputs(spark, tables_dir)
    return growth_map(history.filter(F.col("vintage") <= F.lit(as_of)), crosswalk, locations)


_AS_OF_DETAIL_SQL = MAP_DETAIL_SQL.replace(
    f"FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}",
    f"FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL} AND vintage <= '{DEFAULT_AS_OF}'",
)
GROWTH_MAP_AS_OF_SQL = f"""
WITH d AS ({_AS_OF_DETAIL_SQL})
SELECT * FROM d
UNION ALL
SELECT opeid, {sum_sql("grad_count")} AS grad_count, date_release, '00' AS degree_level, name, st, lat, lon
FROM d GROUP BY opeid, date_release, name, st, lat, lon
"""


def subtotal_consistency_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map points whose subtotal row differs from the sum of their detail rows."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    bad = subtotal_mismatches(detail, margin_sum(detail))
    return bad.select("opeid", "date_release", "detail_sum", "n_subtotals", "subtotal")


SUBTOTAL_CONSISTENCY_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS opeid, CAST(NULL AS VARCHAR) AS date_release, CAST(NULL AS BIGINT) AS detail_sum,
       CAST(NULL AS BIGINT) AS n_subtotals, CAST(NULL AS BIGINT) AS subtotal WHERE false
"""


# --- growth views --------------------------------------------------------------

PARTNER_GROWTH_TIMELINE_SQL = f"""
WITH d AS ({MAP_DETAIL_SQL}),
e AS (SELECT opeid, min(date_release) AS entry FROM d GROUP BY opeid),
dates AS (SELECT DISTINCT date_release FROM d WHERE date_release IS NOT NULL),
t AS (
  SELECT dates.date_release,
    (SELECT count(*) FROM e WHERE e.entry = dates.date_release) AS new_institutions,
    (SELECT count(*) FROM e WHERE e.entry <= dates.date_release) AS cumulative_institutions,
    (SELECT coalesce(sum(CAST(grad_count AS HUGEINT)), 0) FROM d WHERE d.date_release = dates.date_release) AS ng,
    (SELECT coalesce(sum(CAST(grad_count AS HUGEINT)), 0) FROM d WHERE d.date_release <= dates.date_release) AS cg
  FROM dates)
SELECT date_release, new_institutions, cumulative_institutions,
       {clamp_sql("ng")} AS new_grad_count, {clamp_sql("cg")} AS cumulative_grad_count
FROM t
"""


def partner_growth_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release date: institutions newly on the map, running total, graduates brought."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    return partner_growth_timeline(detail)


def partner_growth_timeline(detail: DataFrame) -> DataFrame:
    """Entry date per opeid is its smallest date; per date, new and running totals.

    Both inputs of the final window are one row per release date, a set bounded
    by the release-label format, so the unpartitioned running-total window is tiny.
    """
    entries = (
        detail.groupBy("opeid").agg(F.min("date_release").alias("entry"))
        .filter(F.col("entry").isNotNull())
        .groupBy(F.col("entry").alias("_entry")).agg(F.count(F.lit(1)).alias("_new"))
    )
    per_date = detail.filter(F.col("date_release").isNotNull()).groupBy("date_release").agg(
        F.sum(F.col("grad_count").cast("decimal(38,0)")).alias("_g"))
    t = per_date.join(entries, per_date["date_release"] == entries["_entry"], "left")
    t = t.withColumn("_new", F.coalesce(F.col("_new"), F.lit(0))).withColumn(
        "_g", F.coalesce(F.col("_g"), F.lit(0).cast("decimal(38,0)")))
    w = Window.orderBy("date_release").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.select(
        "date_release",
        F.col("_new").cast("bigint").alias("new_institutions"),
        F.sum("_new").over(w).cast("bigint").alias("cumulative_institutions"),
        clamp_decimal(F.col("_g")).alias("new_grad_count"),
        clamp_decimal(F.sum("_g").over(w)).alias("cumulative_grad_count"),
    )


NEW_PARTNERS_BY_STATE_SQL = f"""
WITH d AS ({MAP_DETAIL_SQL}),
e AS (SELECT opeid, min(st) AS st, min(date_release) AS entry FROM d GROUP BY opeid)
SELECT st, entry AS date_release, count(*) AS new_institutions FROM e WHERE entry IS NOT NULL GROUP BY ALL
"""


def new_partners_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions joining the map per state code and release date."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    entries = detail.groupBy("opeid", "st").agg(F.min("date_release").alias("date_release"))
    return entries.filter(F.col("date_release").isNotNull()).groupBy("st", "date_release").agg(
        F.count_distinct("opeid").alias("new_institutions"))


STATE_DEGREE_SUBTOTALS_SQL = f"""
SELECT st, degree_level, date_release, {sum_sql("grad_count")} AS grad_count, count(DISTINCT opeid) AS n_institutions
FROM ({MAP_DETAIL_SQL}) GROUP BY ALL
"""


def state_degree_subtotals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graduates and institutions on the map per state, degree level and release date."""
    detail = map_detail_rows(*_inputs(spark, tables_dir))
    return detail.groupBy("st", "degree_level", "date_release").agg(
        sum_clamped_agg("grad_count").alias("grad_count"),
        F.count_distinct("opeid").alias("n_institutions"),
    )


# --- coverage ---------------------------------------------------------------------

MAP_COVERAGE_SQL = f"""
WITH fa AS ({FIRST_APPEARANCE_ROWS_SQL}), xw AS ({CLEAN_CROSSWALK_SQL}), loc AS ({ONE_LOCATION_SQL}),
t AS (
  SELECT {DATE_RELEASE_SQL.replace("vintage", "fa.vintage")} AS date_release, fa.institution,
         CASE WHEN xw.unitid IS NULL THEN 'crosswalk' WHEN loc.name IS NULL THEN 'location' ELSE 'map' END AS stage
  FROM fa LEFT JOIN xw ON fa.institution = xw.opeid LEFT JOIN loc ON xw.unitid = loc.UNITID)
SELECT date_release, count(*) AS n_rows,
       count(*) FILTER (WHERE stage = 'map') AS n_on_map,
       count(*) FILTER (WHERE stage = 'crosswalk') AS n_lost_crosswalk,
       count(*) FILTER (WHERE stage = 'location') AS n_lost_location,
       count(DISTINCT institution) FILTER (WHERE stage = 'map') AS n_institutions_on_map
FROM t GROUP BY date_release
"""


def map_coverage(history: DataFrame, crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Per release date: first-appearance rows, and how many reach the map or are
    lost at the crosswalk or at the location lookup."""
    first = first_appearance_rows(history)
    with_id = lookup(first, clean_crosswalk(crosswalk), "institution", "opeid", "left")
    located = lookup(with_id, one_location_per_key(locations), "unitid", "UNITID", "left")
    stage = (F.when(F.col("unitid").isNull(), F.lit("crosswalk"))
             .when(F.col("name").isNull(), F.lit("location")).otherwise(F.lit("map")))
    t = located.withColumn("_stage", stage)
    return t.groupBy("date_release").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_stage") == "map", F.lit(1))).alias("n_on_map"),
        F.count(F.when(F.col("_stage") == "crosswalk", F.lit(1))).alias("n_lost_crosswalk"),
        F.count(F.when(F.col("_stage") == "location", F.lit(1))).alias("n_lost_location"),
        F.count_distinct(F.when(F.col("_stage") == "map", F.col("institution"))).alias("n_institutions_on_map"),
    )


def map_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each release date's first appearances the map can place."""
    return map_coverage(*_inputs(spark, tables_dir))
