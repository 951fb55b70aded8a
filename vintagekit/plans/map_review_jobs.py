"""Jobs around publishing the map: frames over time, points that can't be drawn,
what new release files would change, and how far the partnership reaches.

Each job takes a session and the folder holding the stored tables and returns a
lazy DataFrame; ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.functions.counts import clamp_decimal
from vintagekit.operators.lookup import lookup
from vintagekit.plans.growth_map import (
    MAP_COLUMNS,
    attach_locations,
    crosswalk_ids,
    first_appearance_rows,
    growth_map,
    map_detail_rows,
    one_location_per_key,
)
from vintagekit.plans.history_store import INGEST_COLUMNS
from vintagekit.plans.map_jobs import ATTACH_LOCATIONS_SQL, GROWTH_MAP_SQL
from vintagekit.plans.sql_text import MAP_DETAIL_SQL, ONE_LOCATION_SQL, clamp_sql
from vintagekit.plans.store_jobs import GROWTH_MAP_REFRESH_SQL
from vintagekit.sources import csv_lines as C
from vintagekit.sources.tables import read_table

PLACE = ("name", "st", "lat", "lon")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, t) for t in ("release_rows", "crosswalk_rows", "school_locations"))


# --- frames over time ---------------------------------------------------------------

MAP_FRAMES_SQL = f"""
WITH d AS ({MAP_DETAIL_SQL}),
f AS (SELECT DISTINCT date_release AS frame_date FROM d WHERE date_release IS NOT NULL),
t AS (
  SELECT f.frame_date, d.opeid, sum(CAST(d.grad_count AS HUGEINT)) AS g,
         min(d.date_release) = f.frame_date AS is_new, d.name, d.st, d.lat, d.lon
  FROM f JOIN d ON d.date_release <= f.frame_date
  GROUP BY f.frame_date, d.opeid, d.name, d.st, d.lat, d.lon)
SELECT frame_date, opeid, {clamp_sql("g")} AS grad_count, is_new, name, st, lat, lon FROM t
"""


def map_frames(detail: DataFrame) -> DataFrame:
    """Every institution on the map at each release date, with its graduates so far.

    An institution's running total changes only at its own dates, so each of its dates
    holds from there until the next one.  Only then are the frames between filled in.
    Frames are release dates, at most four a year, and may be broadcast.
    """
    dated = detail.filter(F.col("date_release").isNotNull())
    steps = dated.groupBy("opeid", *PLACE, "date_release").agg(F.sum(F.col("grad_count").cast("decimal(38,0)")).alias("_g"))
    order = Window.partitionBy("opeid").orderBy("date_release")
    so_far = F.sum("_g").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    steps = steps.select("opeid", *PLACE, "date_release", so_far.alias("_sum"),
                         F.lead("date_release").over(order).alias("_until"), (F.row_number().over(order) == 1).alias("_first"))
    frames = dated.select(F.col("date_release").alias("frame_date")).distinct()
    frame = F.col("frame_date")
    shown = steps.join(F.broadcast(frames), (frame >= F.col("date_release")) & (
        F.col("_until").isNull() | (frame < F.col("_until"))))
    return shown.select(
        "frame_date", "opeid", clamp_decimal(F.col("_sum")).alias("grad_count"),
        (F.col("_first") & (frame == F.col("date_release"))).alias("is_new"), *PLACE)


def map_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames for playing the map over time."""
    return map_frames(map_detail_rows(*_inputs(spark, tables_dir)))


# --- points that can't be drawn -------------------------------------------------------

# Plain decimal numbers from -90 to 90 and from -180 to 180, as text of any length.
_LATITUDE = r"\A-?0*([0-8]?[0-9](\.[0-9]+)?|90(\.0+)?)\z"
_LONGITUDE = r"\A-?0*((1[0-7][0-9]|[0-9]?[0-9])(\.[0-9]+)?|180(\.0+)?)\z"
_BLANK = r"\A[\t-\r\x{85}\p{Z}]*\z"

MAP_POINT_CHECK_SQL = f"""
WITH d AS ({MAP_DETAIL_SQL}),
p AS (
  SELECT opeid, 'point' AS problem FROM d
  WHERE NOT coalesce(regexp_full_match(lat, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lon, '-?[0-9]+(\\.[0-9]+)?')
                     AND abs(TRY_CAST(lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(lon AS DOUBLE)) <= 180, false)
  UNION ALL SELECT opeid, 'name' FROM d WHERE regexp_full_match(name, '[\\s\\p{{Z}}]*')
  UNION ALL SELECT opeid, 'count' FROM d WHERE grad_count IS NULL OR grad_count < 0
  UNION ALL SELECT opeid, 'date' FROM d WHERE date_release IS NULL)
SELECT opeid, problem, count(*) AS n_rows FROM p GROUP BY opeid, problem
"""


def map_point_check(detail: DataFrame) -> DataFrame:
    """Per institution and problem, the map rows that can't be drawn properly.

    ``point``: no plain decimal coordinates within range; ``name``: blank; ``count``:
    unknown or negative; ``date``: unknown.  A row may have several problems.
    """
    drawable = F.coalesce(F.col("lat").rlike(_LATITUDE) & F.col("lon").rlike(_LONGITUDE), F.lit(False))
    problems = F.array(
        F.when(~drawable, F.lit("point")),
        F.when(F.col("name").isNull() | F.col("name").rlike(_BLANK), F.lit("name")),
        F.when(F.col("grad_count").isNull() | (F.col("grad_count") < 0), F.lit("count")),
        F.when(F.col("date_release").isNull(), F.lit("date")),
    )
    found = detail.select("opeid", F.explode(F.array_compact(problems)).alias("problem"))
    return found.groupBy("opeid", "problem").agg(F.count(F.lit(1)).alias("n_rows"))


def map_point_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions to mend before the map is published."""
    return map_point_check(map_detail_rows(*_inputs(spark, tables_dir)))


# --- what new files would change --------------------------------------------------------

_KEYS_SQL = ", ".join(MAP_COLUMNS)
MAP_REFRESH_DIFF_SQL = f"""
SELECT {_KEYS_SQL}, count(*) FILTER (WHERE NOT is_new) AS n_before, count(*) FILTER (WHERE is_new) AS n_after
FROM (SELECT {_KEYS_SQL}, false AS is_new FROM ({GROWTH_MAP_SQL})
      UNION ALL SELECT {_KEYS_SQL}, true FROM ({GROWTH_MAP_REFRESH_SQL}))
GROUP BY {_KEYS_SQL} HAVING count(*) FILTER (WHERE NOT is_new) <> count(*) FILTER (WHERE is_new)
"""


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur a different number of times in two tables, with both numbers.

    One aggregate over both tables, so rows that repeat are combined before the shuffle.
    """
    both = before.select("*", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select("*", F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    counts = both.groupBy(*before.columns).agg(F.sum("_b").alias("n_before"), F.sum("_a").alias("n_after"))
    return counts.filter(F.col("n_before") != F.col("n_after"))


def map_refresh_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What newly published release files would change on the map, for review.

    Nothing is loaded: the files' rows are only added to the history for this comparison.
    """
    history, crosswalk, locations = _inputs(spark, tables_dir)
    lines = read_table(spark, tables_dir, "release_lines").join(
        history.select("source_file").distinct(), "source_file", "left_anti")
    new_rows = C.wide_rows(C.records(C.tokenize(lines), INGEST_COLUMNS), INGEST_COLUMNS, keep=("source_file",))
    later = history.unionByName(new_rows, allowMissingColumns=True)
    return changed_rows(growth_map(history, crosswalk, locations), growth_map(later, crosswalk, locations))


# --- reach by state ----------------------------------------------------------------------

STATE_PARTNER_SHARE_SQL = f"""
WITH loc AS ({ONE_LOCATION_SQL}), p AS (SELECT DISTINCT unitid FROM ({ATTACH_LOCATIONS_SQL}))
SELECT loc.st, count(*) AS n_institutions, count(p.unitid) AS n_partners, count(p.unitid) / count(*) AS share
FROM loc LEFT JOIN p ON loc.UNITID = p.unitid GROUP BY loc.st
"""


def state_partner_share(history: DataFrame, crosswalk: DataFrame, locations: DataFrame) -> DataFrame:
    """Per state code: located institutions, those on the map, and their share."""
    located = attach_locations(crosswalk_ids(first_appearance_rows(history), crosswalk), locations)
    partners = located.select("unitid").distinct().withColumn("_partner", F.lit(1))
    known = lookup(one_location_per_key(locations).select("UNITID", "st"), partners, "UNITID", "unitid")
    counts = known.groupBy("st").agg(F.count(F.lit(1)).alias("n_institutions"), F.count("_partner").alias("n_partners"))
    return counts.withColumn("share", F.col("n_partners") / F.col("n_institutions"))


def state_partner_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the partnership reaches in each state."""
    return state_partner_share(*_inputs(spark, tables_dir))
