"""Validation and profiling jobs over the landed history, plus cheap approximate
views and a per-release sample for inspection.

Every audit is one or two hash aggregates with map-side partial aggregation, so
a release or institution holding a large share of rows is combined before the
shuffle.  ``*_SQL`` constants state the exact results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators.history import COUNT_COLUMNS
from vintagekit.operators.relational import TOTAL_ROW_CODES
from vintagekit.plans.growth_map import first_appearance_rows
from vintagekit.functions.release_label import release_year_month
from vintagekit.plans.sql_text import MONTH_SQL, TOTAL_ROW_FILTER_SQL
from vintagekit.sources.tables import read_table

DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 42
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def _is_total() -> F.Column:
    cond = None
    for name, code in TOTAL_ROW_CODES.items():
        c = F.col(name) == F.lit(code)
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


RELEASE_PROFILE_SQL = f"""
SELECT vintage, count(*) AS n_rows, count(DISTINCT institution) AS n_institutions,
       count(*) FILTER (WHERE {TOTAL_ROW_FILTER_SQL}) AS n_total_rows,
       count(*) FILTER (WHERE y1_ipeds_count IS NULL) AS n_null_y1,
       count(*) FILTER (WHERE y5_ipeds_count IS NULL) AS n_null_y5,
       count(*) FILTER (WHERE y10_ipeds_count IS NULL) AS n_null_y10,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM release_rows GROUP BY vintage
"""


def release_profile(history: DataFrame) -> DataFrame:
    """Per release: rows, institutions, total rows, missing count columns, ingest span."""
    return history.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("institution").alias("n_institutions"),
        F.count(F.when(_is_total(), F.lit(1))).alias("n_total_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_null_{c.split('_')[0]}") for c in COUNT_COLUMNS],
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def release_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-release row counts, institutions, total rows and missing count columns."""
    return release_profile(read_table(spark, tables_dir, "release_rows"))


COUNT_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT vintage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty,
       count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '[0-9]+')) AS n_unclean,
       count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]+')) AS n_clean
FROM release_rows GROUP BY vintage""" for c in COUNT_COLUMNS)


def count_value_audit(history: DataFrame, columns=COUNT_COLUMNS) -> DataFrame:
    """Per release and count column: NULL, empty, unclean (read leniently) and clean values.

    One aggregate per release computes all flags; the small result is unpivoted.
    """
    aggs = []
    for c in columns:
        v = F.col(c)
        clean = v.rlike(r"^[0-9]+\z")
        aggs += [
            F.count(F.when(v.isNull(), F.lit(1))).alias(f"{c}__n_null"),
            F.count(F.when(v == "", F.lit(1))).alias(f"{c}__n_empty"),
            F.count(F.when((v != "") & ~clean, F.lit(1))).alias(f"{c}__n_unclean"),
            F.count(F.when(clean, F.lit(1))).alias(f"{c}__n_clean"),
        ]
    wide = history.groupBy("vintage").agg(*aggs)
    per_col = [
        wide.select("vintage", F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{m}").alias(m) for m in ("n_null", "n_empty", "n_unclean", "n_clean")])
        for c in columns
    ]
    out = per_col[0]
    for d in per_col[1:]:
        out = out.unionByName(d)
    return out


def count_value_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty and not-plain-digit count values per release and column."""
    return count_value_audit(read_table(spark, tables_dir, "release_rows"))


DUPLICATE_ROW_AUDIT_SQL = f"""
WITH d AS (SELECT vintage, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM release_rows) GROUP BY vintage),
n AS (SELECT vintage, count(*) AS n_rows FROM release_rows GROUP BY vintage),
k AS (SELECT vintage, count(*) AS n_conflicting_keys FROM (
        SELECT vintage, institution, degree_level FROM release_rows WHERE {TOTAL_ROW_FILTER_SQL}
        GROUP BY ALL HAVING count(DISTINCT coalesce(y1_ipeds_count, chr(0) || 'null')) > 1) GROUP BY vintage)
SELECT n.vintage, n.n_rows, d.n_distinct_rows, n.n_rows - d.n_distinct_rows AS n_repeated_rows,
       coalesce(k.n_conflicting_keys, 0) AS n_conflicting_keys
FROM n JOIN d USING (vintage) LEFT JOIN k USING (vintage)
"""


def row_digest(df: DataFrame) -> list[F.Column]:
    """A 128-bit digest of every column of a row: two independently seeded 64-bit
    hashes plus a mask of which columns are NULL (hashing alone would not tell
    a NULL in one column from a NULL in another)."""
    cols = [F.col(c) for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return [F.xxhash64(nulls, *cols).alias("_h1"), F.xxhash64(F.lit("second"), nulls, *cols).alias("_h2")]


def duplicate_row_audit(history: DataFrame) -> DataFrame:
    """Per release: rows, distinct rows, repeated rows, keys with conflicting total counts.

    Distinct rows are counted over a 128-bit digest of each row instead of all of
    its columns, so the shuffle carries 24 bytes per row however wide the table
    is; two distinct rows are merged only on a 128-bit collision (odds around
    1e-15 even for 1e12 rows).
    """
    digested = history.select("vintage", *row_digest(history))
    per_row = digested.groupBy("vintage", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    rows = per_row.groupBy("vintage").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    totals = history.filter(_is_total())
    # Distinct y1 texts per key, NULL counted as a value of its own.
    per_key = totals.groupBy("vintage", "institution", "degree_level").agg(
        (F.count_distinct("y1_ipeds_count")
         + F.max(F.col("y1_ipeds_count").isNull().cast("int"))).alias("_values"))
    conflicts = per_key.filter(F.col("_values") > 1).groupBy("vintage").agg(
        F.count(F.lit(1)).alias("n_conflicting_keys"))
    out = rows.join(conflicts, "vintage", "left")
    return out.select(
        "vintage",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).cast("bigint").alias("n_repeated_rows"),
        F.coalesce("n_conflicting_keys", F.lit(0)).cast("bigint").alias("n_conflicting_keys"),
    )


def duplicate_row_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows and keys with conflicting total counts, per release."""
    return duplicate_row_audit(read_table(spark, tables_dir, "release_rows"))


def approx_distinct_institutions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct institutions per release from a HyperLogLog++ sketch."""
    h = read_table(spark, tables_dir, "release_rows")
    return h.groupBy("vintage").agg(
        F.approx_count_distinct("institution", DISTINCT_RSD).cast("double").alias("n_institutions_est"))


def approx_grad_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of first-appearance counts per degree level.

    ``percentile_approx`` with accuracy 10000 keeps the rank error below n/10000.
    """
    first = first_appearance_rows(read_table(spark, tables_dir, "release_rows"))
    known = first.filter(F.col("grad_count").isNotNull())
    return known.groupBy("degree_level").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("grad_count", 0.5, 10000).alias("p50"),
        F.percentile_approx("grad_count", 0.9, 10000).alias("p90"),
    )


def stratified_release_sample(history: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION,
                              seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction``, the same within
    every release.

    ``history`` is read from files.  A hash of the seed, the file and the row's place in
    it decides, so a seed gives the same rows however the files are split; there is no
    shuffle and no per-release count on the driver."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return history.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))


def stratified_release_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of history rows from every release, for quick inspection."""
    return stratified_release_sample(read_table(spark, tables_dir, "release_rows")).select(
        "vintage", "source_file", "institution", "degree_level", "inst_level", "grad_cohort", "cipcode",
        "y1_ipeds_count", "ingested_at")


# Days after the first day of a release's quarter beyond which a landing counts as late.
LATE_AFTER_DAYS = 150

INGEST_LATENESS_SQL = f"""
WITH g AS (
  SELECT vintage, institution, min(ingested_at) AS landed_at FROM release_rows GROUP BY vintage, institution),
d AS (
  SELECT vintage, institution,
         date_diff('day', make_date(CAST(substr(vintage, 2, 4) AS INTEGER),
                                    CAST(({MONTH_SQL}) AS INTEGER), 1),
                   CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM g)
SELECT vintage, count(*) AS n_groups, count(*) FILTER (WHERE days > {LATE_AFTER_DAYS}) AS n_late_groups,
       max(days) AS max_days_after_release
FROM d GROUP BY vintage
"""


def ingest_lateness(history: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per release: institution groups, how many landed more than ``late_after_days``
    after the release date (first day of its quarter, UTC), and the largest delay.

    Sizes how late a stream must accept rows, and shows which releases had late
    feeds.  One map-side combined aggregate per (release, institution).
    """
    landed = history.groupBy("vintage", "institution").agg(F.min("ingested_at").alias("_landed"))
    release_date = F.to_date(F.concat(release_year_month("vintage"), F.lit("-01")))
    landed_date = F.date_from_unix_date(F.floor(F.unix_micros("_landed") / 86_400_000_000).cast("int"))
    days = F.datediff(landed_date, release_date)
    return landed.withColumn("_days", days).groupBy("vintage").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count(F.when(F.col("_days") > late_after_days, F.lit(1))).alias("n_late_groups"),
        F.max("_days").alias("max_days_after_release"),
    )


def ingest_lateness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release, institution groups that landed long after the release date."""
    return ingest_lateness(read_table(spark, tables_dir, "release_rows"))
