"""Results that must not depend on how rows are split over files and partitions."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from vintagekit.operators.sorting import placed_by_range, with_sorted_position
from vintagekit.plans.audit_jobs import stratified_release_sample
from vintagekit.session import fresh_dir
from vintagekit.sources.csv_lines import split_fields
from vintagekit.streaming.history_streams import new_partner_events_result, new_partner_events_stream


def test_positions_are_exact_on_many_rows(spark):
    n = 1_000_000
    rows = spark.range(n, numPartitions=7).select(
        (F.xxhash64("id") % 1000).alias("k"), F.col("id"), F.concat(F.lit("x"), "id").alias("other"))
    placed = with_sorted_position(rows, ["k", "id"])
    found = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (n, 1, n)


def test_a_very_common_key_spreads_over_tasks(spark):
    """Half of the rows are equal in all columns."""
    n = 200_000
    rows = spark.range(n, numPartitions=5).select(F.when(F.col("id") % 2 == 0, F.lit(70_001)).otherwise(F.col("id")).alias("k"))
    sizes = [r["count"] for r in placed_by_range(rows, ["k"], 8).groupBy("_pid").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * n / 8
    found = with_sorted_position(rows, ["k"]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, n + 1))
    assert [r.k for r in found] == sorted(r.k for r in found)


def test_sample_is_the_same_for_any_split(spark, sf001):
    path = f"{sf001}/release_rows.parquet"
    target = fresh_dir(spark, "sample")
    spark.read.parquet(path).repartition(3).write.parquet(target)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    draw = lambda: sorted(map(str, stratified_release_sample(spark.read.parquet(target), fraction=0.1).collect()))
    whole = draw()
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        assert draw() == whole and whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_quoted_fields_match_python_csv(spark):
    """Made-up lines: text behind a closing quote, and a very long quoted field."""
    lines = ['a,"b"c,d', '"x ""y"" z",,"p,q"r', '"' + "long, " * 20_000 + '",end', '""', '"a""b"']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()
    assert [r[0] for r in got] == list(csv.reader(lines))


def test_event_has_the_earliest_landing_of_files_in_any_order(spark):
    """Made-up rows: the file read first holds the later landing."""
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "events")
    for day in ("2025-05-02", "2025-05-01", "2025-05-03"):
        spark.createDataFrame([("R2025Q1", "00000100", "05", "I", "0000", "00", day)],
                              "vintage string, institution string, degree_level string, inst_level string, grad_cohort string, "
                              "cipcode string, day string").withColumn("ingested_at", F.to_timestamp("day")).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(spark.read.parquet(landing).schema).option("maxFilesPerTrigger", 1).parquet(landing)
        new_partner_events_stream(spark, stream, root)
    (event,) = new_partner_events_result(spark, root).collect()
    assert str(event.first_ingested_at) == "2025-05-01 00:00:00"
