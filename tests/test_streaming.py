"""Streams end equal to their batch results, also when stopped and restarted."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintagekit.operators.history import first_appearance, total_counts_long
from vintagekit.session import fresh_dir
from vintagekit.sources import csv_lines as C
from vintagekit.sources.tables import read_table
from vintagekit.streaming import history_streams as HS
from vintagekit.streaming.batch_sink import STATE_PARTITIONS
from vintagekit.streaming.ingest_stream import release_ingest_result, release_ingest_stream


def _land(df, folder, parts):
    """Write each part of ``df`` as its own arrival in the landing folder."""
    for p in parts:
        df.filter(p).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_restart_equals_batch(spark, sf001):
    lines = read_table(spark, sf001, "release_lines")
    folder = fresh_dir(spark, "lines-landing")
    root = fresh_dir(spark, "ingest-stream")
    bucket = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(4))
    # Headers land last, so every record waits for its header first.
    _land(lines, folder, [(bucket == 0) & (F.col("line_no") > 1), (bucket == 1) & (F.col("line_no") > 1)])
    release_ingest_stream(spark, _stream(spark, folder, lines.schema), root)
    _land(lines, folder, [(bucket >= 2) & (F.col("line_no") > 1), F.col("line_no") == 1])
    release_ingest_stream(spark, _stream(spark, folder, lines.schema), root)
    cols = ["vintage", "source_file", "line_no", "institution", "y1_ipeds_count", "label_institution"]
    want = C.wide_rows(C.records(C.tokenize(lines)), ["institution", "y1_ipeds_count", "label_institution"])
    assert _bag(release_ingest_result(spark, root), cols) == _bag(want, cols)


def test_history_streams_restart_equal_batch(spark, sf001):
    rows = read_table(spark, sf001, "release_rows")
    folder = fresh_dir(spark, "rows-landing")
    roots = {n: fresh_dir(spark, n) for n in ("fa", "ev", "pr")}
    t = F.unix_micros("ingested_at")
    cut1, cut2 = rows.select(F.percentile_approx(t, [0.3, 0.7]).alias("q")).first()["q"]

    def run():
        s = _stream(spark, folder, rows.schema)
        HS.first_appearance_stream(spark, s, roots["fa"])
        HS.new_partner_events_stream(spark, _stream(spark, folder, rows.schema), roots["ev"])
        HS.rows_per_release_stream(spark, _stream(spark, folder, rows.schema), roots["pr"])

    _land(rows, folder, [t <= cut1, (t > cut1) & (t <= cut2)])
    run()
    _land(rows, folder, [t > cut2])
    run()
    fa_cols = ["vintage", "institution", "degree_level", "grad_count", "date_release"]
    want_fa = first_appearance(total_counts_long(rows), date_parts=False)
    assert _bag(HS.first_appearance_result(spark, roots["fa"]), fa_cols) == _bag(want_fa, fa_cols)
    events = HS.new_partner_events_result(spark, roots["ev"])
    assert events.count() == events.select("institution", "degree_level").distinct().count()
    assert events.count() == total_counts_long(rows).select("institution", "degree_level").distinct().count()
    per = {(r.vintage, r.ingest_date): (r.n_rows, r.n_institutions)
           for r in HS.rows_per_release_result(spark, roots["pr"]).collect()}
    want = rows.groupBy("vintage", HS.utc_date(F.col("ingested_at")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("institution").alias("i"))
    assert per == {(r.vintage, r.d): (r.n, r.i) for r in want.collect()}


def test_compaction_keeps_latest_values(spark):
    from pyspark.sql import types as T

    from vintagekit.streaming.batch_sink import BatchFolders

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    folders = BatchFolders(spark, fresh_dir(spark, "compact-test"), "state", schema)
    # Made-up updates: key a changes twice, b once, c appears after the snapshot.
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("a", 3)]]
    for i, rows in enumerate(batches[:2]):
        folders.write(spark.createDataFrame(rows, schema), i)
    before = dict(folders.latest(["k"]).collect())
    folders.compact(["k"], 1)
    assert dict(folders.latest(["k"]).collect()) == before == {"a": 2, "b": 1}
    for i, rows in enumerate(batches[2:], start=2):
        folders.write(spark.createDataFrame(rows, schema), i)
    assert dict(folders.latest(["k"]).collect()) == {"a": 3, "b": 1, "c": 5}


def test_continuous_trigger_runs_until_stopped(spark, sf001):
    rows = read_table(spark, sf001, "release_rows")
    folder = fresh_dir(spark, "rows-continuous")
    rows.write.parquet(folder)
    root = fresh_dir(spark, "continuous")
    q = HS.rows_per_release_stream(spark, _stream(spark, folder, rows.schema), root, processing_time="1 second")
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    total = HS.rows_per_release_result(spark, root).agg(F.sum("n_rows")).first()[0]
    assert total == rows.count()


@pytest.mark.parametrize("start, table", [
    (HS.landed_file_watch_stream, "landed_files"),
    (HS.first_appearance_stream, "release_rows"),
    (HS.rows_per_release_stream, "release_rows"),
])
def test_state_pieces_do_not_grow_with_the_session_partitions(spark, sf001, start, table):
    rows = read_table(spark, sf001, table)
    folder = fresh_dir(spark, "state-pieces-landing")
    rows.write.parquet(folder)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        query = start(spark, _stream(spark, folder, rows.schema), fresh_dir(spark, "state-pieces"), state_partitions=5)
        assert spark.conf.get(name) == "40"
        default = start(spark, _stream(spark, folder, rows.schema), fresh_dir(spark, "state-pieces"))
    finally:
        spark.conf.set(name, before)
    pieces = [q.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] for q in (query, default)]
    assert pieces == [5, STATE_PARTITIONS]
