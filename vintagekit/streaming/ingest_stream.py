"""Continuous ingest of release files whose lines arrive as a stream.

Lines ``(source_file, line_no, line)`` arrive in any order and a file's lines may
span many micro-batches; its header (line 1) may come after its records.  Each
micro-batch, in a ``foreachBatch`` with exactly-once batch folders:

1. records the headers that arrived;
2. parses this batch's records whose file header is known by now, plus earlier
   waiting records whose header arrived in this very batch;
3. appends accepted rows (partitioned by release) and quarantined lines;
4. parks records whose header is still unknown as waiting.

Every record is therefore parsed exactly once - in the batch where both it and
its header are present - and a replayed batch rewrites its own folders only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vintagekit.operators.relational import broadcast_if_small
from vintagekit.plans.history_store import INGEST_COLUMNS
from vintagekit.sources import csv_lines as C
from vintagekit.streaming.batch_sink import BatchFolders, reused_batch, run_available

_S = T.StringType()
HEADER_SCHEMA = T.StructType([T.StructField("source_file", _S), T.StructField("header", T.ArrayType(_S))])
LINE_SCHEMA = T.StructType([T.StructField("source_file", _S), T.StructField("line_no", T.LongType()),
                            T.StructField("line", _S)])
ROW_SCHEMA = T.StructType(
    [T.StructField("vintage", _S), T.StructField("source_file", _S), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _S) for c in INGEST_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", _S), T.StructField("line_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()), T.StructField("n_expected", T.IntegerType()),
    T.StructField("reason", _S), T.StructField("line", _S)])


def release_ingest_stream(spark: SparkSession, lines: DataFrame, root: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Run the ingest over the ``lines`` stream: everything available now, or
    continuously every ``processing_time``."""
    headers = BatchFolders(spark, root, "headers", HEADER_SCHEMA)
    waiting = BatchFolders(spark, root, "waiting", LINE_SCHEMA)
    rows = BatchFolders(spark, root, "rows", ROW_SCHEMA)
    quarantine = BatchFolders(spark, root, "quarantine", QUARANTINE_SCHEMA)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        tokens = C.tokenize(df.select("source_file", "line_no", "line"))
        arrived = C.headers(tokens)
        headers.write(arrived, batch_id)
        known = headers.read(before=batch_id).select("source_file", "header").unionByName(arrived)
        # One row a file: broadcast, so that neither waiting nor arriving lines are shuffled.
        released = waiting.read(before=batch_id).select("source_file", "line_no", "line").join(
            broadcast_if_small(arrived.select("source_file")), "source_file", "left_semi")
        body = C.body_lines(tokens).unionByName(C.body_lines(C.tokenize(released)))
        recs = C.join_headers(body, known, INGEST_COLUMNS)
        rows.write(C.wide_rows(recs, INGEST_COLUMNS), batch_id, partition_by=("vintage",))
        quarantine.write(C.quarantined(recs), batch_id)
        parked = C.body_lines(tokens).join(broadcast_if_small(known.select("source_file")), "source_file", "left_anti")
        waiting.write(parked.select("source_file", "line_no", "line"), batch_id)

    return run_available(lines, f"{root}/_progress", reused_batch(on_batch), "append", processing_time)


def release_ingest_result(spark: SparkSession, root: str) -> DataFrame:
    """History rows ingested so far, one per accepted line."""
    return BatchFolders(spark, root, "rows", ROW_SCHEMA).read().drop("batch")


def release_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return BatchFolders(spark, root, "quarantine", QUARANTINE_SCHEMA).read().drop("batch")
