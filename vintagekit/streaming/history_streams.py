"""Structured Streaming jobs over the release history as it lands.

The input is a streaming DataFrame of ``release_rows``-shaped rows (for example
``spark.readStream.schema(...).parquet(landing_folder)``).  Each job runs its
stateful part with built-in streaming operators or a ``foreachBatch`` that
keeps its state in exactly-once batch folders (see ``batch_sink``), so a query
stopped at any point and restarted from its checkpoint ends with the same
result.  No watermark is used: rows of old releases are never discarded for
lateness.  Built-in aggregations keep their state in ``state_partitions`` pieces; raise
it for very large states (see ``run_available``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vintagekit.operators.history import KEYS, first_appearance_collapsed, total_counts_long
from vintagekit.operators.relational import TOTAL_ROW_CODES, keep_codes
from vintagekit.streaming.batch_sink import STATE_PARTITIONS, BatchFolders, reused_batch, run_available

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()
# Every this many micro-batches, a stream's latest-value state is compacted.
COMPACT_EVERY = 3


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def utc_date(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


# --- rows per release and landing day --------------------------------------------

ROWS_PER_DAY_SCHEMA = _schema(("vintage", _S), ("ingest_date", T.DateType()), ("institution", _S), ("n_rows", _L))


def rows_per_release_stream(spark: SparkSession, rows: DataFrame, root: str,
                            processing_time: str | None = None,
                            state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Running row counts per (release, landing day, institution), all late rows counted."""
    folders = BatchFolders(spark, root, "per_institution", ROWS_PER_DAY_SCHEMA)
    agg = rows.groupBy("vintage", utc_date(F.col("ingested_at")).alias("ingest_date"), "institution").agg(
        F.count(F.lit(1)).alias("n_rows"))
    keys = ["vintage", "ingest_date", "institution"]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        folders.write(df, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            folders.compact(keys, batch_id)

    return run_available(agg, f"{root}/_progress", on_batch, "update", processing_time, state_partitions)


def rows_per_release_result(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct institutions per (release, landing day) so far."""
    latest = BatchFolders(spark, root, "per_institution", ROWS_PER_DAY_SCHEMA).latest(
        ["vintage", "ingest_date", "institution"])
    return latest.groupBy("vintage", "ingest_date").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("institution").alias("n_institutions"))


# --- new partner events -----------------------------------------------------------

EVENT_SCHEMA = _schema(("institution", _S), ("degree_level", _S), ("first_ingested_at", _TS), ("vintage", _S))


def new_partner_events_stream(spark: SparkSession, rows: DataFrame, root: str,
                              processing_time: str | None = None) -> StreamingQuery:
    """Emit one event per (institution, degree level) the first time its total rows arrive.

    The event log is the state.  A batch adds keys that earlier batches don't have, and
    keys whose rows landed before the time known so far, as files may arrive out of
    order; ``new_partner_events_result`` takes the earliest of each key.  A replayed
    batch rewrites the same rows.
    """
    events = BatchFolders(spark, root, "events", EVENT_SCHEMA)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        first = F.struct(F.col("ingested_at").alias("t"), F.col("vintage").alias("v"))
        cand = df.groupBy(*KEYS).agg(F.min(first).alias("_f"))
        known = F.struct(F.col("first_ingested_at").alias("t"), F.col("vintage").alias("v"))
        seen = events.read(before=batch_id).groupBy(*KEYS).agg(F.min(known).alias("_seen"))
        new = cand.join(seen, list(KEYS), "left").where("_seen is null or _f < _seen").select(
            *KEYS, F.col("_f.t").alias("first_ingested_at"), F.col("_f.v").alias("vintage"))
        events.write(new, batch_id)

    # Only what an event needs reaches the batches, which read it once.
    totals = keep_codes(rows, TOTAL_ROW_CODES).select(*KEYS, "ingested_at", "vintage")
    return run_available(totals, f"{root}/_progress", on_batch, "append", processing_time)


def new_partner_events_result(spark: SparkSession, root: str) -> DataFrame:
    """One event per key: when its first total row landed, and of which release."""
    first = F.struct(F.col("first_ingested_at").alias("t"), F.col("vintage").alias("v"))
    log = BatchFolders(spark, root, "events", EVENT_SCHEMA).read()
    return log.groupBy(*KEYS).agg(F.min(first).alias("_f")).select(
        *KEYS, F.col("_f.t").alias("first_ingested_at"), F.col("_f.v").alias("vintage"))


# --- first appearance kept up to date ---------------------------------------------

COLLAPSED_SCHEMA = _schema(("vintage", _S), ("institution", _S), ("degree_level", _S), ("grad_count", _L),
                           ("_n", _L))
PUBLISHED_SCHEMA = _schema(("vintage", _S), ("institution", _S), ("degree_level", _S), ("grad_count", _L),
                           ("date_release", _S))


def first_appearance_stream(spark: SparkSession, rows: DataFrame, root: str,
                            processing_time: str | None = None,
                            state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep first appearances current as history rows arrive, late rows included.

    Streaming state: the running copy count of each distinct ``(release, key,
    count)`` of total rows (a built-in streaming aggregation, update mode).  Each
    batch also publishes the current first-appearance rows of the keys it
    touched to a change log.
    """
    collapsed = BatchFolders(spark, root, "collapsed", COLLAPSED_SCHEMA)
    changes = BatchFolders(spark, root, "changes", PUBLISHED_SCHEMA)
    counts = total_counts_long(rows)
    agg = counts.groupBy("vintage", *KEYS, "grad_count").agg(F.count(F.lit(1)).alias("_n"))

    state_keys = ["vintage", *KEYS, "grad_count"]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        collapsed.write(df, batch_id)
        touched = df.select(*KEYS).distinct()
        state = collapsed.latest(state_keys).join(touched, list(KEYS), "left_semi")
        changes.write(first_appearance_collapsed(state, date_parts=False), batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            collapsed.compact(state_keys, batch_id)

    return run_available(agg, f"{root}/_progress", reused_batch(on_batch), "update", processing_time, state_partitions)


def first_appearance_result(spark: SparkSession, root: str) -> DataFrame:
    """Current first appearances from the streaming state."""
    state = BatchFolders(spark, root, "collapsed", COLLAPSED_SCHEMA).latest(["vintage", *KEYS, "grad_count"])
    return first_appearance_collapsed(state, date_parts=False).select(
        "vintage", *KEYS, "grad_count", "date_release")


# --- landing area watch -----------------------------------------------------------

WATCH_SCHEMA = _schema(("file_name", _S), ("path", _S), ("modified_at", _TS), ("n_copies", _L))


def landed_file_watch_stream(spark: SparkSession, files: DataFrame, root: str,
                             processing_time: str | None = None,
                             state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Per file name, the complete copy to load (latest change, ties to the smallest path)."""
    folders = BatchFolders(spark, root, "latest_copy", WATCH_SCHEMA)
    complete = files.filter((F.col("size_bytes") > 0) & ~F.col("file_name").rlike(r"\.(part|tmp)\z"))
    latest = F.struct((-F.unix_micros("modified_at")).alias("k"), F.col("path").alias("p"),
                      F.col("modified_at").alias("t"))
    agg = complete.groupBy("file_name").agg(F.min(latest).alias("_l"), F.count(F.lit(1)).alias("n_copies"))
    out = agg.select("file_name", F.col("_l.p").alias("path"), F.col("_l.t").alias("modified_at"), "n_copies")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        folders.write(df, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            folders.compact(["file_name"], batch_id)

    return run_available(out, f"{root}/_progress", on_batch, "update", processing_time, state_partitions)


def landed_file_watch_result(spark: SparkSession, root: str) -> DataFrame:
    return BatchFolders(spark, root, "latest_copy", WATCH_SCHEMA).latest(["file_name"])
