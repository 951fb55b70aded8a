"""Exactly-once folder sink for ``foreachBatch``, and a run-to-completion helper.

Each micro-batch writes its output to ``<root>/<name>/batch=<id>`` with the
overwrite save mode.  A batch replayed after a failure (same id, same input, as
Structured Streaming guarantees for replayable sources) rewrites the same
folder, so no row is written twice.  Stream progress lives in a checkpoint
folder under the same shared root, so a restarted query resumes after the last
committed batch.

Readers take, per key, the row of the highest batch id ("latest value") or all
rows ("append log"), always with an explicit schema so batch ids and partition
values stay as written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vintagekit.sources.tables import read_or_empty

#: Pieces in which a stream keeps the state of a built-in aggregation.
STATE_PARTITIONS = 16


class BatchFolders:
    """Per-batch output folders of one named result under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        writer = df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """All rows with their ``batch`` id; only batches ``< before`` when given."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
        df = read_or_empty(self.spark, self.path, schema)
        return df if before is None else df.filter(F.col("batch") < before)

    def _snapshots(self) -> DataFrame:
        schema = T.StructType(list(self.schema.fields) + [T.StructField("upto", T.LongType())])
        return read_or_empty(self.spark, f"{self.path}_snapshot", schema)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Per key, the row written by the highest batch id.

        Reads the newest snapshot (see ``compact``) plus the batch folders after
        it, so the work does not grow with the number of batches.
        """
        snaps = self._snapshots()
        row = snaps.select(F.max("upto").alias("u")).first()
        upto = row["u"] if row is not None else None
        rows = self.read()
        if upto is not None:
            base = snaps.filter(F.col("upto") == upto).drop("upto").withColumn("batch", F.lit(upto))
            rows = base.unionByName(rows.filter(F.col("batch") > upto))
        w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
        return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch")

    def compact(self, keys: Sequence[str], batch_id: int) -> None:
        """Write the latest value per key up to ``batch_id`` as a snapshot.

        Written to its own ``upto=<batch_id>`` folder with overwrite, so a
        replayed batch rewrites the same snapshot; older snapshots and folders
        stay readable but are no longer scanned.
        """
        snap = self.latest(keys).select(*[f.name for f in self.schema.fields])
        snap.write.mode("overwrite").parquet(f"{self.path}_snapshot/upto={batch_id}")


def reused_batch(on_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` handler that reads its batch more than once: the
    batch is persisted for the handler's duration, so each read does not rerun
    the micro-batch (source scan and stateful operators)."""

    def handler(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            on_batch(df, batch_id)
        finally:
            df.unpersist()

    return handler


@contextmanager
def _at_most_partitions(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Queries started inside deal rows to at most ``most`` shuffle partitions."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    if most is not None and int(before) > most:
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(stream: DataFrame, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update", processing_time: str | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Run a stream through ``on_batch`` with its progress kept in ``checkpoint``.

    By default everything available now is processed, batch by batch, and the
    call returns when done (the ``availableNow`` trigger honours source rate
    limits such as ``maxFilesPerTrigger``).  With ``processing_time`` (for example
    ``"1 minute"``) the query keeps running on that schedule and is returned at
    once; stop it with ``query.stop()`` and restart from the same checkpoint.

    ``state_partitions`` bounds the partitions of a stream that keeps state.  In every
    micro-batch each of them writes files of its own, also without new rows, and reports
    figures on all of them to the driver, which so grow with the square of their number.
    The first run of a checkpoint fixes it; steps inside ``on_batch`` that read stored
    tables keep the session's own number.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    trigger = {"availableNow": True} if processing_time is None else {"processingTime": processing_time}
    with _at_most_partitions(stream.sparkSession, state_partitions):
        q = writer.trigger(**trigger).start()
    if processing_time is None:
        q.awaitTermination()
    return q
