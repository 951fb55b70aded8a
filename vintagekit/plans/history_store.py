"""A release history that new files are appended to exactly once.

Layout under the store's root (a shared folder):

* ``history/vintage=<label>/load_batch=<id>/`` - appended rows, Parquet.
* ``quarantine/load_batch=<id>/`` - lines of the wrong width, with the reason.
* ``loaded_files/`` - the manifest: one row per loaded file with its batch id,
  accepted and rejected line counts and commit time.

A load writes its rows under a fresh batch id and then appends the manifest
rows for its files; the manifest write is the commit.  Readers only see batches
named in the manifest, so a load stopped at any point leaves no visible rows,
and the next load finds those files still unrecorded and redoes them under a
new batch id.  A file listed in the base history or the manifest is never
loaded again, so rerunning a load is a no-op.

Nothing is collected to the driver except the ids of committed batches, one per
load run, which lets the history scan prune uncommitted partitions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagekit.operators.relational import broadcast_if_small
from vintagekit.sources import csv_lines as C
from vintagekit.sources.tables import RELEASE_COLUMNS, read_or_empty

INGEST_COLUMNS = RELEASE_COLUMNS + ("label_institution",)
HISTORY_COLUMNS = ("vintage", "source_file") + RELEASE_COLUMNS + ("ingested_at", "label_institution")

HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "ingested_at" else T.StringType()) for c in HISTORY_COLUMNS]
    + [T.StructField("load_batch", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("n_fields", T.IntegerType()),
    T.StructField("n_expected", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("load_batch", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("load_batch", T.StringType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass
class LoadResult:
    """What one load did: its batch id (None when nothing was new) and per-file counts."""

    batch: str | None
    files: DataFrame


class HistoryStore:
    """Append-once release history rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/history"
        self.quarantine_path = f"{self.root}/quarantine"
        self.manifest_path = f"{self.root}/loaded_files"

    # -- reading -------------------------------------------------------------

    def manifest(self) -> DataFrame:
        """Committed files (empty before the first load)."""
        return read_or_empty(self.spark, self.manifest_path, MANIFEST_SCHEMA)

    def appended(self) -> DataFrame:
        """Rows of committed batches only (uncommitted leftovers are pruned away)."""
        # Explicit schema: partition values (release labels, batch ids) stay text.  The
        # join filters on the partition column, so Spark prunes folders at run time.
        rows = read_or_empty(self.spark, self.history_path, HISTORY_SCHEMA)
        batches = self.manifest().select("load_batch").distinct()
        return rows.join(batches, "load_batch", "left_semi").select(*HISTORY_COLUMNS)

    def history(self, base: DataFrame | None = None) -> DataFrame:
        """Base history (rows landed before this store) plus committed appended rows."""
        appended = self.appended()
        if base is None:
            return appended
        b = base
        for c in HISTORY_COLUMNS:
            if c not in b.columns:
                b = b.withColumn(c, F.lit(None).cast(appended.schema[c].dataType))
        return b.select(*HISTORY_COLUMNS).unionByName(appended)

    def quarantine(self) -> DataFrame:
        """Quarantined lines of committed batches."""
        rows = read_or_empty(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)
        batches = self.manifest().select("load_batch").distinct()
        return rows.join(batches, "load_batch", "left_semi").drop("load_batch")

    # -- loading -------------------------------------------------------------

    def pending_files(self, lines: DataFrame, base: DataFrame | None = None) -> DataFrame:
        """Files present in ``lines`` but neither in the base history nor committed."""
        known = self.manifest().select("source_file")
        if base is not None:
            known = known.unionByName(base.select("source_file"))
        files = lines.select("source_file").distinct()
        return files.join(known.distinct(), "source_file", "left_anti")

    def load(self, lines: DataFrame, base: DataFrame | None = None) -> LoadResult:
        """Append the accepted rows of every not-yet-loaded file, then commit them.

        ``lines`` holds ``(source_file, line_no, line)`` of published files; each
        file is parsed by its own header and malformed lines are quarantined.
        """
        new_files = self.pending_files(lines, base)
        # One checkpointed file list pins the set being committed for this batch.
        new_files = new_files.checkpoint()
        if new_files.isEmpty():
            return LoadResult(None, self.spark.createDataFrame([], MANIFEST_SCHEMA))
        batch = uuid.uuid4().hex
        todo = lines.join(broadcast_if_small(new_files), "source_file", "left_semi")
        # Parsed once, read by the three writes below; recomputable from the
        # source lines if an executor holding a cached block is lost.
        recs = C.records(C.tokenize(todo), INGEST_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        rows = C.wide_rows(recs, INGEST_COLUMNS).drop("line_no").withColumns({
            "ingested_at": F.current_timestamp(),
            "load_batch": F.lit(batch),
        })
        rows.select(*HISTORY_COLUMNS, "load_batch").write.mode("append").partitionBy(
            "vintage", "load_batch").parquet(self.history_path)
        C.quarantined(recs).withColumn("load_batch", F.lit(batch)).write.mode("append").partitionBy(
            "load_batch").parquet(self.quarantine_path)
        counts = C.ingest_counts(recs)
        files = new_files.join(counts, "source_file", "left").select(
            "source_file",
            F.lit(batch).alias("load_batch"),
            F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
            F.current_timestamp().alias("committed_at"),
        )
        # The commit: only now do the batch's rows become visible.
        files.coalesce(1).write.mode("append").parquet(self.manifest_path)
        recs.unpersist()
        return LoadResult(batch, self.manifest().filter(F.col("load_batch") == batch))
