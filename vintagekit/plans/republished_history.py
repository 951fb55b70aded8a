"""A stored history whose release files can be replaced when they are published again.

Layout under the store's root (a shared folder):

* ``rows/load_batch=<id>/`` - the rows that one load brought, Parquet.
* ``copies/`` - one row for each file of a load: the copy it came from (its checksum),
  the batch, and the load's number.

Readers take each file's rows from its latest load only.  A load writes its rows first
and its ``copies`` rows last, in one file, so a load stopped at any point changes
nothing, and each file has either all its old or all its new rows.  A copy that has been
loaded is not loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagekit.operators.relational import broadcast_if_small
from vintagekit.sources.tables import read_or_empty

COPIES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("md5", T.StringType()),
    T.StructField("load_batch", T.StringType()),
    T.StructField("load_no", T.LongType()),
])


def republished_files(landed: DataFrame) -> DataFrame:
    """``source_file, md5`` of files that landed complete with differing content: the newest copy."""
    complete = landed.filter(F.col("size_bytes") > 0)
    newest = F.max(F.struct("modified_at", "path", "md5"))
    files = complete.groupBy(F.col("file_name").alias("source_file")).agg(
        newest.alias("_newest"), F.min("md5").alias("_least"), F.max("md5").alias("_most"))
    return files.filter(F.col("_least") != F.col("_most")).select("source_file", F.col("_newest.md5").alias("md5"))


class ReplaceableHistory:
    """History rows by file, rooted at ``root``; ``schema`` is that of the rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark, self.schema = spark, schema
        self.rows_path, self.copies_path = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/copies"

    def current(self) -> DataFrame:
        """The latest load of every file: ``source_file, md5, load_batch, load_no``."""
        loads = read_or_empty(self.spark, self.copies_path, COPIES)
        latest = loads.groupBy("source_file").agg(F.max(F.struct("load_no", "load_batch", "md5")).alias("_l"))
        return latest.select("source_file", "_l.md5", "_l.load_batch", "_l.load_no")

    def rows(self) -> DataFrame:
        """The history as it stands."""
        stored = read_or_empty(self.spark, self.rows_path, T.StructType([*self.schema, COPIES["load_batch"]]))
        current = broadcast_if_small(self.current().select("source_file", "load_batch"))
        return stored.join(current, ["source_file", "load_batch"], "left_semi").select(*self.schema.names)

    def load(self, rows: DataFrame, copies: DataFrame) -> bool:
        """Replace the rows of the files in ``copies`` (source_file, md5) by those in ``rows``.

        Copies that are loaded already are passed over; False when nothing was left to do.
        A null ``md5`` stands for content of unknown origin, which never replaces a load.
        """
        known = self.current().select("source_file", F.col("md5").alias("_known"), "load_no")
        todo = copies.join(known, "source_file", "left").filter(
            F.col("load_no").isNull() | (F.col("md5").isNotNull() & ~F.col("md5").eqNullSafe(F.col("_known")))).checkpoint()
        if todo.isEmpty():
            return False
        batch = uuid.uuid4().hex
        chosen = rows.join(broadcast_if_small(todo.select("source_file")), "source_file", "left_semi")
        chosen.select(*self.schema.names, F.lit(batch).alias("load_batch")).write.mode("append").partitionBy(
            "load_batch").parquet(self.rows_path)
        # The commit: one small file, a row for each release file.
        todo.select("source_file", "md5", F.lit(batch).alias("load_batch"),
                    (F.coalesce("load_no", F.lit(0)) + 1).cast("long").alias("load_no")
                    ).coalesce(1).write.mode("append").parquet(self.copies_path)
        return True
