"""Stored tables that are replaced as a whole or not at all.

A table is a folder.  Each write puts its rows into a subfolder of its own,
``version=<id>``, and then names it in ``_commits``, a log with one small file for each
write.  Readers take the version named last.  A run that stops at any point, or fails half
way through its rows, so leaves the table as it was, and a reader that began before a
replacement finishes on the version it began with.

Replaced versions stay on disk until whoever runs the deployment removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagekit.sources.tables import read_or_empty

COMMITS = "number long, version string"
PIECES = 32


def _last_commit(spark: SparkSession, path: str) -> tuple[int, str] | None:
    log = read_or_empty(spark, f"{path.rstrip('/')}/_commits", COMMITS)
    last = log.agg(F.max(F.struct("number", "version")).alias("last")).first().last
    return None if last is None else (last.number, last.version)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete table is stored at ``path``."""
    return _last_commit(spark, path) is not None


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("vintage",), replace: bool = False) -> None:
    """Store a table as Parquet, partitioned by release unless told otherwise.

    A table that exists is left unchanged and the call fails, unless ``replace`` is set.
    ``df`` may read the table that it replaces.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    last = _last_commit(spark, path)
    if last and not replace:
        raise FileExistsError(path)
    version = uuid.uuid4().hex
    if partition_by:
        df = _in_small_pieces(df, partition_by)
    df.write.partitionBy(*partition_by).parquet(f"{path}/version={version}")
    _commit(spark, path, last[0] + 1 if last else 1, version)


def _in_small_pieces(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows in tasks of bounded size, however large the files are that they come from:
    each task sorts its rows by partition before it writes them.  One partition may be most
    of the table, so its rows are dealt over several pieces by their content."""
    content = [f.name for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    dealt = df.withColumn("_piece", F.pmod(F.xxhash64(*content), F.lit(PIECES)))
    return dealt.hint("rebalance", *partition_by, "_piece").drop("_piece")


def _commit(spark: SparkSession, path: str, number: int, version: str) -> None:
    spark.createDataFrame([(number, version)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/_commits")


def read_table_at(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table as last written; with a schema, columns keep their order and partition
    values their text."""
    last = _last_commit(spark, path)
    if last is None:
        raise FileNotFoundError(path)
    folder = f"{path.rstrip('/')}/version={last[1]}"
    return spark.read.parquet(folder) if schema is None else spark.read.schema(schema).parquet(folder).select(*schema.names)
