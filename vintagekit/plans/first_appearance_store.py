"""A stored first-appearance table that new releases are merged into, by key.

The state per (institution, degree level) is small and is all a merge needs:

* ``first_rows`` - the key's rows in its first release, repeats collapsed to
  ``(vintage, grad_count, n)``; all-zero keys stay here, set aside from the
  published table, so a later donor can restore them;
* ``donors`` - the smallest ``(vintage, grad_count)`` among non-zero counts,
  i.e. the earliest non-zero release and its smallest count.

Keys are hashed into buckets and the state is stored per bucket.  Merging a
release reads only the buckets its keys fall in, combines its collapsed total
rows with them (the first rows of the smaller release win, equal releases add
up; the donor is the smaller of the two) and writes new versions of just those
buckets: an update in place by key, as copy-on-write of the touched buckets.
Work is proportional to the keys in the touched buckets, never to the history.

A merge writes its bucket files under a fresh version id and then appends one
commit file naming the merged files and the bucket versions; the commit file is
the commit.  A stopped merge leaves the previous versions current.  Files already
committed are skipped, so merging one twice changes nothing, while further files of
a known release, however late, still count.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagekit.operators.history import KEYS, total_counts_long, with_release_date
from vintagekit.operators.relational import delete_zero, expand_multiplicity
from vintagekit.sources.tables import read_or_empty

DEFAULT_BUCKETS = 32

COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),       # 'file' or 'bucket'
    T.StructField("source_file", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])
FIRST_ROWS_SCHEMA = T.StructType([
    T.StructField("vintage", T.StringType()),
    T.StructField("institution", T.StringType()),
    T.StructField("degree_level", T.StringType()),
    T.StructField("grad_count", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
DONORS_SCHEMA = T.StructType([
    T.StructField("institution", T.StringType()),
    T.StructField("degree_level", T.StringType()),
    T.StructField("donor", T.StructType([T.StructField("v", T.StringType()), T.StructField("m", T.LongType())])),
    T.StructField("version", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])


def _collapse(counts: DataFrame) -> DataFrame:
    return counts.groupBy("vintage", *KEYS, "grad_count").agg(F.count(F.lit(1)).alias("n"))


def _first_rows(collapsed: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEYS)
    kept = collapsed.withColumn("_first", F.min("vintage").over(w)).filter(F.col("vintage") == F.col("_first"))
    return kept.groupBy("vintage", *KEYS, "grad_count").agg(F.sum("n").alias("n"))


def _donors(collapsed: DataFrame) -> DataFrame:
    d = F.struct(F.col("vintage").alias("v"), F.col("grad_count").alias("m"))
    return collapsed.filter(F.col("grad_count") != 0).groupBy(*KEYS).agg(F.min(d).alias("donor"))


def publish(first_rows: DataFrame, donors: DataFrame) -> DataFrame:
    """First appearances from the state: zeros backfilled, zeros removed, dated."""
    d = donors.select(*[F.col(k).alias(f"_d_{k}") for k in KEYS], "donor")
    cond = None
    for k in KEYS:
        e = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = e if cond is None else cond & e
    j = first_rows.select("vintage", *KEYS, "grad_count", "n").join(d, cond, "left")
    filled = F.when(F.col("grad_count") == 0, F.coalesce(F.col("donor.m"), F.col("grad_count"))).otherwise(
        F.col("grad_count"))
    rows = delete_zero(j.withColumn("grad_count", filled).select("vintage", *KEYS, "grad_count", "n"))
    out = expand_multiplicity(rows, "n").select("vintage", *KEYS, "grad_count")
    return with_release_date(out, parts=False)


class FirstAppearanceStore:
    """Bucketed, versioned first-appearance state rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.commits_path = f"{self.root}/commits"

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*KEYS), F.lit(self.buckets)).cast("int")

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, self.commits_path, COMMIT_SCHEMA)

    def merged(self) -> DataFrame:
        """Release files merged so far."""
        return self.commits().filter(F.col("kind") == "file").select("source_file", "version", "seq")

    def current_versions(self, only: list[int] | None = None) -> list[tuple[int, str]]:
        """(bucket, version) of the newest committed version of each bucket; at most
        one row per bucket, so the list is small."""
        c = self.commits().filter(F.col("kind") == "bucket")
        if only is not None:
            c = c.filter(F.col("bucket").isin(only))
        latest = c.groupBy("bucket").agg(F.max(F.struct("seq", "version")).alias("l"))
        return [(r[0], r[1]) for r in latest.select("bucket", "l.version").collect()]

    def _read(self, kind: str, schema: T.StructType, versions: list[tuple[int, str]]) -> DataFrame:
        cond = None
        for b, v in versions:
            e = (F.col("bucket") == b) & (F.col("version") == v)
            cond = e if cond is None else cond | e
        if cond is None:
            return self.spark.createDataFrame([], schema)
        # Partition filters on (version, bucket): only those folders are read.
        return self.spark.read.schema(schema).parquet(f"{self.root}/{kind}").filter(cond)

    def state(self, versions: list[tuple[int, str]] | None = None) -> tuple[DataFrame, DataFrame]:
        versions = self.current_versions() if versions is None else versions
        return (self._read("first_rows", FIRST_ROWS_SCHEMA, versions),
                self._read("donors", DONORS_SCHEMA, versions))

    def published(self) -> DataFrame:
        """The current first-appearance table."""
        return publish(*self.state())

    def merge(self, history_rows: DataFrame) -> bool:
        """Merge the total rows of files not merged yet; False when nothing was new.

        A file must be merged whole.  Rows without ``source_file`` count as one file a release.
        """
        if "source_file" not in history_rows.columns:
            history_rows = history_rows.withColumn("source_file", F.col("vintage"))
        files = history_rows.select("source_file").distinct().join(
            self.merged().select("source_file"), "source_file", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        if files.isEmpty():
            files.unpersist()
            return False
        # Read by the bucket list and both writes: keep it for the merge.
        batch = _collapse(total_counts_long(history_rows.join(files, "source_file", "left_semi"))).withColumn(
            "bucket", self._bucket()).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [r[0] for r in batch.select("bucket").distinct().collect()]
        old_first, old_donors = self.state(self.current_versions(touched))
        cols = ["vintage", *KEYS, "grad_count", "n"]
        first_rows = _first_rows(old_first.select(*cols).unionByName(batch.select(*cols)))
        donors = old_donors.select(*KEYS, "donor").unionByName(_donors(batch.select(*cols))).groupBy(*KEYS).agg(
            F.min("donor").alias("donor"))
        version = uuid.uuid4().hex
        # One task, hence one file, per bucket written.
        for name, df in (("first_rows", first_rows), ("donors", donors)):
            b = df.withColumn("bucket", self._bucket())
            b.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{name}/version={version}")
        last = self.commits().select(F.max("seq")).first()[0]
        seq = 0 if last is None else last + 1
        record = files.select(F.lit("file").alias("kind"), "source_file", F.lit(None).cast("int").alias("bucket")).union(
            self.spark.createDataFrame([("bucket", None, b) for b in touched], "kind string, source_file string, bucket int"))
        record = record.withColumn("version", F.lit(version)).withColumn("seq", F.lit(seq).cast("long"))
        # The commit: one file naming the merged files and the new bucket versions.
        record.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            self.commits_path)
        batch.unpersist()
        files.unpersist()
        return True


def first_appearance_upsert(spark: SparkSession, root: str, history: DataFrame,
                            new_rows: DataFrame) -> DataFrame:
    """Initialise the store from ``history``, merge the files of ``new_rows``, and return
    the published table."""
    store = FirstAppearanceStore(spark, root)
    store.merge(history)
    store.merge(new_rows)
    return store.published()
