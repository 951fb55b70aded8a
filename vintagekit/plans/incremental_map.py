"""First appearances and the growth map kept current, also when release files are replaced.

What a release file says is stored as counts: how many total rows of an institution and
degree level have which graduate count in which release.  A file that is published again
adds its new counts and takes back its old ones, as counts with a minus sign, so the
stored counts always add up to those of the files as they stand.

A load then follows what it changed:

1. For each key the store knows up to which release it is settled: the first release or,
   where a zero there had to be filled, the release that filled it.  Later counts can't
   change its first appearance, and most of a new release is of that kind.
2. Institutions with any other change get new first appearances from their stored counts,
   then new map rows.  A subtotal never spans institutions, so theirs are complete.
3. Readers take each institution's rows from the last load that worked on it.

Every load writes below its own batch name and is committed by one small file, written
last.  A load that stops at any point changes nothing and is done again by the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.operators.history import KEYS, first_appearance_collapsed, total_counts_long
from vintagekit.operators.margins import append_margin, margin_sum
from vintagekit.operators.relational import broadcast_if_small
from vintagekit.plans.growth_map import SUBTOTAL_CODE, attach_locations, crosswalk_ids, project_map_rows
from vintagekit.plans.republished_history import ReplaceableHistory
from vintagekit.sources.tables import read_or_empty

SCHEMAS = {
    "commits": "source_file string, md5 string, batch string, load_no long",
    "counts": "source_file string, vintage string, institution string, degree_level string, grad_count long, n long, batch string",
    "institutions": "institution string, settled array<struct<degree_level: string, until: string>>, batch string",
    "first": "vintage string, institution string, degree_level string, grad_count long, date_release string, batch string",
    "map": "opeid string, grad_count long, date_release string, degree_level string, name string, st string, lat string, lon string, batch string",
}


def _matching(df: DataFrame, other: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    """Join on equal names, where null equals null; the columns of ``other`` come without them."""
    renamed = other.withColumnsRenamed({c: f"_{c}" for c in names})
    same: Column = F.lit(True)
    for c in names:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return df.join(renamed, same, how).drop(*(f"_{c}" for c in names))


def settled_releases(counts: DataFrame) -> DataFrame:
    """``institution, settled``: for each degree level the last release that its first
    appearance depends on, null where a zero still waits for a later count."""
    known = F.struct("vintage", F.when(F.col("grad_count") == 0, 0).otherwise(1).alias("other"))
    per_key = counts.groupBy(*KEYS).agg(F.min(known).alias("first"), F.min(F.when(F.col("grad_count") != 0, F.col("vintage"))).alias("donor"))
    until = F.when(F.col("first.other") == 0, F.greatest(F.col("donor"), F.when(F.col("donor").isNotNull(), F.col("first.vintage"))))
    return per_key.withColumn("until", F.when(F.col("first.other") == 1, F.col("first.vintage")).otherwise(until)).groupBy("institution").agg(
        F.collect_list(F.struct("degree_level", "until")).alias("settled"))  # a handful of degree levels


class IncrementalMap:
    """The stored counts, first appearances and map rows below ``root``, a shared folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _stored(self, name: str) -> DataFrame:
        """All committed rows of a table with the number of their load."""
        rows = read_or_empty(self.spark, f"{self.root}/{name}", SCHEMAS[name])
        loads = read_or_empty(self.spark, f"{self.root}/commits", SCHEMAS["commits"]).select("batch", "load_no").distinct()
        return rows.join(broadcast_if_small(loads), "batch")

    def _latest(self, name: str, key: str = "institution") -> DataFrame:
        """Rows of a table from the last load that worked on their institution."""
        last = self._stored("institutions").groupBy(F.col("institution").alias(key)).agg(F.max("load_no").alias("load_no"))
        return _matching(self._stored(name), last, [key, "load_no"], "left_semi").drop("batch", "load_no")

    def counts(self) -> DataFrame:
        """``vintage, institution, degree_level, grad_count, n`` over all files as they stand."""
        return self._stored("counts").groupBy("vintage", *KEYS, "grad_count").agg(F.sum("n").alias("n")).where("n > 0")

    def first_appearances(self) -> DataFrame:
        """The first appearance of every institution and degree level."""
        return self._latest("first")

    def map_rows(self) -> DataFrame:
        """The growth map."""
        return self._latest("map", "opeid")

    def files(self) -> DataFrame:
        """``source_file, md5`` of the copies that the stored counts come from."""
        commits = read_or_empty(self.spark, f"{self.root}/commits", SCHEMAS["commits"]).where("source_file is not null")
        last = commits.groupBy("source_file").agg(F.max(F.struct("load_no", "md5")).alias("last"))
        return last.select("source_file", "last.md5")

    def load(self, rows: DataFrame, copies: DataFrame, crosswalk: DataFrame, locations: DataFrame, *, all_institutions: bool = False) -> int:
        """Take in the release rows of the files named in ``copies`` (source_file, md5).

        A file that the store holds is replaced if its checksum differs, and passed over
        if it is the same or null.  A file without rows takes its old ones back.  Set
        ``all_institutions`` after the lookup tables have changed: then the whole map is
        made anew.  Returns how many institutions were worked on.
        """
        held = self.files().select("source_file", F.col("md5").alias("_held"), F.lit(True).alias("_known"))
        todo = copies.select("source_file", "md5").join(held, "source_file", "left").where(
            "_known is null or md5 is not null and not md5 <=> _held").select("source_file", "md5").dropDuplicates(["source_file"]).checkpoint()
        if not all_institutions and todo.isEmpty():
            return 0
        batch = uuid.uuid4().hex
        write = lambda df, name: df.write.parquet(f"{self.root}/{name}/batch={batch}")
        read = lambda name: self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}/batch={batch}").drop("batch")

        wanted = broadcast_if_small(todo.select("source_file"))
        cell = ("source_file", "vintage", *KEYS, "grad_count")
        new = total_counts_long(rows.join(wanted, "source_file", "left_semi"), keys=("source_file", *KEYS)).groupBy(*cell).agg(
            F.count(F.lit(1)).alias("n"))
        old = self._stored("counts").join(wanted, "source_file", "left_semi").select(*cell, (-F.col("n")).alias("n"))
        write(new.unionByName(old).groupBy(*cell).agg(F.sum("n").alias("n")).where("n != 0"), "counts")

        known = self._latest("institutions")
        changes = read("counts").groupBy(*KEYS).agg(F.min("vintage").alias("since"))
        open_keys = _matching(changes, known.select("institution", F.inline("settled")), KEYS, "left").where("until is null or since <= until")
        chosen = open_keys.select("institution")
        if all_institutions:
            chosen = chosen.union(known.select("institution"))
        chosen = chosen.distinct().checkpoint()

        everything = self._stored("counts").drop("batch", "load_no").unionByName(read("counts"))
        counts = _matching(everything, broadcast_if_small(chosen), ["institution"], "left_semi").groupBy("vintage", *KEYS, "grad_count").agg(
            F.sum("n").alias("n")).where("n > 0").checkpoint()
        write(_matching(chosen, settled_releases(counts), ["institution"], "left"), "institutions")
        write(first_appearance_collapsed(counts, n_col="n", date_parts=False), "first")
        detail = project_map_rows(attach_locations(crosswalk_ids(read("first"), crosswalk), locations))
        write(append_margin(detail, margin_sum(detail), "degree_level", SUBTOTAL_CODE), "map")

        last = read_or_empty(self.spark, f"{self.root}/commits", SCHEMAS["commits"]).agg(F.max("load_no")).first()[0] or 0
        # A load that only made the map anew names no file, but is committed all the same.
        files = todo if not todo.isEmpty() else self.spark.createDataFrame([(None, None)], "source_file string, md5 string")
        files.select("source_file", "md5", F.lit(batch).alias("batch"), F.lit(last + 1).cast("long").alias("load_no")).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/commits")
        return chosen.count()


def reload_files(history: ReplaceableHistory, growth: IncrementalMap, rows: DataFrame, copies: DataFrame, crosswalk: DataFrame,
                 locations: DataFrame) -> int:
    """Replace the rows of files in the stored history, then bring first appearances and map in line.

    Each store knows which copies it has taken in, so a run that stopped between the two is
    finished by the next one, and a run with nothing new changes nothing.
    """
    history.load(rows, copies)
    return growth.load(history.rows(), copies, crosswalk, locations)
