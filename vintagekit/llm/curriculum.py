"""Mixing sources to target weights that change in the course of training.

Each source has a schedule: its weight from the start of training to the end.

1. **Targets.**  The area under a source's schedule is its share of all words.  A source
   is repeated a few times at most; what it can't give is shared among the others by
   weight, until no target is above its limit.
2. **Demand.**  A schedule also says when the words of its source are due: at any time,
   the area so far.  The documents of a source stand in a fixed random order, one pass
   after another, and the words before a document are found on that curve.  Read backwards,
   it gives the time at which the document is due: its training position.
3. **Order.**  Sorting by position interleaves all sources as their schedules ask.

The words before each document come from two levels of sums: documents are dealt into
about as many buckets as a bucket has rows, so no task gets a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import stored
from vintagekit.operators.sorting import with_sorted_position
from vintagekit.sources.tables import read_table

#: Weights at equal steps from the start of training to its end, given to the sources in
#: turn.  Their means are 5, 2 and 1: the largest share falls as the smaller ones grow.
SCHEDULES = ((6, 4), (1.5, 2.5), (0.5, 1.5))
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def areas(schedule: Sequence[float]) -> list[Fraction]:
    """Area under a schedule up to each of its steps; the last one is its mean weight."""
    out, exact = [Fraction(0)], [Fraction(w) for w in schedule]
    for a, b in zip(exact, exact[1:]):
        out.append(out[-1] + (a + b) / 2 / (len(exact) - 1))
    return out


def due_time(share: Column, schedule: Sequence[float]) -> Column:
    """When, from 0 to 1, a source has given the ``share`` (above 0) of its words."""
    before, step = [float(a) for a in areas(schedule)], 1 / (len(schedule) - 1)
    time = F.lit(1.0)
    for k in reversed(range(len(schedule) - 1)):
        a, b = float(schedule[k]), float(schedule[k + 1])
        rest = share * before[-1] - before[k]
        # The weight runs straight from a to b, so the area grows with the square of time.
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) / step * rest, F.lit(0.0)))
        time = F.when(share * before[-1] <= before[k + 1], k * step + 2 * rest / (a + root)).otherwise(time)
    return time


def fair_rate(sources: DataFrame, weights: Sequence[Fraction], most_passes: int) -> Fraction:
    """Words for each unit of weight, so that all targets add up to all words.

    ``sources`` has ``source_size`` and ``turn``, the number of the source's weight.  A few
    sums for each weight reach the driver, and they are whole numbers, so reruns agree.
    """
    rate, full = Fraction(0), None
    while True:
        at_limit = F.lit(False)
        for turn, weight in enumerate(weights):
            limit = min(rate * weight // most_passes, (1 << 63) - 1)
            at_limit = F.when(F.col("turn") == turn, F.col("source_size") <= F.lit(limit)).otherwise(at_limit)
        # Before the first rate is known, all sources count as open.
        at_limit = F.lit(False) if full is None else at_limit
        sums = sources.groupBy("turn").agg(
            F.sum("source_size"), F.sum(F.when(at_limit, F.col("source_size")).otherwise(0)), F.count(F.when(~at_limit, 1)),
            F.count(F.when(at_limit, 1))).collect()
        now = sum(r[4] for r in sums)
        open_weight = sum(r[3] * weights[r[0]] for r in sums)
        if now == full or not open_weight:
            return rate
        rate, full = (sum(r[1] for r in sums) - most_passes * sum(r[2] for r in sums)) / open_weight, now


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                schedules: Sequence[Sequence[float]] = SCHEDULES, most_passes: int = MOST_PASSES) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, passes`` for every row of ``docs``.

    Sources take their schedules in turn, in code-point order, a null source last.
    ``size``: words in the text (null: none).  ``target``: words that the mix wants of the
    source.  ``taken``: words that it takes of the document, all passes together.
    ``passes``: position (0 to 1) and words of each pass; the last one taken of a source
    ends where its target is met.  Documents without words, and those not needed, have no
    passes.  Repeated rows count each for itself, and rows without an id are mixed like all
    others.  An empty table gives no rows.  Reruns give the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # tells null from an empty name
    sized = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).withColumn("source_key", key), "document-sizes")
    # As many buckets as a bucket has rows, roughly: both levels of sums stay small.
    buckets = max(1, math.isqrt(sized.count()))
    place = ["source_key", "bucket"]
    dealt = sized.withColumn("order", F.xxhash64("doc_id")).withColumn("bucket", F.pmod(F.xxhash64("order"), F.lit(buckets)))
    sums = stored(dealt.groupBy(*place).agg(F.first("source").alias("source"), F.sum("size").alias("bucket_size")), "bucket-sizes")

    sources = sums.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("bucket_size").alias("source_size"))
    ranked = with_sorted_position(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "rank")
    turns = stored(ranked.select("source_key", "source_size", F.pmod(F.col("rank") - 1, F.lit(len(schedules))).alias("turn")), "sources")
    weights = [areas(s)[-1] for s in schedules]
    rate = fair_rate(turns, weights, most_passes)
    wanted = F.lit(0.0)
    for turn, weight in enumerate(weights):
        wanted = F.when(F.col("turn") == turn, F.lit(float(rate * weight))).otherwise(wanted)
    targets = turns.withColumn("target", F.least(wanted, (most_passes * F.col("source_size")).cast("double")))

    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).join(
        targets, "source_key").drop("source", "bucket_size")
    inside = Window.partitionBy(*place).orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.join(starts, place).withColumn(
        "start", F.col("bucket_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))

    demand = F.floor("target")

    def one_pass(number: Column) -> Column:
        start = F.col("start") + number * F.col("source_size")
        words = F.greatest(F.least(demand - start, F.col("size")), F.lit(0).cast("long"))
        share = (start + words / 2) / F.greatest(demand, F.lit(1))
        time = F.lit(0.0)
        for turn, schedule in enumerate(schedules):
            time = F.when(F.col("turn") == turn, due_time(share, schedule)).otherwise(time)
        return F.struct(F.when(words > 0, time).alias("position"), words.alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), one_pass), lambda p: p["words"] > 0)
    return placed.withColumn("passes", passes).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"), "passes")


def training_order(mixed: DataFrame) -> DataFrame:
    """``position, doc_id, words``: every pass of the mix, range-sorted by position."""
    each = mixed.select("doc_id", F.explode("passes").alias("pass")).select("pass.position", "doc_id", "pass.words")
    return each.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def curriculum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all stored documents; rows are range-sorted by the position of their first pass."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents")).withColumn("position", F.get("passes", F.lit(0))["position"])
    order = [F.col("position").asc_nulls_last(), F.col("doc_id")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("passes")
