"""Row filters with the NULL semantics of the release pipeline.

Two kinds of filter look alike and differ only on NULL:

* ``keep_codes`` / ``keep_where`` keep rows whose predicate is TRUE, so a NULL
  predicate drops the row (SQL ``WHERE``).
* ``delete_where`` removes rows whose predicate is TRUE, so a NULL predicate
  keeps the row (SQL ``DELETE ... WHERE``).  A NULL count is therefore never
  deleted by "count = 0".

All are plain ``filter`` calls, so Catalyst pushes them into the Parquet scan
where the columns come straight from storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Codes that mark a release row as a single-institution, all-cohort,
# all-program total row.
TOTAL_ROW_CODES = {"inst_level": "I", "grad_cohort": "0000", "cipcode": "00"}


def keep_codes(df: DataFrame, codes: Mapping[str, str]) -> DataFrame:
    """Keep rows whose columns equal the given text codes exactly (NULL drops)."""
    cond = None
    for name, code in codes.items():
        c = F.col(name) == F.lit(code)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows whose predicate is TRUE."""
    return df.filter(predicate)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows whose predicate is TRUE; rows where it is NULL stay."""
    return df.filter(predicate.isNull() | ~predicate)


def keep_nonzero(df: DataFrame, measure: str = "grad_count") -> DataFrame:
    """Keep rows whose measure is known and not zero (negatives stay)."""
    return df.filter(F.col(measure) != 0)


def delete_zero(df: DataFrame, measure: str = "grad_count") -> DataFrame:
    """Remove rows whose measure is exactly zero; NULL measures stay."""
    return delete_where(df, F.col(measure) == 0)


def delete_null(df: DataFrame, *columns: str) -> DataFrame:
    """Remove rows where any of the columns is NULL ('' is a value and stays)."""
    cond = None
    for name in columns:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def expand_multiplicity(df: DataFrame, n_col: str = "_n", chunk: int = 4096) -> DataFrame:
    """Turn each row carrying a copy count back into that many identical rows.

    Pre-aggregating exact repeats into ``(row, n)`` lets hot groups be combined
    map-side before a shuffle; this undoes it at the end.  Two bounded explodes
    keep every generated array at most ``chunk`` long, however large ``n`` is.
    """
    n = F.col(n_col)
    outer = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    inner = outer.withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(1).cast("long"),
                             F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))),
    )
    return inner.drop("_chunk", "_copy", n_col)


# Largest measured table broadcast to every task by ``broadcast_if_small``.
BROADCAST_LIMIT = 64 << 20


def measured_bytes(df: DataFrame) -> int:
    """Approximate size of ``df``: text lengths plus a fixed per-row overhead.

    One aggregate over the (small) table; meant for tables whose size is not
    bounded by construction, before deciding to broadcast them.
    """
    widths = [F.coalesce(F.length(F.col(f.name).cast("string")), F.lit(0)) for f in df.schema.fields]
    total = F.lit(64)
    for w in widths:
        total = total + w
    return df.select(F.sum(total).alias("b")).first()["b"] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its measured size is under ``limit``; otherwise ask
    for a shuffled hash join built on it (adaptive execution still splits skewed
    partitions of the other side)."""
    return F.broadcast(df) if measured_bytes(df) <= limit else df.hint("shuffle_hash")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition an input that arrives in fewer partitions than
    the cluster can run at once (a small or unsplittable file), ahead of
    CPU-heavy per-row work.  Inputs already split at least that finely are
    returned unchanged, so large scans take no extra shuffle."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access: leave the input as it is
        return df
    return df.repartition(target) if current < target else df
