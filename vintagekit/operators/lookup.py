"""Dimension lookups that never multiply fact rows, and audits of what they lose.

A lookup file may hold several rows per key (conflicting matches, repeated
records).  A plain join would then duplicate facts and inflate every subtotal,
so each dimension is first reduced to one row per key with a deterministic
winner: the smallest value, or the smallest record compared column by column as
text.  The reduction is a hash aggregate with map-side partial aggregation, so
a key repeated many times is combined before the shuffle.

Joins are plain equi-joins.  Spark's planner (and adaptive execution at run time)
broadcasts the reduced dimension only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_code(df: DataFrame, column: str, code: str) -> DataFrame:
    """Remove rows whose ``column`` is exactly ``code``; NULL and other text stay.

    Written as ``column IS NULL OR column <> code`` so the Parquet scan can
    take the predicate as a pushed filter.
    """
    c = F.col(column)
    return df.filter(c.isNull() | (c != F.lit(code)))


def smallest_value_per_key(df: DataFrame, key: str, value: str, out_key: str | None = None,
                           out_value: str | None = None) -> DataFrame:
    """One row per key with the smallest value in text order ('' is smallest)."""
    return df.groupBy(F.col(key).alias(out_key or key)).agg(F.min(value).alias(out_value or value))


def smallest_record_per_key(df: DataFrame, key: str, columns: Sequence[str],
                            out_names: Sequence[str] | None = None, out_key: str | None = None) -> DataFrame:
    """One row per key: all ``columns`` from the record whose tuple is smallest.

    ``min(struct(...))`` compares field by field, strings by UTF-8 bytes, which is
    code point order, so all values come from one and the same record.
    """
    out_names = list(out_names or columns)
    rec = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(columns)])
    reduced = df.groupBy(F.col(key).alias(out_key or key)).agg(F.min(rec).alias("_rec"))
    return reduced.select(out_key or key, *[F.col(f"_rec.f{i}").alias(n) for i, n in enumerate(out_names)])


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left") -> DataFrame:
    """Attach the columns of a one-row-per-key dimension to each fact row.

    ``how='left'`` keeps unmatched facts with NULLs; ``how='inner'`` drops them.
    The dimension key column is not kept.
    """
    d = dim.withColumnRenamed(dim_key, "_lk_key")
    joined = facts.join(d, facts[fact_key] == d["_lk_key"], how)
    return joined.drop("_lk_key")


def unmatched(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose key has no dimension row (NULL keys never match)."""
    d = dim.select(F.col(dim_key).alias("_lk_key"))
    return facts.join(d, facts[fact_key] == d["_lk_key"], "left_anti")


def value_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys mapped to more than one distinct value: rows, distinct values, winner."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col(value)).alias("n_values"),
            F.min(value).alias("chosen"),
        )
        .filter(F.col("n_values") >= 2)
    )


def record_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys with at least two distinct records: record count, variants and the winner.

    Distinct records are counted per key after a map-side pre-aggregation of
    ``(key, record)``, so a heavily repeated key is combined before the shuffle.
    """
    rec = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(columns)])
    per_variant = df.groupBy(F.col(key), rec.alias("_rec")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy(key)
        .agg(
            F.sum("_n").alias("n_records"),
            F.count(F.lit(1)).alias("n_variants"),
            F.min("_rec").alias("_chosen"),
        )
        .filter(F.col("n_variants") >= 2)
    )
