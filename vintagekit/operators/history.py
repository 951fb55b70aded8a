"""Release-history operators: total counts, earliest releases and first appearance.

History is long: one row per landed release row, tagged with its release label
(``vintage``).  Labels are fixed width, so text order is time order.

Scale design.  Every operator that needs "the rows of a key's first release"
first collapses exact repeats into ``(key, vintage, count, n)`` with a hash
aggregate.  Spark runs that aggregate map-side before the shuffle, so a key (or
a group of copies) holding a large share of all rows is reduced to a handful of
distinct tuples before any exchange.  The per-key windows then run over the
collapsed rows, and ``expand_multiplicity`` restores the copies at the end, so
results keep every repeated and tied row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.functions.counts import (
    difference_clamped,
    lenient_from_digits,
    signed_digits,
    sum_clamped,
    sum_clamped_agg,
)
from vintagekit.functions.release_label import (
    quarter_start_month,
    release_quarter,
    release_year,
)
from vintagekit.operators.relational import (
    TOTAL_ROW_CODES,
    delete_zero,
    expand_multiplicity,
    keep_codes,
    keep_nonzero,
)

KEYS = ("institution", "degree_level")
VERSION = "vintage"
MEASURE = "grad_count"
COUNT_COLUMNS = ("y1_ipeds_count", "y5_ipeds_count", "y10_ipeds_count")


def ensure_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add any missing text column as NULL (a release whose files lack it)."""
    missing = [n for n in names if n not in df.columns]
    if not missing:
        return df
    return df.withColumns({n: F.lit(None).cast("string") for n in missing})


def total_counts_long(
    history: DataFrame,
    keys: Sequence[str] = KEYS,
    version: str = VERSION,
    count_columns: Sequence[str] = COUNT_COLUMNS,
    codes: Mapping[str, str] = TOTAL_ROW_CODES,
    measure: str = MEASURE,
) -> DataFrame:
    """Total rows of every release with their counts read leniently and summed."""
    h = ensure_columns(history, list(count_columns) + list(codes))
    h = keep_codes(h, codes)
    # Digits extracted in their own projection: the regex runs once per value.
    digits = h.select(version, *keys, *count_columns,
                      *[signed_digits(c).alias(f"_d{i}") for i, c in enumerate(count_columns)])
    total = sum_clamped(*[lenient_from_digits(c, f"_d{i}") for i, c in enumerate(count_columns)])
    return digits.select(F.col(version), *[F.col(k) for k in keys], total.alias(measure))


def with_count_parts(
    history: DataFrame,
    count_columns: Sequence[str] = COUNT_COLUMNS,
    part_names: Sequence[str] = ("y1", "y5", "y10"),
    measure: str = MEASURE,
) -> DataFrame:
    """Every history row with each count part read leniently, plus their sum."""
    h = ensure_columns(history, list(count_columns))
    h = h.withColumns({f"_d_{p}": signed_digits(c) for p, c in zip(part_names, count_columns)})
    h = h.withColumns({p: lenient_from_digits(c, f"_d_{p}") for p, c in zip(part_names, count_columns)})
    h = h.drop(*[f"_d_{p}" for p in part_names])
    return h.withColumn(measure, sum_clamped(*part_names))


def _collapse(counts: DataFrame, keys: Sequence[str], version: str, measure: str) -> DataFrame:
    """Exact repeats of ``(key, version, measure)`` become one row with a copy count."""
    return counts.groupBy(version, *keys, measure).agg(F.count(F.lit(1)).alias("_n"))


def earliest_release(counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION) -> DataFrame:
    """Smallest release label per key."""
    return counts.groupBy(*keys).agg(F.min(version).alias(version))


def earliest_nonzero_release(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Smallest release label per key among known, non-zero counts."""
    return keep_nonzero(counts, measure).groupBy(*keys).agg(F.min(version).alias(version))


def latest_release(counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION) -> DataFrame:
    """Largest release label per key."""
    return counts.groupBy(*keys).agg(F.max(version).alias(version))


def _rows_at(counts: DataFrame, keys, version, measure, pick) -> DataFrame:
    """All rows of each key in the release chosen by the window aggregate ``pick``."""
    c = _collapse(counts, keys, version, measure)
    w = Window.partitionBy(*keys)
    c = c.withColumn("_at", pick.over(w)).filter(F.col(version) == F.col("_at"))
    return expand_multiplicity(c.drop("_at")).select(version, *keys, measure)


def first_release_rows(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Every row of each key in its first release; ties and repeats all kept."""
    return _rows_at(counts, keys, version, measure, F.min(version))


def latest_release_rows(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Every row of each key in its most recent release."""
    return _rows_at(counts, keys, version, measure, F.max(version))


def first_nonzero_rows(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Every row of each key in its earliest release with a non-zero count (donors).

    Rows of that release whose count is 0 or NULL come along; keys that never
    report a non-zero count give nothing.
    """
    pick = F.min(F.when(F.col(measure) != 0, F.col(version)))
    return _rows_at(counts, keys, version, measure, pick)


def backfill_zero_counts(
    first_rows: DataFrame,
    donors: DataFrame,
    keys: Sequence[str] = KEYS,
    measure: str = MEASURE,
) -> DataFrame:
    """Replace counts of exactly 0 with the smallest non-zero donor count of the key.

    The release label of the row does not change; rows without a donor stay 0.
    """
    donor = (
        keep_nonzero(donors, measure)
        .groupBy(*[F.col(k).alias(f"_d_{k}") for k in keys])
        .agg(F.min(measure).alias("_donor"))
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_d_{k}"))
        cond = c if cond is None else cond & c
    joined = first_rows.join(donor, cond, "left")
    filled = F.when(F.col(measure) == 0, F.coalesce(F.col("_donor"), F.col(measure))).otherwise(F.col(measure))
    return joined.withColumn(measure, filled).select(*first_rows.columns)


def with_release_date(df: DataFrame, version: str = VERSION, parts: bool = True) -> DataFrame:
    """Add year, quarter, month and ``date_release`` (yyyy-mm) of the release label."""
    year = release_year(version)
    quarter = release_quarter(version)
    month = quarter_start_month(quarter)
    date = F.concat(year, F.lit("-"), month)
    if parts:
        return df.withColumns({"year": year, "quarter": quarter, "month": month, "date_release": date})
    return df.withColumn("date_release", date)


def first_appearance_collapsed(
    collapsed: DataFrame,
    keys: Sequence[str] = KEYS,
    version: str = VERSION,
    measure: str = MEASURE,
    n_col: str = "_n",
    date_parts: bool = True,
) -> DataFrame:
    """First appearance from rows already collapsed to ``(key, version, measure, n)``.

    By institution and degree level, the collapsed rows are hash-partitioned on the
    institution alone: that satisfies the per-key window, and a later join on the
    institution (the crosswalk lookup) reuses the partitioning.  An institution then
    has few rows: its degree levels, releases and distinct counts.  Longer keys, which
    a large institution has many of, are partitioned on the whole key.
    """
    collapsed = collapsed.repartition(*(keys[:1] if len(keys) <= len(KEYS) else keys))
    w = Window.partitionBy(*keys)
    nonzero = F.col(measure) != 0
    donor = F.struct(F.col(version).alias("v"), F.col(measure).alias("m"))
    c = collapsed.select(
        *keys, version, measure, n_col,
        F.min(version).over(w).alias("_first"),
        F.min(F.when(nonzero, donor)).over(w).alias("_donor"),
    ).filter(F.col(version) == F.col("_first"))
    filled = F.when(F.col(measure) == 0, F.coalesce(F.col("_donor.m"), F.col(measure))).otherwise(F.col(measure))
    c = delete_zero(c.withColumn(measure, filled), measure)
    out = expand_multiplicity(c.drop("_first", "_donor"), n_col).select(version, *keys, measure)
    return with_release_date(out, version, parts=date_parts)


def first_appearance(
    counts: DataFrame,
    keys: Sequence[str] = KEYS,
    version: str = VERSION,
    measure: str = MEASURE,
    date_parts: bool = True,
) -> DataFrame:
    """First release rows per key, zero counts backfilled, zeros removed, dated.

    One fused plan: collapse repeats (map-side), one exchange on the keys, one
    window computing both the first release and the donor (the smallest non-zero
    count of the earliest release that has one, as ``min(struct(vintage,
    count))``), then backfill, delete exact zeros (NULL stays) and restore copies.
    """
    return first_appearance_collapsed(_collapse(counts, keys, version, measure), keys, version, measure,
                                      "_n", date_parts)


def backfill_audit(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Keys whose first release holds a count of exactly 0, with their donor or 'dropped'.

    One hash aggregate per key (partial aggregation runs map-side): the first
    release, the earliest release holding a zero, and the donor as the smallest
    ``(vintage, count)`` among non-zero counts.
    """
    donor = F.struct(F.col(version).alias("v"), F.col(measure).alias("m"))
    per_key = counts.groupBy(*keys).agg(
        F.min(version).alias("first_vintage"),
        F.min(F.when(F.col(measure) == 0, F.col(version))).alias("_zero_at"),
        F.min(F.when(F.col(measure) != 0, donor)).alias("_donor"),
    )
    zero_first = per_key.filter(F.col("_zero_at") == F.col("first_vintage"))
    return zero_first.select(
        *keys,
        "first_vintage",
        F.col("_donor.v").alias("donor_vintage"),
        F.col("_donor.m").alias("donor_count"),
        F.when(F.col("_donor").isNull(), F.lit("dropped")).otherwise(F.lit("backfilled")).alias("outcome"),
    )


def count_changes(
    counts: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION, measure: str = MEASURE
) -> DataFrame:
    """Per key and release: summed count, previous release of the key, its count, delta.

    The sum is a map-side combined aggregate; the window then sees one row per
    key and release, so its partitions stay small however skewed the input is.
    """
    per_release = counts.groupBy(*keys, version).agg(sum_clamped_agg(measure).alias(measure))
    w = Window.partitionBy(*keys).orderBy(version)
    return per_release.select(
        *keys,
        version,
        measure,
        F.lag(version).over(w).alias(f"prev_{version}"),
        F.lag(measure).over(w).alias(f"prev_{measure}"),
    ).withColumn("delta", difference_clamped(measure, f"prev_{measure}"))


def release_index(all_versions: DataFrame, version: str = VERSION) -> DataFrame:
    """Distinct release labels with their 1-based position and neighbours.

    Labels are shaped ``R<yyyy>Q<q>``, at most four per year, so this table is
    tiny and bounded by the label format; the global window over it is cheap and
    the result is safe to broadcast.
    """
    labels = all_versions.select(version).distinct()
    w = Window.orderBy(version)
    return labels.select(
        version,
        F.row_number().over(w).alias("_idx"),
        F.lag(version).over(w).alias("_prev"),
        F.lead(version).over(w).alias("_next"),
    )


def key_presence_gaps(
    counts: DataFrame, all_versions: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION
) -> DataFrame:
    """Per key: first and last release, releases present, and releases missed between."""
    per_key = counts.groupBy(*keys).agg(
        F.min(version).alias("first_vintage"),
        F.max(version).alias("last_vintage"),
        F.count_distinct(version).alias("n_present"),
    )
    idx = F.broadcast(release_index(all_versions, version))
    first = idx.select(F.col(version).alias("_fv"), F.col("_idx").alias("_fi"))
    last = idx.select(F.col(version).alias("_lv"), F.col("_idx").alias("_li"))
    joined = per_key.join(first, per_key["first_vintage"] == first["_fv"]).join(
        last, per_key["last_vintage"] == last["_lv"]
    )
    return joined.select(
        *keys, "first_vintage", "last_vintage", "n_present",
        ((F.col("_li") - F.col("_fi") + 1) - F.col("n_present")).cast("bigint").alias("n_missing"),
    )


def release_key_diff(
    presence: DataFrame, all_versions: DataFrame, keys: Sequence[str] = KEYS, version: str = VERSION
) -> DataFrame:
    """Keys present in exactly one of each release and the release before it.

    Each distinct ``(release, key)`` is emitted twice: once as "current" for its
    own release and once as "previous" for the next release; one aggregate per
    ``(compared release, key)`` then decides 'added' or 'dropped'.
    """
    idx = F.broadcast(release_index(all_versions, version))
    p = presence.select(version, *keys).distinct().join(idx, version)
    cur = p.filter(F.col("_prev").isNotNull()).select(
        F.col(version).alias("_cmp"), *keys, F.lit(1).alias("_cur"), F.lit(0).alias("_old"))
    old = p.filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("_cmp"), *keys, F.lit(0).alias("_cur"), F.lit(1).alias("_old"))
    both = cur.unionByName(old).groupBy("_cmp", *keys).agg(
        F.max("_cur").alias("_cur"), F.max("_old").alias("_old"))
    changed = both.filter(F.col("_cur") != F.col("_old"))
    return changed.select(
        F.col("_cmp").alias(version), *keys,
        F.when(F.col("_cur") == 1, F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
    )
