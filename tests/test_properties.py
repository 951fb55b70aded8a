"""Laws checked on generated histories against brute-force Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintagekit.operators.history import first_appearance, total_counts_long

COLS = ("vintage string, institution string, degree_level string, inst_level string, grad_cohort string, "
        "cipcode string, y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string")

# Made-up rows: a few keys, releases and count texts, including blanks and NULL.
row = st.tuples(
    st.sampled_from(["R2018Q1", "R2018Q4", "R2019Q2", "R2020Q3"]),
    st.sampled_from(["00000100", "00000200", "00444400"]),
    st.sampled_from(["05", "07", "", "00"]),
    st.sampled_from(["I", "I", "I", "S"]),
    st.sampled_from(["0000", "0000", "2016"]),
    st.sampled_from(["00", "00", "52"]),
    st.sampled_from(["0", "0", "3", "", " 7 ", "-2", "n/a", None]),
    st.sampled_from(["0", "1", ""]),
    st.sampled_from(["0", "2", None]),
)


def lenient(t):
    if t is None:
        return None
    s = t.lstrip(" \t\n\x0b\f\r")
    sign, i = 1, 0
    if s[:1] and s[0] in "+-":
        sign, i = (-1 if s[0] == "-" else 1), 1
    j = i
    while j < len(s) and s[j].isdigit():
        j += 1
    return sign * int(s[i:j]) if j > i else 0


def brute_first_appearance(rows):
    counts = defaultdict(list)
    for r in rows:
        if (r[3], r[4], r[5]) != ("I", "0000", "00"):
            continue
        parts = [lenient(x) for x in r[6:9]]
        g = None if any(p is None for p in parts) else sum(parts)
        counts[(r[1], r[2])].append((r[0], g))
    out = Counter()
    for key, rs in counts.items():
        first = min(v for v, _ in rs)
        nz = [v for v, g in rs if g is not None and g != 0]
        donor = None
        if nz:
            dv = min(nz)
            donor = min(g for v, g in rs if v == dv and g is not None and g != 0)
        for v, g in rs:
            if v != first:
                continue
            if g == 0:
                g = donor if donor is not None else 0
            if g == 0:
                continue
            out[(v, key[0], key[1], g)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_first_appearance_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    got = first_appearance(total_counts_long(df), date_parts=False)
    assert Counter(tuple(r) for r in got.select("vintage", "institution", "degree_level", "grad_count")
                   .collect()) == brute_first_appearance(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.permutations(list(range(9))))
def test_row_and_column_order_do_not_matter(spark, rows, perm):
    names = [c.split()[0] for c in COLS.split(", ")]
    shuffled = spark.createDataFrame([tuple(r[i] for i in perm) for r in reversed(rows)],
                                     ", ".join(f"{names[i]} string" for i in perm))
    a = first_appearance(total_counts_long(spark.createDataFrame(rows, COLS)))
    b = first_appearance(total_counts_long(shuffled.repartition(3)))
    assert Counter(a.collect()) == Counter(b.collect())


def test_sorted_positions_are_a_permutation(spark, sf001):
    from vintagekit.plans.history_jobs import sort_history_job

    rows = sort_history_job(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [tuple("" if v is None else v for v in (r.vintage, r.institution, r.degree_level)) for r in ordered]
    assert keys == sorted(keys)


def test_hot_key_third_of_rows(spark):
    """One key holds a third of all rows as exact copies; results stay whole."""
    import duckdb

    from vintagekit.plans.sql_text import FIRST_APPEARANCE_ROWS_SQL

    n = 60_000
    # Made-up history built by Spark: ids below n/3 are copies of one hot row.
    ids = spark.range(n).select(F.col("id"))
    hot = F.col("id") < n // 3
    rel = F.concat(F.lit("R"), (2018 + F.col("id") % 4).cast("string"), F.lit("Q"), (1 + F.col("id") % 3).cast("string"))
    df = ids.select(
        F.when(hot, F.lit("R2018Q1")).otherwise(rel).alias("vintage"),
        F.when(hot, F.lit("00444400")).otherwise(F.format_string("%08d", F.col("id") % 997)).alias("institution"),
        F.when(hot, F.lit("05")).otherwise(F.format_string("%02d", F.col("id") % 5)).alias("degree_level"),
        F.lit("I").alias("inst_level"), F.lit("0000").alias("grad_cohort"), F.lit("00").alias("cipcode"),
        F.when(hot, F.lit("5")).otherwise((F.col("id") % 7).cast("string")).alias("y1_ipeds_count"),
        F.lit("0").alias("y5_ipeds_count"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.lit("1")).alias("y10_ipeds_count"),
    )
    got = Counter(tuple(r) for r in first_appearance(total_counts_long(df), date_parts=False)
                  .select("vintage", "institution", "degree_level", "grad_count").collect())
    con = duckdb.connect()
    con.register("release_rows", df.toPandas())
    want = Counter(tuple(r) for r in con.execute(FIRST_APPEARANCE_ROWS_SQL).fetchall())
    assert got == want
    assert got[("R2018Q1", "00444400", "05", 6)] >= n // 3 - n // 33 - 1


def test_as_of_last_release_is_the_map(spark, sf001):
    from vintagekit.plans.map_jobs import growth_map_as_of_job, growth_map_job

    full = Counter(tuple(r) for r in growth_map_job(spark, sf001).collect())
    assert Counter(tuple(r) for r in growth_map_as_of_job(spark, sf001, as_of="R9999Q4").collect()) == full
    early = growth_map_as_of_job(spark, sf001, as_of="R2018Q4")
    assert early.filter(F.col("date_release") > "2018-10").count() == 0


def test_lost_rows_plus_placed_rows_equal_first_appearances(spark, sf001):
    from vintagekit.plans.map_jobs import attach_locations_job, unmatched_key_audit_job
    from vintagekit.plans.history_jobs import first_appearance_job

    lost = unmatched_key_audit_job(spark, sf001).agg(F.sum("n_rows")).first()[0] or 0
    placed = attach_locations_job(spark, sf001).count()
    assert lost + placed == first_appearance_job(spark, sf001).count()
    per_inst = unmatched_key_audit_job(spark, sf001).groupBy("institution").count()
    assert per_inst.filter("count > 1").count() == 0
