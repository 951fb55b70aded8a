"""Report jobs on ten history rows, with every expected row derived by hand.

All values are made up for the test.  Institution A reports in each release (once twice
over) and gains a degree level, B starts with a count of zero and skips a release, and C
lacks a count and has no location.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vintagekit.operators.relational import broadcast_if_small
from vintagekit.plans import audit_jobs as AJ
from vintagekit.plans import history_jobs as HJ
from vintagekit.plans import map_jobs as MJ
from vintagekit.session import fresh_dir

Q1, Q3, Q2 = "R2020Q1", "R2020Q3", "R2021Q2"  # in release order
HISTORY = [
    (Q1, "A", "05", "00", "10", "0", "0"),
    (Q1, "A", "05", "52", "9x", "", "0"),
    (Q1, "B", "05", "00", "0", "0", "0"),
    (Q3, "A", "05", "00", "7", "0", "0"),
    (Q3, "A", "05", "00", "7", "0", "0"),
    (Q3, "A", "07", "00", "3", "0", "0"),
    (Q2, "A", "05", "00", "12", "0", "0"),
    (Q2, "B", "05", "00", "4", "0", "0"),
    (Q2, "B", "05", "00", "6", "0", "0"),
    (Q2, "C", "05", "00", "5", "1", None),
]

EXPECTED = {
    HJ.latest_release_counts_job: [
        (Q2, "A", "05", 12, "2021-04"), (Q3, "A", "07", 3, "2020-07"), (Q2, "B", "05", 4, "2021-04"),
        (Q2, "B", "05", 6, "2021-04"), (Q2, "C", "05", None, "2021-04")],
    HJ.count_change_between_releases_job: [
        ("A", "05", Q1, 10, None, None, None), ("A", "05", Q3, 14, Q1, 10, 4), ("A", "05", Q2, 12, Q3, 14, -2),
        ("A", "07", Q3, 3, None, None, None), ("B", "05", Q1, 0, None, None, None), ("B", "05", Q2, 10, Q1, 0, 10),
        ("C", "05", Q2, None, None, None, None)],
    HJ.key_presence_gaps_job: [
        ("A", "05", Q1, Q2, 3, 0), ("A", "07", Q3, Q3, 1, 0), ("B", "05", Q1, Q2, 2, 1), ("C", "05", Q2, Q2, 1, 0)],
    HJ.release_key_diff_job: [
        (Q3, "A", "07", "added"), (Q3, "B", "05", "dropped"), (Q2, "A", "07", "dropped"), (Q2, "B", "05", "added"),
        (Q2, "C", "05", "added")],
    HJ.backfill_audit_job: [("B", "05", Q1, Q2, 4, "backfilled")],
    HJ.institution_release_summary_job: [("A", 3, Q1, Q2, 6, 5, 2), ("B", 2, Q1, Q2, 3, 3, 1), ("C", 1, Q2, Q2, 1, 1, 1)],
    AJ.release_profile_job: [(Q1, 3, 2, 2, 0, 0, 0), (Q3, 3, 1, 3, 0, 0, 0), (Q2, 4, 3, 4, 0, 0, 1)],
    AJ.count_value_audit_job: [
        (Q1, "y1_ipeds_count", 0, 0, 1, 2), (Q1, "y5_ipeds_count", 0, 1, 0, 2), (Q1, "y10_ipeds_count", 0, 0, 0, 3),
        (Q3, "y1_ipeds_count", 0, 0, 0, 3), (Q3, "y5_ipeds_count", 0, 0, 0, 3), (Q3, "y10_ipeds_count", 0, 0, 0, 3),
        (Q2, "y1_ipeds_count", 0, 0, 0, 4), (Q2, "y5_ipeds_count", 0, 0, 0, 4), (Q2, "y10_ipeds_count", 1, 0, 0, 3)],
    AJ.duplicate_row_audit_job: [(Q1, 3, 3, 0, 0), (Q3, 3, 2, 1, 0), (Q2, 4, 4, 0, 1)],
    MJ.partner_growth_timeline_job: [("2020-01", 2, 2, 14, 14), ("2020-07", 0, 2, 3, 17)],
    MJ.new_partners_by_state_job: [("08", "2020-01", 1), ("48", "2020-01", 1)],
    MJ.state_degree_subtotals_job: [
        ("08", "05", "2020-01", 10, 1), ("08", "07", "2020-07", 3, 1), ("48", "05", "2020-01", 4, 1)],
}


@pytest.fixture(scope="module")
def tables(spark):
    root = fresh_dir(spark, "report-tables")
    history = spark.createDataFrame(HISTORY, "vintage string, institution string, degree_level string, cipcode string, "
                                             "y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string")
    history.withColumns({
        "inst_level": F.lit("I"), "grad_cohort": F.lit("0000"), "source_file": F.lit("f.csv"),
        "ingested_at": F.lit("2021-06-01 00:00:00").cast("timestamp")}).write.parquet(f"{root}/release_rows.parquet")
    spark.createDataFrame([("A", "1", "1"), ("B", "2", "1"), ("C", "3", "5")], "opeid string, ipedsmatch string, source string"
                          ).write.parquet(f"{root}/crosswalk_rows.parquet")
    spark.createDataFrame([("1", "Alder", "08", "39.7", "-104.9"), ("2", "Birch", "48", "30.2", "-97.7")],
                          "UNITID string, NAME string, STFIP string, LAT string, LON string"
                          ).write.parquet(f"{root}/school_locations.parquet")
    return root


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_rows(spark, tables, job):
    want = EXPECTED[job]
    got = [tuple(r)[: len(want[0])] for r in job(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_large_lookup_sides_are_shuffled_with_the_same_result(spark):
    left = spark.range(50).withColumn("k", F.col("id") % 7)
    right = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    small, large = (left.join(broadcast_if_small(right, limit), "k") for limit in (1 << 20, 0))
    assert sorted(small.collect()) == sorted(large.collect())
    plans = [d._jdf.queryExecution().sparkPlan().toString() for d in (small, large)]
    assert "BroadcastHashJoin" in plans[0] and "ShuffledHashJoin" in plans[1]
