"""The map straight from CSV files, reloading republished files, and map review jobs.

All files and rows are made up for the tests.
"""

from __future__ import annotations

import gzip
from collections import Counter

import pytest
from vintagekit.plans.map_review_jobs import changed_rows, map_frames, map_point_check
from vintagekit.plans.republished_history import ReplaceableHistory
from vintagekit.session import fresh_dir

DETAIL = "opeid string, grad_count long, date_release string, degree_level string, name string, st string, lat string, lon string"


def _noted(text: str) -> str:
    """The CSV text with a first column whose cells hold a quote, a comma and a line break."""
    head, *rows = text.split("\n")
    return "\n".join([f"note,{head}", *(f'"a"",\nb",{r}' for r in rows)])


def test_republished_file_replaces_its_rows_once(spark):
    rows = lambda *r: spark.createDataFrame(r, "source_file string, value string")
    copies = lambda *r: spark.createDataFrame(r, "source_file string, md5 string")
    held = lambda store: Counter(tuple(r) for r in store.rows().collect())
    first = rows(("a", "1"), ("a", "1"), ("b", "2"), ("b", "2"))
    store = ReplaceableHistory(spark, fresh_dir(spark, "replaceable"), first.schema)
    assert held(store) == Counter()
    assert store.load(first, copies(("a", None), ("b", None)))
    assert held(store) == {("a", "1"): 2, ("b", "2"): 2}
    # A load that stopped after writing rows, before its commit.
    first.selectExpr("*", "'stopped' as load_batch").write.mode("append").partitionBy("load_batch").parquet(store.rows_path)
    assert store.load(rows(("a", "3"), ("b", "9")), copies(("a", "x")))
    assert held(store) == {("a", "3"): 1, ("b", "2"): 2}
    assert not store.load(rows(("a", "4")), copies(("a", "x")))
    assert not store.load(first, copies(("a", None)))
    assert held(store) == {("a", "3"): 1, ("b", "2"): 2}


def test_frames_keep_institutions_from_their_entry_on(spark):
    detail = spark.createDataFrame([
        ("p", 5, "2020-01", "05", "P", "08", "1", "2"), ("p", 5, "2020-01", "05", "P", "08", "1", "2"),
        ("p", 1, "2021-01", "07", "P", "08", "1", "2"), ("q", None, "2020-07", "05", "Q", "09", "3", "4"),
        ("r", 7, None, "05", "R", "09", "3", "4")], DETAIL)
    got = {(r.frame_date, r.opeid): (r.grad_count, r.is_new) for r in map_frames(detail).collect()}
    assert got == {("2020-01", "p"): (10, True), ("2020-07", "p"): (10, False), ("2021-01", "p"): (11, False),
                   ("2020-07", "q"): (None, True), ("2021-01", "q"): (None, False)}


@pytest.mark.parametrize("lat,lon,fine", [
    ("39.70", "-104.90", True), ("-90.0", "180", True), ("090", "0179.9", True), ("90.01", "0", False), ("0", "180.5", False),
    ("1.", "0", False), (" 1", "0", False), ("+1", "0", False), ("1\n", "0", False), ("", "0", False), (None, "0", False), ("1e1", "0", False)])
def test_points_out_of_range_are_named(spark, lat, lon, fine):
    detail = spark.createDataFrame([("p", 1, "2020-01", "05", "P", "08", lat, lon)], DETAIL)
    assert [r.problem for r in map_point_check(detail).collect()] == ([] if fine else ["point"])


def test_other_problems_are_counted(spark):
    detail = spark.createDataFrame([("p", -1, None, "05", "  ", "08", "1", "1"), ("p", None, "2020-01", "05", "", "08", "1", "1")], DETAIL)
    assert {tuple(r) for r in map_point_check(detail).collect()} == {("p", "name", 2), ("p", "count", 2), ("p", "date", 1)}


def test_changed_rows_count_repeats_and_nulls(spark):
    rows = lambda *r: spark.createDataFrame([(x,) for x in r], "x string")
    got = {tuple(r) for r in changed_rows(rows("a", "a", None, "b"), rows("a", None, "", "c")).collect()}
    assert got == {("a", 2, 1), ("b", 1, 0), ("", 0, 1), ("c", 0, 1)}
