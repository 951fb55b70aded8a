"""Scalar rules: lenient integer reading, clamped sums and release dating."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vintagekit.functions import (
    LONG_MAX,
    LONG_MIN,
    lenient_long,
    quarter_start_month,
    release_quarter,
    release_year,
    release_year_month,
    sum_clamped,
    sum_clamped_agg,
)

LENIENT_CASES = [
    (None, None), ("", 0), ("abc", 0), ("n/a", 0), (" 7 ", 7), ("12.9", 12), ("1e3", 1), ("1,200", 1),
    ("-5x", -5), ("0x1A", 0), ("-1", -1), ("+42", 42), ("\t\n 9", 9), ("- 5", 0), ("007", 7),
    ("99999999999999999999", LONG_MAX), ("-99999999999999999999", LONG_MIN),
    ("9223372036854775807", LONG_MAX), ("9223372036854775808", LONG_MAX),
    ("-9223372036854775808", LONG_MIN), ("-9223372036854775809", LONG_MIN),
    ("0000000000000000000000012", 12), ("1" + "0" * 40, LONG_MAX),
]


def test_lenient_long(spark):
    df = spark.createDataFrame([(t,) for t, _ in LENIENT_CASES], "t string")
    got = dict(df.select("t", lenient_long("t").alias("v")).collect())
    assert got == dict(LENIENT_CASES)


def test_sum_clamped_null_and_overflow(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 2, 3), (LONG_MAX, 1, 0), (LONG_MIN, -1, 0)],
                               "a long, b long, c long")
    got = [r.s for r in df.select(sum_clamped("a", "b", "c").alias("s")).collect()]
    assert got == [6, None, LONG_MAX, LONG_MIN]


def test_sum_clamped_agg(spark):
    df = spark.createDataFrame([("x", LONG_MAX), ("x", 5), ("y", None), ("z", -3), ("z", None)], "k string, v long")
    got = dict(df.groupBy("k").agg(sum_clamped_agg("v").alias("s")).collect())
    assert got == {"x": LONG_MAX, "y": None, "z": -3}


@pytest.mark.parametrize("label,year,quarter,month,date", [
    ("R2021Q2", "2021", "2", "04", "2021-04"),
    ("R2018Q1", "2018", "1", "01", "2018-01"),
    ("R2019Q4", "2019", "4", "10", "2019-10"),
    ("R2020Q5", "2020", "5", None, None),
    ("R2020", "2020", "", None, None),
    ("R2020Q01", "2020", "01", None, None),
])
def test_release_dating(spark, label, year, quarter, month, date):
    row = spark.createDataFrame([(label,)], "v string").select(
        release_year("v").alias("y"), release_quarter("v").alias("q"),
        quarter_start_month(release_quarter("v")).alias("m"), release_year_month("v").alias("d")).first()
    assert (row.y, row.q, row.m, row.d) == (year, quarter, month, date)


def test_quarter_month_exact_text(spark):
    df = spark.createDataFrame([(" 1",), ("01",), ("1",)], "q string")
    got = dict(df.select("q", quarter_start_month(F.col("q")).alias("m")).collect())
    assert got == {" 1": None, "01": None, "1": "01"}
