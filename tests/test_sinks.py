"""CSV export dialect and the stored, release-partitioned table."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from vintagekit.plans.store_jobs import stage_history
from vintagekit.session import fresh_dir
from vintagekit.sources import snapshots
from vintagekit.sources.snapshots import read_table_at, write_table

# Made-up rows for the test: fields needing quotes, NULL and '' both present.
ROWS = [
    ("00000100", 175, "2020-07", "05", "Alder College, Main", "08", "39.70", "-104.90"),
    ("00000200", None, "2020-07", "00", 'The "Summit" School', "", None, " 1 "),
    ("00000300", -3, None, "07", "Line\nBreak\rCollege", "48", "", ""),
]
COLS = ["opeid", "grad_count", "date_release", "degree_level", "name", "st", "lat", "lon"]


def python_csv(rows) -> list[str]:
    buf = io.StringIO()
    w = csv.writer(buf)  # default dialect: minimal quoting, CRLF
    w.writerow(COLS)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue()


def test_stage_table_refuses_then_replaces(spark):
    rows = [("R2020Q1", "a", ""), ("R2020Q1", "a", ""), ("R2021Q2", None, "007")]
    df = spark.createDataFrame(rows, "vintage string, x string, y string")
    path = fresh_dir(spark, "stage-test")
    back = stage_history(df, path)
    assert sorted(back.collect(), key=str) == sorted(df.select(*back.columns).collect(), key=str)
    with pytest.raises(Exception):
        stage_history(df.limit(1), path)
    assert spark.read.parquet(path).count() == 3
    assert stage_history(df.filter("vintage = 'R2021Q2'"), path, replace=True).count() == 1


def test_stopped_replacement_leaves_the_old_table(spark, monkeypatch):
    df = spark.createDataFrame([("R2020Q1", 1), ("R2021Q2", 2)], "vintage string, x long")
    path = fresh_dir(spark, "snapshot-test")
    with pytest.raises(FileNotFoundError):
        read_table_at(spark, path)
    write_table(df, path)
    held = lambda: sorted(tuple(r) for r in read_table_at(spark, path, df.schema).collect())
    broken = F.when(F.col("x") == 2, F.raise_error("stopped").cast("long")).otherwise(F.col("x"))
    with pytest.raises(Exception, match="stopped"):  # half way through the rows
        write_table(df.withColumn("x", broken), path, replace=True)
    with monkeypatch.context() as m:  # all rows written, but not committed
        m.setattr(snapshots, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_table(df.limit(1), path, replace=True)
    assert held() == [("R2020Q1", 1), ("R2021Q2", 2)]
    before = read_table_at(spark, path, df.schema)
    write_table(before.where("x = 2"), path, replace=True)  # made from the table that it replaces
    assert held() == [("R2021Q2", 2)] and before.count() == 2
