"""Append-once history loads and the merged first-appearance table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from vintagekit.operators.history import first_appearance, total_counts_long
from vintagekit.plans.first_appearance_store import FirstAppearanceStore, first_appearance_upsert
from vintagekit.plans.history_store import INGEST_COLUMNS, HistoryStore
from vintagekit.session import fresh_dir
from vintagekit.sources import csv_lines as C
from vintagekit.sources.snapshots import read_table_at, write_table
from vintagekit.sources.tables import read_table

HIST_COLS = ["vintage", "source_file", "institution", "degree_level", "y1_ipeds_count", "label_institution"]


def _rows(df):
    return Counter(tuple(r) for r in df.select(*HIST_COLS).collect())


def test_load_once_and_rerun_is_noop(spark, sf001):
    base = read_table(spark, sf001, "release_rows")
    lines = read_table(spark, sf001, "release_lines")
    store = HistoryStore(spark, fresh_dir(spark, "store-test"))
    first = store.load(lines, base)
    assert first.batch is not None
    after_one = _rows(store.history(base))
    again = store.load(lines, base)
    assert again.batch is None
    assert _rows(store.history(base)) == after_one
    expected = base.count() + C.accepted(C.records(C.tokenize(lines))).count()
    assert sum(after_one.values()) == expected
    counts = {r.source_file: (r.n_accepted, r.n_rejected) for r in first.files.collect()}
    assert set(counts) == {r[0] for r in lines.select("source_file").distinct().collect()}
    assert store.quarantine().count() == sum(v[1] for v in counts.values())


def test_stopped_load_is_invisible_and_redone(spark, sf001):
    base = read_table(spark, sf001, "release_rows")
    lines = read_table(spark, sf001, "release_lines")
    root = fresh_dir(spark, "store-crash")
    store = HistoryStore(spark, root)
    # A load that wrote its rows but stopped before committing its manifest.
    recs = C.records(C.tokenize(lines))
    C.wide_rows(recs, INGEST_COLUMNS).drop("line_no").withColumns(
        {"ingested_at": F.current_timestamp(), "load_batch": F.lit("stopped")}
    ).write.partitionBy("vintage", "load_batch").parquet(store.history_path)
    assert store.history(base).count() == base.count()
    store.load(lines, base)
    clean = HistoryStore(spark, fresh_dir(spark, "store-clean"))
    clean.load(lines, base)
    assert _rows(store.history(base)) == _rows(clean.history(base))


def test_first_appearance_upsert_equals_batch(spark, sf001):
    history = read_table(spark, sf001, "release_rows")
    lines = read_table(spark, sf001, "release_lines")
    new_rows = C.wide_rows(C.records(C.tokenize(lines)), INGEST_COLUMNS)
    root = fresh_dir(spark, "upsert-test")
    got = first_appearance_upsert(spark, root, history, new_rows)
    cols = ["vintage", "institution", "degree_level", "grad_count"]
    union = history.select(*[c for c in history.columns]).unionByName(
        new_rows.drop("line_no", "label_institution"), allowMissingColumns=True)
    want = first_appearance(total_counts_long(union), date_parts=False)
    assert Counter(tuple(r) for r in got.select(*cols, "date_release").collect()) == \
        Counter(tuple(r) for r in want.select(*cols, "date_release").collect())
    store = FirstAppearanceStore(spark, root)
    last = new_rows.filter(F.col("vintage") == new_rows.agg(F.max("vintage")).first()[0])
    assert store.merge(last) is False
    assert store.published().count() == got.count()


def test_zero_key_restored_by_later_donor(spark):
    # Made-up history: key k has only zero counts until a later release.
    cols = "vintage string, institution string, degree_level string, inst_level string, grad_cohort string, " \
           "cipcode string, y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string"
    old = spark.createDataFrame([("R2018Q1", "k", "05", "I", "0000", "00", "0", "0", "0"),
                                 ("R2018Q4", "k", "05", "I", "0000", "00", "0", "", "")], cols)
    new = spark.createDataFrame([("R2019Q2", "k", "05", "I", "0000", "00", "3", "4", "5")], cols)
    store = FirstAppearanceStore(spark, fresh_dir(spark, "upsert-zero"))
    store.merge(old)
    assert store.published().count() == 0
    store.merge(new)
    assert [(r.vintage, r.grad_count) for r in store.published().collect()] == [("R2018Q1", 12)]


def test_refresh_rerun_gives_same_map(spark, sf001):
    from vintagekit.plans.store_jobs import refresh

    root = fresh_dir(spark, "refresh-test")
    first = refresh(spark, sf001, f"{root}/store", f"{root}/csv1")
    rows1 = Counter(tuple(r) for r in first.map_rows.collect())
    assert first.loaded_files.count() > 0
    second = refresh(spark, sf001, f"{root}/store", f"{root}/csv2")
    assert second.loaded_files.count() == 0
    assert Counter(tuple(r) for r in second.map_rows.collect()) == rows1
    lines1 = spark.read.text(f"{root}/csv1").count()
    assert lines1 == sum(rows1.values()) + 1


def test_merge_rewrites_only_touched_buckets(spark):
    cols = "vintage string, institution string, degree_level string, inst_level string, grad_cohort string, " \
           "cipcode string, y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string"
    # Made-up history: many keys first, then a release touching one key only.
    old = spark.createDataFrame([("R2018Q1", f"{i:08d}", "05", "I", "0000", "00", "1", "0", "0") for i in range(50)],
                                cols)
    new = spark.createDataFrame([("R2019Q2", "00000007", "05", "I", "0000", "00", "9", "0", "0")], cols)
    store = FirstAppearanceStore(spark, fresh_dir(spark, "upsert-buckets"), buckets=8)
    store.merge(old)
    before = dict(store.current_versions())
    store.merge(new)
    after = dict(store.current_versions())
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    assert store.published().count() == 50


def test_later_file_of_merged_release_counts(spark):
    """Two files of one release merged in turn equal the batch result (made-up rows)."""
    columns = "vintage string, source_file string, institution string, degree_level string, inst_level string, " \
              "grad_cohort string, cipcode string, y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string"
    row = lambda file, who, n: ("R2025Q4", file, who, "05", "I", "0000", "00", n, "0", "0")
    first = spark.createDataFrame([row("a.csv", "00000100", "5")], columns)
    second = spark.createDataFrame([row("b.csv", "00000200", "7"), row("b.csv", "00000100", "6")], columns)
    store = FirstAppearanceStore(spark, fresh_dir(spark, "upsert-files"))
    assert store.merge(first) and store.merge(second)
    want = {("00000100", 5), ("00000100", 6), ("00000200", 7)}
    assert {(r.institution, r.grad_count) for r in store.published().collect()} == want
    assert not store.merge(first.union(second))
    assert store.published().count() == 3


def test_rows_of_one_release_are_written_by_several_tasks(spark):
    # Made-up rows, all of one release and read by one task.
    df = spark.range(0, 200_000, 1, 1).select(F.lit("R2020Q1").alias("vintage"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    path, size = fresh_dir(spark, "pieces"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        write_table(df, path)
    finally:
        spark.conf.unset(size)
    table = read_table_at(spark, path, df.schema)
    assert len(table.inputFiles()) > 1
    assert table.exceptAll(df).isEmpty() and table.count() == df.count()
