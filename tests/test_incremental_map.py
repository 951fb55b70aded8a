"""The map kept current by changes equals the map made from all files, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from vintagekit.operators.history import first_appearance, total_counts_long
from vintagekit.plans.growth_map import growth_map
from vintagekit.plans.incremental_map import IncrementalMap
from vintagekit.session import fresh_dir

ROWS = ("source_file string, vintage string, institution string, degree_level string, inst_level string, grad_cohort string, cipcode string, "
        "y1_ipeds_count string, y5_ipeds_count string, y10_ipeds_count string")


def _file(rng, name, vintage, rows=60):
    count = lambda: rng.choice(["0", "0", "0", "3", "12", "", "x", None])
    return [(name, vintage, rng.choice([*"abcdefgh", None]), rng.choice(["05", "07", None]), "I", "0000", rng.choice(["00", "00", "01"]),
             count(), "0", "0") for _ in range(rows)]


def _held(df):
    return Counter(tuple(r) for r in df.collect())


def test_map_follows_new_and_republished_files(spark):
    rng = random.Random(11)
    table = lambda rows: spark.createDataFrame(rows, ROWS)
    crosswalk = spark.createDataFrame([(c, f"u{c}", "1") for c in "abcdefg"], "opeid string, ipedsmatch string, source string")
    locations = spark.createDataFrame([(f"u{c}", c.upper(), "08", "1", "2") for c in "abcdef"],
                                      "UNITID string, NAME string, STFIP string, LAT string, LON string")
    store = IncrementalMap(spark, fresh_dir(spark, "incremental-map"))
    files: dict[str, list] = {}

    def check(changed, md5):
        copies = spark.createDataFrame([(name, md5) for name in changed], "source_file string, md5 string")
        everything = table([r for rows in files.values() for r in rows])
        worked_on = store.load(everything, copies, crosswalk, locations)
        assert _held(store.map_rows()) == _held(growth_map(everything, crosswalk, locations))
        first = first_appearance(total_counts_long(everything), date_parts=False)
        assert _held(store.first_appearances().select(first.columns)) == _held(first)
        return worked_on

    files |= {"one": _file(rng, "one", "R2020Q3", 15), "two": _file(rng, "two", "R2021Q1")}
    assert check(["one", "two"], None) > 0
    files["early"] = _file(rng, "early", "R2019Q1", 9)  # an older release arrives late
    assert check(["early"], "1") > 0
    files["one"] = [r for r in files["one"] if r[7] != "0"]  # published again with other content
    assert check(["one"], "2") > 0
    assert check(["one"], "2") == 0
    files["two"] = []  # taken back
    assert check(["two"], "3") > 0

    # A load that stopped before its commit left counts behind; nobody reads them.
    spark.createDataFrame([("z", "R2000Q1", "a", "05", 9, 5)], "source_file string, vintage string, institution string, degree_level string, "
                          "grad_count long, n long").write.parquet(f"{store.root}/counts/batch=stopped")
    files["last"] = [("last", "R2025Q1", r[2], r[3], "I", "0000", "00", "7", "0", "0") for r in files["one"] + files["early"] if r[6] == "00"]
    settled = {r.institution for r in store._latest("institutions").collect() if r.settled and all(s.until for s in r.settled)}
    touched = {r[2] for r in files["last"]}
    assert check(["last"], "4") == len(touched - settled) < len(touched)

    # Another lookup table: the whole map is made anew.
    crosswalk = crosswalk.where("opeid != 'a'")
    everything = table([r for rows in files.values() for r in rows])
    none = spark.createDataFrame([], "source_file string, md5 string")
    assert store.load(everything, none, crosswalk, locations) == 0
    store.load(everything, none, crosswalk, locations, all_institutions=True)
    assert _held(store.map_rows()) == _held(growth_map(everything, crosswalk, locations))
