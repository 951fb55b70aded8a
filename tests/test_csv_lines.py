"""CSV text held as lines: checked against Python's csv module and edge cases."""

from __future__ import annotations

import csv
import os
from collections import Counter

import pytest

from vintagekit.sources import csv_lines as C
from vintagekit.sources.tables import read_table


def python_parse(rows):
    """Independent parse with the csv module: per file, header from line 1."""
    by_file = {}
    for source_file, line_no, line in rows:
        by_file.setdefault(source_file, []).append((line_no, line))
    cells, ragged = Counter(), set()
    for name, lines in by_file.items():
        lines.sort()
        text = {n: (ln[:-1] if ln.endswith("\r") else ln) for n, ln in lines}
        if 1 not in text:
            continue
        header = next(csv.reader([text[1][1:] if text[1].startswith("\ufeff") else text[1]]))
        for n, t in text.items():
            if n == 1 or t == "":
                continue
            fields = next(csv.reader([t]))
            if len(fields) != len(header):
                ragged.add((name, n))
                continue
            for i, (h, v) in enumerate(zip(header, fields)):
                cells[(name, n, i + 1, h, v)] += 1
    return cells, ragged


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_matches_python_csv(spark, data_root, scale):
    lines = read_table(spark, os.path.join(data_root, scale), "release_lines")
    expected_cells, expected_ragged = python_parse([tuple(r) for r in lines.collect()])
    recs = C.records(C.tokenize(lines))
    got_cells = Counter(tuple(r) for r in C.long_cells(recs).collect())
    got_ragged = {(r.source_file, r.line_no) for r in C.quarantined(recs).collect()}
    assert got_ragged == expected_ragged
    assert got_cells == expected_cells


# Made-up lines for the test: quoting, empty fields, stray CR, BOM and ragged rows.
EDGE_FILE = [
    ("edge_R2026Q1_s0001.csv", 1, "\ufeffa,b,c"),
    ("edge_R2026Q1_s0001.csv", 2, ',,'),
    ("edge_R2026Q1_s0001.csv", 3, '"x, y","say ""hi""",z\r'),
    ("edge_R2026Q1_s0001.csv", 4, ""),
    ("edge_R2026Q1_s0001.csv", 5, "1,2"),
    ("edge_R2026Q1_s0001.csv", 6, "1,2,3,4"),
    ("edge_R2026Q1_s0001.csv", 7, "a,b,c"),
    ("edge_R2026Q1_s0001.csv", 8, " p , q ,r\r\r"),
]


def test_edge_lines(spark):
    lines = spark.createDataFrame(EDGE_FILE, "source_file string, line_no long, line string")
    recs = C.records(C.tokenize(lines))
    wide = {r.line_no: (r.a, r.b, r.c) for r in C.wide_rows(recs, ["a", "b", "c", "d"]).collect()}
    assert wide == {
        2: ("", "", ""),
        3: ("x, y", 'say "hi"', "z"),
        7: ("a", "b", "c"),
        8: (" p ", " q ", "r\r"),
    }
    q = {r.line_no: (r.n_fields, r.n_expected, r.reason) for r in C.quarantined(recs).collect()}
    assert q == {5: (2, 3, "too few fields"), 6: (4, 3, "too many fields")}
    labels = {r.vintage for r in C.wide_rows(recs, ["a"]).collect()}
    assert labels == {"R2026Q1"}
    cat = [(r.position, r.column_name) for r in C.header_catalog(C.tokenize(lines)).orderBy("position").collect()]
    assert cat == [(1, "a"), (2, "b"), (3, "c")]
