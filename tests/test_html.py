"""Listing pages: strict parent-to-child link selection and page validity."""

from __future__ import annotations

import pytest

from vintagekit.operators.releases import release_links, release_manifest
from vintagekit.plans.discovery_jobs import RELEASE_FILE_PATTERN, RELEASE_URL_TEMPLATE, release_discovery
from vintagekit.sources.html_pages import page_checks, parse_listing, parsed_pages, require_valid, table_links

# Made-up listing pages for the test.
GOOD = """<html><body><h1>Index</h1><table>
<tr><th><a href="?C=N">Name</a></th><th>Size</th></tr>
<tr><td><a href="../">Parent</a></td></tr>
<tr><td valign="top"><img src="x.gif"></td><td><a href="R2018Q1/">R2018Q1/</a><br></td></tr>
<tr><td><a href="R2018Q1/">again</a></td><td><a href="latest/">latest</a></td></tr>
<tr><td><b><a href="R1999Q2/">wrapped</a></b></td></tr>
<tr><td><a href="R2020Q5/">bad quarter</a></td><td><a href="r2020q1/">lower</a></td></tr>
<tr><td><a href="https://x.org/R2022Q2/">absolute</a></td><td><a href="R2019Q4/?a=1&amp;b=2">q</a></td></tr>
<tr><td><a href="R2021Q3/">ok</a></td><th>late header cell</th></tr>
<tr><td><a href="R2022Q4/">last</a></td></tr>
</table></body></html>"""
NO_TABLE = "<html><body><p>Service unavailable</p></body></html>"
TWO_TABLES = "<table><tr><td><a href='R2018Q1/'>a</a></td></tr></table><table></table>"
NESTED = "<table><tr><td><table><tr><td>x</td></tr></table><a href='R2018Q1/'>a</a></td></tr></table>"
TBODY = "<table><tbody><tr><td><a href='R2018Q1/'>a</a></td></tr></tbody></table>"
NO_HREF = "<table><tr><td><a name='x'>a</a></td></tr><tr><td><a href='R2019Q2/'>b</a></td></tr></table>"


def test_parse_good_page():
    got = parse_listing(GOOD)
    assert got["n_tables"] == 1 and got["n_missing_href"] == 0
    assert got["hrefs"] == ["../", "R2018Q1/", "R2018Q1/", "latest/", "R2020Q5/", "r2020q1/",
                            "https://x.org/R2022Q2/", "R2019Q4/?a=1&b=2", "R2022Q4/"]


@pytest.mark.parametrize("html,n_tables,hrefs", [
    (NO_TABLE, 0, []),
    (TWO_TABLES, 2, ["R2018Q1/"]),
    (NESTED, 2, ["R2018Q1/"]),
    (TBODY, 1, []),
    (NO_HREF, 1, [None, "R2019Q2/"]),
    ("<table><tr><td><a href>e</a></td><td><A HREF='x/' href='R2020Q1/'>d</A></td></tr></table>", 1, ["", "R2020Q1/"]),
    ("<TABLE><TR><TD><a href='R2018Q2/'>u</a></TD></TR></TABLE><!-- <table> --><script>'<table>'</script>", 1,
     ["R2018Q2/"]),
])
def test_parse_dirty_pages(html, n_tables, hrefs):
    got = parse_listing(html)
    assert got["n_tables"] == n_tables
    assert got["hrefs"] == hrefs


def _pages(spark):
    pages = [(1, GOOD), (2, NO_TABLE), (3, TWO_TABLES), (4, NESTED), (5, TBODY), (6, NO_HREF)]
    return spark.createDataFrame(pages, "page_id long, html string")


def test_checks_and_links(spark):
    parsed = parsed_pages(_pages(spark))
    checks = {r.page_id: (r.n_tables, r.n_missing_href, r.valid, r.reason) for r in page_checks(parsed).collect()}
    assert checks == {
        1: (1, 0, True, None), 2: (0, 0, False, "no table"), 3: (2, 0, False, "several tables"),
        4: (2, 0, False, "several tables"), 5: (1, 0, True, None), 6: (1, 1, False, "anchor without href"),
    }
    links = {(r.page_id, r.position): r.href for r in table_links(parsed).collect()}
    assert links[(6, 2)] == "R2019Q2/" and (6, 1) not in links
    rel = {(r.page_id, r.position): r.vintage for r in release_links(table_links(parsed)).collect()
           if r.page_id == 1}
    assert rel == {(1, 2): "R2018Q1", (1, 3): "R2018Q1", (1, 9): "R2022Q4"}


def test_strict_mode_fails_on_invalid_page(spark):
    checks = page_checks(parsed_pages(_pages(spark)))
    with pytest.raises(Exception, match="invalid listing page"):
        require_valid(checks).collect()
    assert require_valid(checks.filter("valid")).count() == 2


def test_discovery_and_manifest(spark):
    found = release_discovery(_pages(spark))
    got = sorted((r.page_id, r.position, r.vintage, r.url, r.file_name) for r in found.collect())
    url = "https://stats.example.org/outcomes/{}/all/outcomes_all.csv.gz"
    assert got == [
        (1, 1, "R2018Q1", url.format("R2018Q1"), "outcomes_all_R2018Q1.csv.gz"),
        (1, 2, "R2018Q1", url.format("R2018Q1"), "outcomes_all_R2018Q1.csv.gz"),
        (1, 3, "R2022Q4", url.format("R2022Q4"), "outcomes_all_R2022Q4.csv.gz"),
    ]
    manifest = release_manifest(found, RELEASE_URL_TEMPLATE, RELEASE_FILE_PATTERN).collect()
    assert sorted(r.default_name for r in manifest) == ["outcomes_all.csv.gz"] * 2


def test_release_landing_lag(spark):
    from datetime import datetime

    from vintagekit.plans.discovery_jobs import release_landing_lag

    # Made-up snapshots and landing-area listing for the test.
    pages = spark.createDataFrame(
        [(1, GOOD, datetime(2022, 1, 10)), (2, GOOD, datetime(2022, 3, 1)), (3, NO_TABLE, datetime(2021, 1, 1))],
        "page_id long, html string, fetched_at timestamp")
    landed = spark.createDataFrame([
        ("/l/R2018Q1/outcomes_all_R2018Q1.csv.gz", "outcomes_all_R2018Q1.csv.gz", 10, datetime(2022, 1, 20)),
        ("/l/retry/outcomes_all_R2018Q1.csv.gz", "outcomes_all_R2018Q1.csv.gz", 12, datetime(2022, 2, 1)),
        ("/l/R2022Q4/outcomes_all_R2022Q4.csv.gz.part", "outcomes_all_R2022Q4.csv.gz.part", 0, datetime(2022, 1, 1)),
        ("/l/R2025Q4/outcomes_all_R2025Q4_s0000.csv", "outcomes_all_R2025Q4_s0000.csv", 5, datetime(2025, 11, 1)),
    ], "path string, file_name string, size_bytes long, modified_at timestamp")
    got = {r.vintage: (r.n_complete_copies, r.lag_days) for r in release_landing_lag(pages, landed).collect()}
    assert got == {"R2018Q1": (2, 10), "R2022Q4": (0, None), "R2025Q4": (1, None)}
