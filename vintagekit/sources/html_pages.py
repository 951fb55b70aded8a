"""Links in the table of a listing page, and the page's validity.

A listing page is usable when it holds exactly one ``table`` element (nested
tables count) and every listed anchor has a link target.  Listed anchors are
strictly parent-to-child: an ``a`` directly in a ``td``, directly in a ``tr``
that has no ``th`` child, directly in the ``table``.  No ``tbody`` is implied,
so rows inside an explicit ``tbody`` do not match, and neither does an anchor
wrapped in another tag.

Parsing HTML needs a real tokenizer (Spark's ``xpath`` rejects ordinary HTML
such as ``<br>``), so pages go through one vectorised pandas UDF built on the
standard library's ``html.parser``: a small per-page helper that tracks the
stack of open elements.  Pages are independent, so the work spreads over all
tasks; everything after the parse (explode, filters, joins) is built-in Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code to Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "meta", "param", "source", "track", "wbr",
})

LISTING_TYPE = T.StructType([
    T.StructField("n_tables", T.IntegerType()),
    T.StructField("n_missing_href", T.IntegerType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
])


class _ListingParser(HTMLParser):
    """Tracks open elements; records anchors sitting in table > tr > td."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int]] = []
        self.next_id = 0
        self.n_tables = 0
        self.rows_with_th: set[int] = set()
        self.anchors: list[tuple[int, str | None]] = []  # (row id, href or None)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.n_tables += 1
        parent = self.stack[-1] if self.stack else None
        if tag == "th" and parent is not None and parent[0] == "tr":
            self.rows_with_th.add(parent[1])
        if tag == "a" and len(self.stack) >= 3:
            td, tr, table = self.stack[-1], self.stack[-2], self.stack[-3]
            if td[0] == "td" and tr[0] == "tr" and table[0] == "table":
                # A bare ``href`` is present with an empty value; a repeated one keeps the last.
                hrefs = [("" if v is None else v) for k, v in attrs if k == "href"]
                self.anchors.append((tr[1], hrefs[-1] if hrefs else None))
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, self.next_id))
            self.next_id += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return


def parse_listing(html: str | None) -> dict:
    """Number of tables, listed anchors without href, and listed hrefs in order.

    ``hrefs`` holds one entry per listed anchor in document order; an anchor
    without a link target is ``None`` there, so positions count every listed
    anchor.
    """
    if html is None:
        return {"n_tables": 0, "n_missing_href": 0, "hrefs": []}
    p = _ListingParser()
    p.feed(html)
    p.close()
    listed = [href for row, href in p.anchors if row not in p.rows_with_th]
    return {
        "n_tables": p.n_tables,
        "n_missing_href": sum(1 for h in listed if h is None),
        "hrefs": listed,
    }


@F.pandas_udf(LISTING_TYPE)
def _parse_listing_udf(html: pd.Series) -> pd.DataFrame:
    parsed = [parse_listing(h) for h in html]
    return pd.DataFrame({
        "n_tables": [p["n_tables"] for p in parsed],
        "n_missing_href": [p["n_missing_href"] for p in parsed],
        "hrefs": [p["hrefs"] for p in parsed],
    })


# Spark would otherwise run the parser again wherever a part of its result is used.
_parse_listing_udf = _parse_listing_udf.asNondeterministic()


def listing(html: Column | str) -> Column:
    """Column of ``struct<n_tables, n_missing_href, hrefs>`` for each page."""
    return _parse_listing_udf(F.col(html) if isinstance(html, str) else html)


def parsed_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Pages with their listing structure: ``page_id`` and ``listing``."""
    return pages.select(id_col, listing(html_col).alias("listing"))


def table_links(parsed: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per listed anchor with an href: page, 1-based position, href."""
    exploded = parsed.select(id_col, F.posexplode("listing.hrefs").alias("pos", "href"))
    return exploded.filter(F.col("href").isNotNull()).select(
        id_col, (F.col("pos") + 1).cast("int").alias("position"), "href")


def page_checks(parsed: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per page: table count, anchors missing href, validity and reason."""
    n_tables = F.col("listing.n_tables")
    n_missing = F.col("listing.n_missing_href")
    reason = (
        F.when(n_tables == 0, F.lit("no table"))
        .when(n_tables > 1, F.lit("several tables"))
        .when(n_missing > 0, F.lit("anchor without href"))
    )
    return parsed.select(
        id_col,
        n_tables.cast("int").alias("n_tables"),
        n_missing.cast("int").alias("n_missing_href"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def require_valid(checks: DataFrame) -> DataFrame:
    """Strict mode: fail the run on the first invalid page, else pass checks through.

    The check is a filter predicate calling ``raise_error``, so it runs on the
    executors as part of whatever action consumes the result and cannot be
    pruned away by the optimizer.
    """
    msg = F.concat(F.lit("invalid listing page "), F.col(checks.columns[0]).cast("string"),
                   F.lit(": "), F.col("reason"))
    return checks.filter(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(msg)))
