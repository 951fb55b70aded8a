"""URL filter: allow and block rules for hosts, then a weighted vocabulary.

A URL is judged in two steps.  The longest rule whose host and path fit decides.
Where no rule fits, one Aho-Corasick pass counts vocabulary terms in host and path:
a strict term rejects alone, soft terms only when several different ones occur.  A
term counts only as a whole word, so that ``assess`` holds no shorter term.

Rules are a few literal conditions and run as Spark SQL expressions.  The vocabulary
runs in a pandas UDF over the two short address columns only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.sources.tables import read_table

#: (verdict, host, path): the rule holds for the host and its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: One of these words is enough to reject an address.
STRICT_TERMS = ("casino", "porn", "xxx", "viagra", "spam", "malware", "phishing", "escorts")
#: Words that are common in good addresses too; several different ones reject.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "bonus", "cheap", "farm", "free", "loan", "loans", "pill", "pills",
    "poker", "sex", "slots", "track", "tracker", "win", "x",
)
SOFT_HITS = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule; null where none fits."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found.append(F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*reversed(found))


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def rejects(address: str, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int) -> bool:
    """Whether the lower-case address holds a strict term or ``soft_hits`` different soft ones."""
    hits = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(address):
        before, after = address[end - len(term):end - len(term) + 1] if end >= len(term) else "", address[end + 1:end + 2]
        if before.isalnum() or after.isalnum():
            continue
        if is_strict:
            return True
        hits.add(term)
    return len(hits) >= soft_hits


def url_verdicts(pages: DataFrame, url_col: str = "url", *, keep: Sequence[str] = (),
                 rules: Iterable[tuple[str, str, str]] = RULES, strict: Sequence[str] = STRICT_TERMS,
                 soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> DataFrame:
    """``keep`` columns, then ``host, path, rule, verdict`` for every row.

    Null, empty and malformed URLs have an empty host and path, fit no rule and hold no
    term, so they are allowed.  Repeated rows are judged alike and all stay.  A kept column
    named like a result gives way to it.
    """
    keep = [c for c in keep if c not in ("host", "path", "rule", "verdict")]
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("string")
    def by_words(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series(["block" if rejects(f"{h}{p.lower()}", strict, soft, soft_hits) else "allow"
                          for h, p in zip(host, path)])

    split = pages.select(*[F.col(c) for c in keep], host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = split.withColumn("_rule", rule_for(host, path, rules)).withColumn("_words", by_words(host, path))
    return judged.select(*keep, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", "_words").alias("verdict"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every stored page."""
    return url_verdicts(read_table(spark, tables_dir, "pages"), keep=["page_id"])
