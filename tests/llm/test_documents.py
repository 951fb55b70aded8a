"""Filters and near-duplicate operators against brute force, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD
from vintagekit.llm.arrow_rows import stored
from vintagekit.llm.html_text import extract_text, main_text
from vintagekit.llm.near_duplicates import drop_copies, near_duplicates, shingles
from vintagekit.llm.near_vectors import near_vectors
from vintagekit.llm.quality_rules import certified_cutoffs, judged_apart, measure, quality_verdicts, rejects_few
from vintagekit.llm.toxicity import CATEGORIES, terms, toxicity_chain, toxicity_scores
from vintagekit.llm.url_filter import url_verdicts


def _components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(docs):
    rng = random.Random(5)
    texts = {}
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 6, 40, 200]))]
        for k in range(rng.randrange(1, 25)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(500)}"
            texts[100 * base + k] = " ".join(copy)
    sets = {i: set(shingles(t, 4).tolist()) for i, t in texts.items()}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    rows = near_duplicates(docs(texts.items()), words=4).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (c, len(sets[i]), c == i) for i, c in want.items()}


@pytest.mark.parametrize("block", [512, 64])
def test_near_copies_inside_a_large_family_are_found(docs, block):
    """Made-up texts, all 0.75 alike; every second one is 0.80 alike with the one before it."""
    frame = [f"f{k}" for k in range(600)]
    texts = [(i, " ".join(frame + [f"p{i // 2}-{k}" for k in range(23)] + [f"o{i}-{k}" for k in range(77)])) for i in range(400)]
    rows = near_duplicates(docs(texts), words=1, block=block).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i, _ in texts}


def test_odd_documents_link_as_stated(odd):
    rows = near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert all(r.kept for r in rows)
    assert drop_copies(odd).columns == odd.columns and drop_copies(odd).count() == odd.count()
    assert near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [16_384, 32])
def test_near_vectors_equal_brute_force(spark, cell):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    x = np.concatenate([base + s * rng.standard_normal(base.shape) for s in (0, 0, 0.05, 0.2, 0.3)])
    label = np.tile(np.arange(40) % 2, 5)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    want = _components(range(len(x)), list(zip(*np.nonzero(close))))
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, x[0].tolist(), None), (1004, [None, 1.0], 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + odd
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell=cell, block=64).collect()}
    links = sum(n for n, _ in got.values())
    assert close.sum() * 0.98 <= links <= close.sum()
    assert all(got[i] == (0, i) for i in range(1000, 1005))
    if links == close.sum():
        assert all(got[i] == (close[i].sum(), want[i]) for i in range(len(x)))


def test_measures_of_one_text():
    text = "A b c\nA b c\n\n# b c A b c\n"
    n_words, chars, symbols, repeated_lines, repeated = measure(text)[:5]
    assert (n_words, chars, symbols, repeated_lines, repeated) == (12, 12, 1, 1, 12 - 1)


def test_cutoffs_hold_their_promise(spark, docs):
    assert not rejects_few(0, 100, 0.01, 0.001) and rejects_few(0, 1000, 0.01, 0.001)
    rng = random.Random(7)
    good = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(1200)]
    bad = [(i, " ".join(f"w{rng.randrange(10**6)}##" for _ in range(60))) for i in range(2000, 2100)]
    labels = spark.createDataFrame([(i, int(i < 2000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_verdicts(docs(good + bad), labels).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_languages_with_few_good_documents_share_cutoffs(spark, docs):
    """Made-up texts; the second and third language have 405 good ones each, half of them for the test."""
    assert judged_apart({"a": 1000, "b": 400, "c": 300}, 0.01, 0.05) == ["a"] and judged_apart({"a": 100}, 0.01, 0.05) == []
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" + "##" * (i % 10 == 9) for _ in range(60))) for i in range(1800)]
    table = docs(rows).withColumn("lang", F.when(F.col("doc_id") < 900, "en").when(F.col("doc_id") < 1350, "de").otherwise("fr"))
    labels = spark.createDataFrame([(i, int(i % 10 < 9)) for i, _ in rows], "doc_id long, quality int")
    assert {r.doc_id for r in quality_verdicts(table, labels).where("kept").collect()} == {i for i, _ in rows if i % 10 < 9}


def test_all_cutoffs_together_keep_the_promise(spark):
    """Made-up measures: each of the five rates is high in 0.4% of the good documents, in different ones,
    so that three rules would reject more than the 1% allowed."""
    bad = F.col("id") % 6 == 0
    high = lambda seed: F.when(bad | (F.rand(seed) < 0.004), 40).otherwise(0)
    rows = spark.range(72_000, numPartitions=4).select(
        F.col("id").alias("doc_id"), (F.col("id") / 24_000).cast("int").cast("string").alias("stratum"), F.lit(100).alias("n_words"),
        F.lit(100).alias("n_lines"), (~bad).cast("int").alias("quality"),
        *[high(k).alias(m) for k, m in enumerate(["n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_capitals"])])
    rows = stored(rows, "measures")
    found = certified_cutoffs(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert len(found) == 3 and all(1 <= len(rules) <= 2 for rules in found.values())


def test_quality_of_odd_documents(spark, odd):
    labels = spark.createDataFrame([(7, 1), (8, None), (None, 0), (4, 1), (4, 0)], "doc_id long, quality int")
    rows = quality_verdicts(odd, labels).collect()
    assert len(rows) == odd.count() and not any(r.kept for r in rows) and all(r.base_failed for r in rows)
    assert quality_verdicts(odd.limit(0), labels).count() == 0 == quality_verdicts(odd, labels.limit(0)).where("kept").count()


def test_toxic_texts_are_found_on_held_out_rows(spark, docs):
    """Insults here are made up for the test."""
    rng = random.Random(8)
    rude = ("idiot", "moron", "pathetic", "trash")
    rows, truth = [], {}
    for i in range(800):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        truth[i] = int(i % 5 == 0)
        rows.append((i, " ".join(words + rng.sample(rude, 2 * truth[i]))))
    labels = spark.createDataFrame([(i, t) for i, t in truth.items() if i < 400], "doc_id long, toxic int")
    chain = toxicity_chain(docs(rows), labels)
    found = {r.doc_id: r for r in toxicity_scores(docs(rows), chain).collect()}
    assert all(found[i].kept == (not truth[i]) for i in range(400, 800))
    assert all(0 <= found[0][c] <= 1 for c in CATEGORIES)
    assert toxicity_chain(docs(rows), labels.where("toxic = 0")) is None
    assert toxicity_scores(docs(rows), None).where("not kept").count() == 0


def test_page_text_is_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie notice">We use cookies, always, everywhere.</div><article><h1>Head &amp; tail</h1><p>First, long
    paragraph <b>with</b> text,<br>more text, and commas.<p>Of.</p></article><section class="comments"><p>Great, great,
    great post, really, really, good.</p></section><form><p>Name, mail, text</p></form><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & tail\nFirst, long paragraph with text, more text, and commas.\nOf."
    assert main_text("<b>" * 3000 + "deep, text") == "deep, text"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_short_sections_beside_a_long_one_stay(around):
    long = "".join(f"<p>Part {k}, with words, commas, and more words.</p>" for k in range(20))
    page = f"""<body><{around}><section><p>A short start.</p></section><section>{long}</section><ul><li>One point</li></ul>
    <table><tr><td>7</td></tr></table><div><a href='/'>Next</a></div></{around}></body>"""
    lines = main_text(page).split("\n")
    assert lines[0] == "A short start." and lines[21:23] == ["One point", "7"] and len(lines) == 23 + (around != "div")


@pytest.mark.parametrize("page", [
    "<div class='site has-sidebar'><article>{0}{1}</article><div class=sidebar><p>Beside</p></div></div>",
    "<div class='elementor-element elementor-widget elementor-widget-text-editor'>{0}{1}</div><div class=ad>Beside</div>",
    "<div class=elementor-widget>{0}</div><div class=elementor-widget>{1}</div><div class=ad>Beside</div>",
    "<main><div class=social-page>{0}{1}</div><div id=comments><article class=comment-body><p>Beside</p></article></div></main>",
    "<article>{0}{1}</article><div class=comment-list>" + "<p>Beside, beside, and beside.</p>" * 20 + "</div>",
])
def test_names_of_wrappers_do_not_cut_the_article(page):
    """Made-up pages whose wrappers are named like things beside an article."""
    first, second = "First, with several words, and commas.", "Second, with several words, and commas."
    assert main_text(page.format(f"<p>{first}</p>", f"<p>{second}</p>")) == f"{first}\n{second}"


@pytest.mark.parametrize("name", ["class='commentList'", "class='cookieBanner'", "class=userComments", "id='commentsSection'",
                                  "class=menu " + " ".join(f"data-{k}='{k}'" for k in range(300))])
def test_notices_and_comments_go_whatever_their_names_look_like(name):
    """Made-up pages with names in camel case, and a tag with many attributes."""
    page = f"<article><p>First, with several words, and commas.</p></article><div {name}><p>Beside, with more words, and commas.</p></div>"
    assert main_text(page) == "First, with several words, and commas."


def test_text_in_neighbouring_branches_stays():
    """A made-up page without an article element: its heading stands above the container, a late part in a branch of its own."""
    long = "".join(f"<p>Part {k}, with words, commas, and more words.</p>" for k in range(20))
    late = "A late part in a branch of its own that goes on for more than a line of text, as an article's end may do."
    page = f"<body><div><h1>Head</h1><div><div>{long}</div></div></div><div><p>{late}</p></div><div><a href=/>Next page</a></div></body>"
    lines = main_text(page).split("\n")
    assert lines[0] == "Head" and lines[-1] == late and len(lines) == 22


def test_odd_pages_give_empty_text(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav>x</nav>"), (3, "u", "a < b")],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()) == [(1, "", 0), (2, "", 0), (3, "", 0), (3, "a < b", 5)]


def test_url_rules_and_words(spark):
    cases = {  # made-up addresses
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.COM/en/1?x=casino": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://m.www.example.com/en/1": ("m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"), "http://a.net/fr/#y": ("a.net", "/fr/", "net/fr/", "block"),
        "http://casino.org/": ("casino.org", "/", None, "block"), "http://mycasinos.org/": ("mycasinos.org", "/", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"), "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
    }
    urls = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(urls.select("url"), keep=["url"]).collect()} == cases
    assert url_verdicts(urls, keep=["url", "host"]).where("host = 'x.com'").count() == 1


def test_terms_hold_shared_beginnings():
    found = terms("Scumbag scummy, ordinary idiot. Ordinary")
    assert {"scum*", "scum**", "ordi*", "ordina*", "idiot"} <= found
    assert "ordi**" not in found and terms("") == set()


def test_toxic_texts_of_two_languages_become_kinds(spark, docs):
    """Insults, in two languages, are made up for the test; odd texts and labels are among the rows."""
    rng = random.Random(9)
    rude = (("zorf", "quib", "mardle"), ("brülk", "ösk", "tränzig"))
    rows = [(i, " ".join([f"w{rng.randrange(300)}" for _ in range(30)] + rng.sample(rude[i % 2], 2 * (i % 6 < 2)))) for i in range(100, 1300)]
    labels = spark.createDataFrame([*((i, int(i % 6 < 2)) for i, _ in rows if i < 700), (1, 0), (2, None), (None, 1), (None, None)],
                                   "doc_id long, toxic int")
    table = docs([*rows, *ODD])
    chain = toxicity_chain(table, labels)
    found = toxicity_scores(table, chain).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(r.kept == (r.doc_id is None or r.doc_id < 100 or r.doc_id % 6 > 1) for r in found)
    sides = {(r.doc_id % 2, r.kind_1 > r.kind_2) for r in found if not r.kept}
    assert len(sides) == 2 and len({k for _, k in sides}) == 2
    assert toxicity_scores(table.limit(0), chain).count() == 0
