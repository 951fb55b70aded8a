"""The corpus pipeline on made-up documents, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import ODD

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, rows, labels):
    spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    # The labels' own text column clashes with that of the documents.
    spark.createDataFrame([(*r, "x") for r in labels], "doc_id long, quality int, toxic int, text string").write.parquet(f"{folder}/labels.parquet")


def test_clean_documents_reach_the_sequences_once(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    rude = lambda: " ".join([text(), *rng.sample(["idiot", "moron", "trash", "stupid"], 2)])
    rows = [(i, rude() if i % 5 == 0 else text(), rng.choice(["en", "de", None])) for i in range(100, 400)]
    copied = dict((i, t) for i, t, _ in rows)[101]
    rows += [(500, copied, "en"), (501, copied + " end", "en"), *((i, t, None) for i, t in ODD)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(100, 400)] + [(101, None, None), (None, 1, 1)]
    _tables(spark, tmp_path, rows, labels)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Odd documents have too few words, or repeat themselves; copies give way to the first.
    assert {r.doc_id for r in pieces} == {i for i in range(100, 400) if i % 5}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_empty_tables_give_no_pieces(spark, tmp_path):
    _tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
