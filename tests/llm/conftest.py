"""Rows that the tests of the corpus operators build."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, n_tokens long, keys string"  # the last two clash with inner names


@pytest.fixture
def docs(spark):
    """A frame of documents from (doc_id, text) pairs, with extra columns."""
    def make(rows, partitions=2):
        return spark.createDataFrame([(i, t, "en", None, "x") for i, t in rows], DOCS).repartition(partitions)

    return make


#: Made-up texts: null, empty, blank, repeated, long without blanks, and odd characters.
ODD = [(1, None), (2, ""), (3, "  \n "), (4, "one two"), (4, "one two"), (5, "a" * 5000), (6, "Ünï  cödé\t　漢字 🙂 it's 12,345."),
       (7, "word. " * 9000), (None, "no id here"), (8, "İstanbul ΣΑΣ <|endoftext|> é")]


@pytest.fixture
def odd(docs):
    return docs(ODD)
