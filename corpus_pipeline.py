"""Corpus pipeline: from stored documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as
Parquet and read back as the next stage's documents, so a lost executor repeats work of
one stage only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagekit.llm.arrow_rows import stored
from vintagekit.llm.near_duplicates import drop_copies
from vintagekit.llm.packing import packed_pieces
from vintagekit.llm.quality_rules import certified_cutoffs, keep_good, measured
from vintagekit.llm.toxicity import keep_civil, toxicity_chain
from vintagekit.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the classifier chain finds toxic."""
    return keep_civil(docs, toxicity_chain(docs, read_table(spark, tables_dir, "labels")))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that a base rule or a certified cutoff rejects."""
    return keep_good(docs, certified_cutoffs(measured(docs), read_table(spark, tables_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With one document of each group of near copies."""
    return drop_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of bounded length."""
    return packed_pieces(docs)


STAGES = [("toxicity", toxicity), ("quality", quality), ("near_copies", near_copies), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
