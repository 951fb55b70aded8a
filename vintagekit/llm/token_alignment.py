"""Alignment of two tokenizers over a corpus: which ids stand for the same text.

Two tokenizers cut one text differently.  Where both end a token at the same byte, the
text is cut into groups, and every token of the one is linked with every token of the
other in its group.  How many documents hold an id pair linked says how well the two ids
correspond, and from these counts each document gets its measures.

1. Documents are grouped by their full text, so each distinct text is cut and aligned
   once, however many copies it has.
2. A pair's count adds up the copies of the texts that hold it.
3. Counts go back to the texts that hold the pair, and measures to the documents.  A few
   pairs and texts are very frequent: those are broadcast and the rest is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, stored
from vintagekit.llm.frequent_keys import join_counted
from vintagekit.llm.token_trees import PATTERN
from vintagekit.llm.word_ids import tokenizer_file
from vintagekit.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Links in a group beyond which its distinct pairs are counted instead.
LONG_GROUP = 4096
#: Pairs, and texts, that may be broadcast: those held by more than one row in so many.
MOST_PAIRS, MOST_TEXTS = 1 << 17, 1 << 8


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, all others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Aligned(NamedTuple):
    """A text: token numbers, its groups, and the distinct id pairs with their links."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: np.ndarray
    times: np.ndarray


def align(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, written: np.ndarray) -> Aligned:
    """Groups and links of two token rows over the same bytes.

    ``written`` holds each id as text three times: followed by a comma, a bar and a semicolon.
    """
    is_end = np.zeros((2, a_ends[-1] + 1), bool)
    is_end[0, a_ends] = is_end[1, b_ends] = True
    a_last, b_last = is_end[1, a_ends], is_end[0, b_ends]  # tokens that close a group
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_size, b_size = np.bincount(a_group), np.bincount(b_group)
    a_after, b_after = np.cumsum(a_size), np.cumsum(b_size)
    text = np.empty(len(a) + len(b), np.int64)
    text[np.arange(len(a)) + (b_after - b_size)[a_group]] = 3 * a + a_last
    text[np.arange(len(b)) + a_after[b_group]] = 3 * b + 2 * b_last

    # Each first token meets all second tokens of its group.  In a long group, such as a
    # run of one character, ids repeat: there each distinct pair is made once.
    long = a_size * b_size > LONG_GROUP
    meets = np.where(long, 0, b_size)[a_group]
    one = np.repeat(np.arange(len(a)), meets)
    other = np.arange(len(one)) + np.repeat((b_after - b_size)[a_group] - np.cumsum(meets) + meets, meets)
    pairs, times = [a[one] << 32 | b[other]], [np.ones(len(one), np.int64)]
    for g in np.flatnonzero(long):
        x, n = np.unique(a[a_after[g] - a_size[g] : a_after[g]], return_counts=True)
        y, m = np.unique(b[b_after[g] - b_size[g] : b_after[g]], return_counts=True)
        pairs.append((x[:, None] << 32 | y).ravel())
        times.append(np.outer(n, m).ravel())
    distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
    return Aligned(len(a), len(b), len(a_size), int(a_size @ b_size), "".join(written[text].tolist())[:-1], distinct,
                   np.bincount(place, np.concatenate(times), len(distinct)).astype(np.int64))


class Aligner:
    """Encodes whole texts with both tokenizers and aligns them."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)["model"]
        values = byte_values()
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in model["vocab"].items()}
        order = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if order != sorted(order):
            raise ValueError(f"{byte_level}: ids don't follow the order of merges")
        # Merging by id gives the same tokens as the list of merges, several times as fast.
        self.first = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)]
        self.first_size, self.second_size = np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, self.pieces)))
        self.first_size[list(ranks.values())] = list(map(len, ranks))
        self.written = np.array([f"{i}{sign}" for i in range(max(len(self.first_size), len(names))) for sign in ",|;"], object)

    def align(self, text: str | None) -> Aligned | None:
        """The alignment of a whole text with a blank before it; None for a text without tokens."""
        if not text:
            return None
        b = self.second.encode(text)  # puts the blank before the text itself
        if b"".join(map(self.pieces.__getitem__, b)) != b" " + text.encode():
            return None
        first, second = np.array(self.first.encode_ordinary(" " + text)), np.array(b)
        return align(first, np.cumsum(self.first_size[first]), second, np.cumsum(self.second_size[second]), self.written)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One aligner for each Python worker, kept across its tasks."""
    return Aligner(byte_level, pieces)


ALIGNED = ("text_key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")
_SCHEMA = pa.schema([("text_key", pa.string()), *((n, pa.int64()) for n in ("copies", "n_a", "n_b", "n_groups", "n_links")),
                     ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def aligned_texts(docs: DataFrame, *, text_col: str = "text", byte_level: str = BYTE_LEVEL, pieces: str = PIECES,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each distinct text, with the number of documents that have it.

    ``groups``: decimal ids in order, as ``a1,a2|b1;a3|b2,b3``.  ``pairs``: the distinct
    linked id pairs, the first id in the upper 32 bits; ``times``: links of each.  Null
    and empty texts are one text.  It and texts that a tokenizer doesn't give back byte
    for byte have no tokens, groups or pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = aligner(tokenizer_file(byte_level, tokenizer_dir), tokenizer_file(pieces, tokenizer_dir))
        none = Aligned(0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in slices(batches, 200):
            columns = zip(*(work.align(t) or none for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("copies"),
                                              *(pa.array(c, f.type) for c, f in zip(columns, list(_SCHEMA)[2:]))], schema=_SCHEMA)

    distinct = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return distinct.select(F.sha2("text", 256).alias("text_key"), "copies", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents hold each pair linked, and whether
    none with the same first id is in more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    counts = stored(counts, "pair-counts")
    first = F.shiftright("pair", 32).alias("first_id")
    highest = counts.groupBy(first).agg(F.max("documents").alias("highest"))  # no more rows than the vocabulary has ids
    return counts.withColumn("first_id", first).join(F.broadcast(highest), "first_id").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def alignment_measures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", byte_level: str = BYTE_LEVEL,
                       pieces: str = PIECES, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``n_best``: links whose pair is in as many documents as any pair with its first id;
    ``count_sum``: those numbers of documents, summed over all links.  Texts without
    tokens (null, empty, or not given back byte for byte) have zeros and an empty
    checksum.  Repeated rows count each for itself, also in a pair's number of documents.
    An empty table gives no rows, and other columns of ``docs`` don't matter.
    """
    found = aligned_texts(docs, text_col=text_col, byte_level=byte_level, pieces=pieces, tokenizer_dir=tokenizer_dir)
    checksum = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(found.withColumn("groups_sha256", checksum).drop("groups"), "aligned-texts")

    held = aligned.select("text_key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "text_key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    scored = join_counted(held, stored(pair_counts(aligned), "scored-pairs"), "pair", "documents", MOST_PAIRS)
    sums = scored.groupBy("text_key").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                          F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("long")
    measures = stored(aligned.drop("pairs", "times").join(sums, "text_key", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_best", "count_sum")}), "text-measures")
    keyed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_key"))
    return join_counted(stored(keyed, "text-keys"), measures, "text_key", "copies", MOST_TEXTS).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align both tokenizers over all stored documents."""
    return alignment_measures(read_table(spark, tables_dir, "documents"))
