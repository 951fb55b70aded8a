"""Byte-level BPE: texts to token ids by ranked merges, and ids back to texts.

A text is split into pre-tokens, each a series of bytes.  Neighbouring pieces whose union
has the lowest rank are merged, again and again, until no union has a rank.  What remains
are the tokens, and a rank is a token's id.  Decoding puts the pieces of the ids in a row.

Merging depends on the word alone, so a task merges each distinct word once and keeps its
ids.  Words are taken between single blanks, where a pre-token always starts; texts with
longer runs of white space are split by the full pattern instead.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, texts
from vintagekit.llm.token_trees import PATTERN, RANKS, read_ranks
from vintagekit.llm.word_ids import tokenizer_file
from vintagekit.sources.tables import read_table

#: Distinct words, and distinct pre-tokens, kept by one Python worker.
MOST_WORDS = 500_000
SHORT_WORD = 64  # bytes up to which looking at all pairs is fastest


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT_WORD:
        return _merge_long(word, ranks)
    parts = [word[k : k + 1] for k in range(len(word))]
    none = len(ranks) + 256
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        k = pairs.index(least)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
        del pairs[k]
        if k:
            pairs[k - 1] = ranks.get(parts[k - 1] + parts[k], none)
        if k < len(pairs):
            pairs[k] = ranks.get(parts[k] + parts[k + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, for words of any length."""
    size = len(word)
    end, before = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts at k
    heap = [(ranks[word[k : k + 2]], k, k + 2) for k in range(size - 1) if word[k : k + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, a, stop = heapq.heappop(heap)
        b = end[a]
        if b < 0 or b >= size or end[b] != stop:
            continue  # a piece of this pair has been merged since
        end[a], end[b] = stop, -1
        if stop < size:
            before[stop] = a
            if (rank := ranks.get(word[a : end[stop]])) is not None:
                heapq.heappush(heap, (rank, a, end[stop]))
        if a and (rank := ranks.get(word[before[a] : stop])) is not None:
            heapq.heappush(heap, (rank, before[a], stop))
    return [ranks[word[k : end[k]]] for k in range(size) if end[k] > 0]


class BytePairs:
    """Encoder and decoder of one rank file; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, most_words: int = MOST_WORDS) -> None:
        import regex

        self.ranks = read_ranks(path)
        self.pieces = {i: piece for piece, i in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.wide_blank = regex.compile(r"\s\s").search
        self.most_words = most_words
        self.words: dict[str, bytes] = {}  # ids of a word with the blank before it
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """Ids of one pre-token."""
        found = self.parts.get(part)
        if found is None:
            found = self.parts[part] = array("I", merge(part.encode("utf-8", "replace"), self.ranks)).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        for kept in (self.words, self.parts):
            if len(kept) > self.most_words:
                kept.clear()
        if self.wide_blank(text) or text.endswith(" "):
            return b"".join(map(self._part, self.split(text)))
        first, *words = text.split(" ")
        known = self.words
        for word in words:
            if word not in known:
                known[word] = b"".join(map(self._part, self.split(" " + word)))
        return b"".join([*map(self._part, self.split(first)), *map(known.__getitem__, words)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for each Python worker, kept across its tasks."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ranks: str = RANKS,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row; null and empty texts have no ids."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(tokenizer_file(ranks, tokenizer_dir)).encode
        for batch in slices(batches):
            ids = [encode(t) if t else b"" for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                              pa.array(ids, pa.binary())], schema=schema)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, *, ranks: str = RANKS, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``encode_documents`` with the bytes of their texts as ``decoded``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = byte_pairs(tokenizer_file(ranks, tokenizer_dir)).decode
        for batch in slices(batches):
            decoded = pa.array([decode(i) for i in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_tokens", "ids")), decoded], schema=schema)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def byte_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all stored documents; ids and texts are returned as checksums."""
    coded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents")))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
