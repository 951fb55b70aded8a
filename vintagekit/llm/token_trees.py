"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where the tokenizer always starts a new pre-token:
a single blank between two other characters.  No token crosses such a place, so counts of
segments add up.  Each document keeps a segment tree: the leaves hold characters and
tokens of the segments, every inner node the sums below it.

An edit finds its segments by walking down the tree.  Only these are encoded again, with
their neighbours where the edit spoils a boundary, and the sums above them are updated.
The tree keeps its shape: the first touched leaf takes over what the others held.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, texts
from vintagekit.llm.word_ids import tokenizer_file
from vintagekit.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 512  # least characters of a segment

#: Personal data and what stands for it in a masked text.
MASKS = (
    ("<EMAIL>", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"),
    ("<ADDRESS>", r"\b\d{1,3}(?:\.\d{1,3}){3}\b"),
    ("<PHONE>", r"\+?\d{0,3} ?\(\d{3}\) ?\d{3}-\d{4}\b"),
    ("<NUMBER>", r"\b\d{13,19}\b"),
)

Edit = tuple[int, int, str]  # characters start..end become the text
TREE = "struct<chars:array<int>,tokens:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str):
    """The tokenizer of a rank file, once for each Python worker."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def segments(text: str) -> Iterator[str]:
    """The text in pieces that start where a pre-token always starts."""
    start, size = 0, len(text)
    at = text.find(" ", SEGMENT)
    while at > 0 and at + 1 < size:
        if not text[at - 1].isspace() and not text[at + 1].isspace():
            yield text[start:at]
            start, at = at, at + SEGMENT - 1
        at = text.find(" ", at + 1)
    yield text[start:]


class CountTree:
    """Segment tree over characters and tokens, as two arrays in heap order."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, count) -> CountTree:
        pieces = list(segments(text))
        leaves = 1 << (len(pieces) - 1).bit_length()
        empty = [0] * (leaves - len(pieces))
        tree = cls([0] * leaves + [len(p) for p in pieces] + empty, [0] * leaves + [count(p) for p in pieces] + empty)
        for k in range(leaves - 1, 0, -1):
            tree._add_up(k)
        return tree

    def _add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Number of the leaf that holds a character, and where the leaf starts."""
        k, start = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while k < self.leaves:
            k *= 2
            if position - start >= self.chars[k]:
                start += self.chars[k]
                k += 1
        return k - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        k = leaf + self.leaves
        self.chars[k], self.tokens[k] = chars, tokens
        while k > 1:
            k //= 2
            self._add_up(k)

    def start_of(self, leaf: int) -> int:
        """Characters before a leaf."""
        k, before = leaf + self.leaves, 0
        while k > 1:
            if k % 2:
                before += self.chars[k - 1]
            k //= 2
        return before

    def apply(self, text: str, edits: Sequence[Edit], count) -> tuple[str, int]:
        """The edited text, and how many of its characters were encoded again.

        Edits name characters of ``text``, in ascending order and without overlap.  They
        are applied from the last to the first, so that earlier positions stay valid.
        """
        regions: list[tuple[int, int, list[Edit]]] = []  # first and last leaf, and the edits between
        for edit in edits:
            first, last = self.leaf_at(edit[0] - 1)[0], self.leaf_at(edit[1])[0]
            if regions and regions[-1][1] >= first - 1:
                before = regions.pop()
                first, edit = before[0], [*before[2], edit]
            regions.append((first, last, edit if isinstance(edit, list) else [edit]))
        encoded = 0
        while regions:
            first, last, inside = regions.pop()
            while True:
                left, right = self.start_of(first), self.start_of(last) + self.chars[last + self.leaves]
                new, at = [], left
                for start, end, instead in inside:
                    new += [text[at:start], instead]
                    at = end
                region = "".join(new) + text[at:right]
                if right < len(text) and (not region or region[-1].isspace()):
                    last += 1
                elif left and not (region[:1] == " " and not region[1:2].isspace() and len(region) > 1):
                    first -= 1
                    if regions and regions[-1][1] >= first:
                        before = regions.pop()
                        first, inside = min(first, before[0]), before[2] + inside
                else:
                    break
            text = text[:left] + region + text[right:]
            for leaf in range(first + 1, last + 1):
                self.put(leaf, 0, 0)
            self.put(first, len(region), count(region))
            encoded += len(region)
        return text, encoded


def masking_edits(text: str) -> list[Edit]:
    """Edits that put a mark in place of e-mail and network addresses, phone and card numbers."""
    found = []
    for kind in _MASK.finditer(text):
        found.append((kind.start(), kind.end(), MASKS[kind.lastindex - 1][0]))
    return found


_MASK = re.compile("|".join(f"({pattern})" for _, pattern in MASKS))
_TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def token_trees(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ranks: str = RANKS,
                tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, text, tree, n_tokens``: every text with its tree, which may be stored.

    A null text is an empty one and has no tokens.  Repeated rows have a tree each.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("tree", _TREE_TYPE), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_file(ranks, tokenizer_dir)).encode_ordinary
        for batch in slices(batches):
            held = texts(batch, "text")
            trees = [CountTree.build(t, lambda piece: len(encode(piece))) for t in held]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(held, pa.string()),
                pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE_TYPE),
                pa.array([t.tokens[1] for t in trees], pa.int64())], schema=schema)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, f"doc_id long, text string, tree {TREE}, n_tokens long")


def recount(trees: DataFrame, *, ranks: str = RANKS, tokenizer_dir: str | None = None) -> DataFrame:
    """Apply the column ``edits`` (start, end, text; ascending, without overlap) to stored trees.

    Returns ``doc_id, text, tree, n_tokens`` of the edited texts, ``n_tokens_before``,
    ``n_edits``, and ``n_encoded``: the characters encoded again.  Null edits count as none.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("tree", _TREE_TYPE), ("n_tokens", pa.int64()),
                        ("n_tokens_before", pa.int64()), ("n_edits", pa.int64()), ("n_encoded", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_file(ranks, tokenizer_dir)).encode_ordinary
        for batch in slices(batches):
            rows = []
            for doc_id, text, tree, edits in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"),
                                                 batch.column("tree").to_pylist(), batch.column("edits").to_pylist()):
                held, edits = CountTree(tree["chars"], tree["tokens"]), edits or ()
                n_before = held.tokens[1]
                text, encoded = held.apply(text, [(e["start"], e["end"], e["text"]) for e in edits],
                                           lambda piece: len(encode(piece)))
                rows.append({"doc_id": doc_id, "text": text, "tree": {"chars": held.chars, "tokens": held.tokens},
                             "n_tokens": held.tokens[1], "n_tokens_before": n_before, "n_edits": len(edits), "n_encoded": encoded})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return trees.select("doc_id", "text", "tree", "edits").mapInArrow(
        run, f"doc_id long, text string, tree {TREE}, n_tokens long, n_tokens_before long, n_edits long, n_encoded long")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every stored document before and after its personal data is masked."""
    @F.pandas_udf(EDITS)
    def masking(text: pd.Series) -> pd.Series:
        return text.map(lambda t: [{"start": s, "end": e, "text": x} for s, e, x in masking_edits(t)])

    before = token_trees(read_table(spark, tables_dir, "documents")).withColumn("edits", masking("text"))
    return recount(before).select("doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_encoded")
