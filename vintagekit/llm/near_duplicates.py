"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its distinct word shingles, kept as 64-bit fingerprints.

1. **Signature.**  One hash per shingle serves all bins: the range of hashes is cut into
   bins and each keeps its smallest.  Empty bins borrow from bins that a fixed random
   order of their own names (optimal densification), so that short texts collide as
   often as long ones.
2. **Buckets.**  Runs of bins form bands; documents that agree on a whole band share its
   bucket.  At the least similarity a pair misses all buckets once in 300,000 cases.
3. **Stars.**  Equal sets are one node from the start.  Every other node is compared with
   the smallest document that any of its buckets holds, which gives one pair a node
   however large a group of copies is.
4. **Rest.**  Only buckets that still hold several groups go on.  In them, each node outside
   the largest group is compared with all nodes of other groups: as single pairs where
   such nodes are few, elsewhere in blocks.  A block's task holds the full sets of its
   nodes and returns one link a node, so large families of similar texts never become
   rows for each pair.

Links are confirmed on the full sets.  Buckets, pairs and groups stay in DataFrames
throughout, and what later steps read again is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices, stored, texts
from vintagekit.llm.word_ids import only_words
from vintagekit.operators.graph import components
from vintagekit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 42, 6
#: Buckets with more nodes outside their largest group are compared in blocks, not as single pairs.
MOST_OUTSIDERS = 32
#: About so many nodes, and shingles, make one side of a block.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20

#: Word hashes kept by one Python worker, about 150 bytes each.
MOST_HASHES = 250_000

_BINS = BANDS * ROWS
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x94D049BB133111EB, 0xBF58476D1CE4E5B9], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hash of each word, kept for the words seen last by this Python worker."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > MOST_HASHES:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted fingerprints of a text's distinct shingles.

    Words are split at ASCII white space and A-Z count as a-z.  A text with fewer words
    than a shingle has one: all its words.  A text without words has none.
    """
    split = text.encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, split), np.uint64, len(split))
    size = min(words, len(split))
    n = len(split) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = _mix(total + hashes[k : k + n]) * _ODD[k % len(_ODD)]
    return np.unique(_mix(total))


@lru_cache(maxsize=1)
def _probes() -> np.ndarray:
    """For each attempt, the bin from which every bin would borrow."""
    return np.random.default_rng(20).integers(0, _BINS, (16 * _BINS, _BINS))


def band_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty sorted set, one for each band."""
    edges = (np.arange(_BINS, dtype=np.float64) * (2.0**64 / _BINS)).astype(np.uint64)
    first = np.searchsorted(fingerprints, edges)
    after = np.append(first[1:], len(fingerprints))
    full = first < after
    smallest = fingerprints[np.minimum(first, len(fingerprints) - 1)]
    if not full.all():
        source = np.where(full, np.arange(_BINS), -1)
        for probe in _probes():
            empty = np.flatnonzero(source < 0)
            if not len(empty):
                break
            source[empty] = np.where(full[probe[empty]], probe[empty], -1)
        source[source < 0] = np.flatnonzero(full)[0]
        smallest = smallest[source]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in smallest.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _ODD[0] + column)
    return keys.view(np.int64)


def signatures(docs: DataFrame, words: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set, and its bucket keys (null without words)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        only_words(_HASHES)
        for batch in slices(batches):
            sets = [shingles(t, words) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))], schema=schema)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``node, shingles`` of the wanted nodes only."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only_words(_HASHES)
        for batch in slices(batches):
            sets = [shingles(t, words).view(np.int64) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], schema=schema)

    held = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    return held.join(wanted, "node", "left_semi").mapInArrow(run, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    least = round(100 * similarity)
    return both.where(100 * shared >= least * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def _open_buckets(buckets: DataFrame, group: DataFrame) -> DataFrame:
    """``key, node, label, main, outside`` of the buckets that hold several groups: each
    node's group, the bucket's largest group, and how many nodes lie outside that."""
    named = buckets.join(group, "node", "left").select("key", "node", F.coalesce("label", "node").alias("label"))
    parts = named.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    heads = parts.groupBy("key").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups"))
    heads = heads.where("groups > 1").select("key", F.col("main.label").alias("main"), (F.col("size") - F.col("main.n")).alias("outside"))
    return named.join(heads, "key")


def _crossing_pairs(few: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` across the groups that meet in a bucket, each in the first
    bucket that the two share."""
    few = few.join(few.groupBy("node").agg(F.collect_list("key").alias("keys")), "node")  # one key a band at most
    outsiders = few.where("label != main").select(
        F.col("key").alias("_key"), F.col("node").alias("_node"), F.col("label").alias("_other"), F.col("keys").alias("_keys"))
    crossed = few.join(outsiders, (F.col("key") == F.col("_key")) & (F.col("label") != F.col("_other")) & (
        (F.col("label") == F.col("main")) | (F.col("node") < F.col("_node"))) & (
        F.col("key") == F.array_min(F.array_intersect("keys", "_keys"))))
    return crossed.select(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct()


def shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many shingles each of the sets numbered ``a`` shares with each of those numbered ``b``."""
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = held > 1
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, int(common.sum()), columns):
        first, after = np.searchsorted(column, [start, start + columns])
        holds = np.zeros((len(sets), columns), np.float32)
        holds[row[first:after], column[first:after] - start] = 1
        out += (holds[a] @ holds[b].T).astype(np.int64)
    return out


def _block_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links ``a, b`` that join what is similar enough between the two parts of a block, one a node at most."""
    node, part, sets = rows["node"].to_numpy(), rows["part"].to_numpy(), rows["shingles"].tolist()
    a, b = np.flatnonzero(part == rows["low"].iat[0]), np.flatnonzero(part == rows["high"].iat[0])
    if not len(a) or not len(b):
        return pd.DataFrame({"a": node[:0], "b": node[:0]})
    size = np.array([len(s) for s in sets])
    shared = shared_counts(sets, a, b)
    i, j = np.nonzero(100 * shared >= round(100 * similarity) * (size[a][:, None] + size[b] - shared))
    i, j = a[i], b[j]
    root = np.arange(len(sets))
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
    linked = node != node[root]
    return pd.DataFrame({"a": node[root][linked], "b": node[linked]})


def _links_in_blocks(many: DataFrame, sets: DataFrame, similarity: float, block: int) -> DataFrame:
    """Links ``a, b`` that join all similar nodes across the groups of each bucket.

    The nodes outside a bucket's largest group are dealt into parts, and so are those in
    it.  Every part of the former meets every part, itself included.
    """
    sizes = sets.groupBy("node").agg(F.sum(F.size("shingles")).alias("held"))
    named = many.select("key", "node", (F.col("label") != F.col("main")).alias("outer")).join(sizes, "node")
    parts = lambda outer: F.ceil(F.greatest(F.count(F.when(outer, 1)) / block, F.sum(F.when(outer, F.col("held")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")
    counted = named.groupBy("key").agg(parts(F.col("outer")).alias("outer_parts"), parts(~F.col("outer")).alias("main_parts"))
    deal = F.xxhash64("node")
    dealt = named.join(counted, "key").withColumn("part", F.when(F.col("outer"), F.pmod(deal, "outer_parts")).otherwise(
        F.col("outer_parts") + F.pmod(deal, "main_parts")).cast("int"))
    last = F.when(F.col("outer"), F.col("outer_parts") + F.col("main_parts")).otherwise(F.col("outer_parts")) - 1
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "key", "node", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return paired.join(sets, "node").groupBy("key", "low", "high").applyInPandas(
        lambda rows: _block_links(rows, similarity), "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that has it.  Texts that are null, empty or blank link with nothing.  Rows
    that share an id count as one document, linked by any of its texts; rows without an
    id are kept and have no component.  An empty table gives no rows.
    """
    signed = stored(signatures(docs, words, id_col=id_col, text_col=text_col), "signatures")
    filled = signed.where("digest is not null and doc_id is not null")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    member = filled.select("doc_id", "digest").join(classes, "digest").select("doc_id", "node")
    nodes = filled.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    placed = nodes.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key")).distinct()
    shared = placed.groupBy("key").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stored(placed.join(shared, "key"), "buckets")

    sets = stored(_shingle_sets(docs, buckets.select("node").distinct(), words, id_col, text_col), "shingle-sets")
    pairs = buckets.where("node != centre").groupBy(F.col("node").alias("b")).agg(F.min("centre").alias("a"))
    links = stored(_confirmed(pairs, sets, similarity), "links")
    group = stored(components(links, links.select(F.col("a").alias("node")).union(links.select("b"))), "groups")
    met = stored(_open_buckets(buckets, group), "open-buckets")
    crossing = _crossing_pairs(met.where(F.col("outside") <= MOST_OUTSIDERS)).join(pairs, ["a", "b"], "left_anti")
    crossing = stored(crossing, "pairs")
    found = _confirmed(crossing, sets, similarity).union(
        _links_in_blocks(met.where(F.col("outside") > MOST_OUTSIDERS), sets, similarity, block))
    links = links.union(stored(found, "links"))
    group = stored(components(links, links.select(F.col("a").alias("node")).union(links.select("b"))), "groups")

    # A document's rows may lie in several sets, and a set's node is a document too: link both.
    own = member.join(group, "node", "left").select("doc_id", F.coalesce("label", "node").alias("component_id"))
    own = own.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles").join(own, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller id.

    Rows that repeat a kept id all stay, and so do rows without an id.
    """
    judged = near_duplicates(docs, id_col=id_col, text_col=text_col, words=words, similarity=similarity)
    copies = judged.where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[id_col].cast("long") == copies["_copy"], "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all stored documents, by shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
