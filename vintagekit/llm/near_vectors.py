"""Near-duplicate embeddings by collision counts over one-dimensional projections.

Vectors with the same label are projected on many random directions.  In each direction
the projections are sorted, and a window around every vector holds those that collide
with it.  Two vectors at the least similarity collide in most directions, others in few,
so only pairs with enough collisions are compared by their true cosine.  The number asked
for follows from the binomial distribution and the wanted recall.

Sets of vectors too large for one block are first divided by the signs of further
projections, in as many independent tables as the recall needs; each pair is counted in
the first table that brings it together.  What meets in a table is compared block by
block, so no task gets more than two blocks, however many vectors a label or a group of
copies has.  Equal vectors are one node with a count.  Tasks return link counts and, for
each vector, one link to a representative of its group in the block: never pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import stored
from vintagekit.operators.graph import components
from vintagekit.sources.tables import read_table

SIMILARITY = 0.93
RECALL = 0.999
PROJECTIONS = 32
#: Half the window, in standard deviations of the distance between projections of a pair
#: at the least similarity.
WINDOW = 1.5
BLOCK = 1024
#: Vectors that one table may bring together before signs divide them.
CELL = 16_384


def least_collisions(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The most collisions to ask for while a pair at the least similarity passes with ``recall``."""
    p = math.erf(window / math.sqrt(2))
    missed = 0.0
    for k in range(projections + 1):
        missed += math.comb(projections, k) * p**k * (1 - p) ** (projections - k)
        if missed > 1 - recall:
            return k
    return projections


def sign_tables(n: int, similarity: float, cell: int = CELL, recall: float = RECALL) -> tuple[int, int]:
    """(signs in a key, tables) for ``n`` vectors, so that a table's parts hold about ``cell``."""
    signs = max(0, math.ceil(math.log2(max(1, n) / cell)))
    together = (1 - math.acos(similarity) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def collisions(a: np.ndarray, b: np.ndarray, half: float) -> np.ndarray:
    """How many projections put each row of ``b`` inside the window around each row of ``a``."""
    count = np.zeros((len(a), len(b)), np.uint8)
    for pa, pb in zip(a.T, b.T):
        order = np.argsort(pb)
        rank = np.empty(len(pb), np.uint16)
        rank[order] = np.arange(len(pb))
        first = np.searchsorted(pb[order], pa - half).astype(np.uint16)
        after = np.searchsorted(pb[order], pa + half, "right").astype(np.uint16)
        count += rank[None, :] - first[:, None] < (after - first)[:, None]
    return count


def linked_pairs(a: np.ndarray, b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of linked unit vectors in ``a`` and ``b``."""
    directions = np.random.default_rng(1).standard_normal((a.shape[1], PROJECTIONS))
    half = WINDOW * math.sqrt(2 - 2 * similarity)
    i, j = np.nonzero(collisions(a @ directions, b @ directions, half) >= least_collisions())
    close = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]])
                            for k in range(0, max(1, len(i)), 65536)]) >= similarity
    return i[close], j[close]


def _block_links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between the two parts of a block pair: counts, and a representative of each group."""
    rows = rows.sort_values("node", kind="stable").reset_index(drop=True)
    x = np.array(rows["embedding"].tolist(), float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    part, first, last = rows["part"].to_numpy(), rows["low"].iat[0], rows["high"].iat[0]
    a, b = np.flatnonzero(part == first), np.flatnonzero(part == last)
    i, j = linked_pairs(x[a], x[b], similarity) if len(a) and len(b) else (np.empty(0, int),) * 2
    i, j = a[i], b[j]
    if first == last:
        i, j = i[i < j], j[i < j]
    keys = np.array(rows["keys"].tolist())
    table = int(rows["turn"].iat[0])
    if table and len(i):  # an earlier table has counted these pairs
        new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[new], j[new]
    copies = rows["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
    root = np.arange(len(x))
    while len(i):
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    node = rows["node"].to_numpy()
    out = pd.DataFrame({"node": node, "links": links.astype("int64"), "root": node[root]})
    return out[out["links"] > 0]


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 similarity: float = SIMILARITY, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors are compared within their label and number of components.  Vectors that are
    null, empty or zero, or hold a null or non-finite component, and those without a label
    link with nothing.  Rows that repeat an id count as separate vectors with one
    component.  An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"),
                          F.col(label_col).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    nodes = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")

    space = ["label", "dims"]
    sized = nodes.withColumn("dims", F.size("embedding"))
    sized = sized.join(sized.groupBy(*space).agg(F.count(F.lit(1)).alias("n")), space)

    @F.pandas_udf("array<long>")
    def table_keys(embedding: pd.Series, n: pd.Series) -> pd.Series:
        out = []
        for x, size in zip(embedding, n):
            signs, tables = sign_tables(int(size), similarity, cell)
            directions = _sign_directions(len(x), signs * tables)
            bits = (np.asarray(x) @ directions > 0).reshape(tables, signs)
            out.append(bits @ (1 << np.arange(signs)) if signs else np.zeros(1, np.int64))
        return pd.Series(out)

    keyed = sized.withColumn("keys", table_keys("embedding", "n")).select(
        *space, "node", "copies", "embedding", "keys", F.posexplode("keys").alias("turn", "cell"))
    place = [*space, "turn", "cell"]
    parts = keyed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    dealt = keyed.join(parts, place).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    found = stored(paired.groupBy(*place, "low", "high").applyInPandas(
        lambda pdf: _block_links(pdf, similarity), "node long, links long, root long"), "vector-links")

    edges = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    # An id that occurs with several vectors is one document: its nodes belong together.
    member = valid.join(nodes, ["label", "embedding"]).select("vec_id", "label", "embedding", "node", "copies")
    edges = edges.union(member.select("vec_id", "node")).where("a != b")
    group = components(edges, edges.select(F.col("a").alias("node")).union(edges.select("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = member.join(links, "node", "left").select(
        "vec_id", "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).distinct()
    out = rows.join(known, ["vec_id", "label", "embedding"], "left").join(
        group.select(F.col("node").alias("vec_id"), F.col("label").alias("_component")), "vec_id", "left")
    component = F.coalesce("_component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


@lru_cache(maxsize=8)
def _sign_directions(dims: int, n: int) -> np.ndarray:
    return np.random.default_rng(2).standard_normal((n, dims)).T


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal vectors among all stored embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
