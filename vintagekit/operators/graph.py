"""Connected components of an id graph with the large-star / small-star method.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
alternate two rewiring steps over an undirected edge list until it stops
changing; every node then points straight at the smallest node of its
component.  Both steps emit one edge per neighbour of a node (never pairs
within a group), and the number of rounds grows with the logarithm of the
component size rather than with its diameter, so long chains of linked ids do
not mean long loops.

* large-star: each node ``u`` links every larger neighbour to the smallest node
  among ``u`` and its neighbours;
* small-star: each node ``u`` links every smaller-or-equal neighbour, and ``u``
  itself, to the smallest of them.

The per-node minimum is a map-side combined aggregate, so a node linked to a
large share of all nodes is reduced before the shuffle.  The edge list is
checkpointed to the session's shared checkpoint folder every round, keeping
lineage and plan size flat.  Node ids must be comparable text; callers prefix
them by kind so ids of different kinds never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    mins = both.groupBy("a").agg(F.min("b").alias("_m"))
    joined = both.join(mins, "a")
    m = F.least(F.col("a"), F.col("_m"))
    return joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), m.alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end.
    directed = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    mins = directed.groupBy("a").agg(F.min("b").alias("_m"))
    joined = directed.join(mins, "a")
    to_min = joined.select(F.col("b").alias("a"), F.col("_m").alias("b"))
    self_link = mins.select("a", F.col("_m").alias("b"))
    return to_min.unionByName(self_link).filter(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, label)`` for every node: the smallest node of its component.

    ``edges`` has columns ``a, b``; ``nodes`` has ``node`` and lists every node,
    including those without edges (they are their own component).
    """
    current = edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct().checkpoint()
    while True:
        large = _large_star(current)
        nxt = _small_star(large).checkpoint()
        changed = nxt.exceptAll(current).union(current.exceptAll(nxt))
        if changed.isEmpty():
            break
        current = nxt
    # Converged: every edge points a node at its component's smallest node.
    star = current.groupBy("a").agg(F.min("b").alias("label"))
    labels = nodes.select("node").distinct().join(star, nodes["node"] == star["a"], "left")
    return labels.select("node", F.least(F.coalesce(F.col("label"), F.col("node")), F.col("node")).alias("label"))


def bipartite_components(edges: DataFrame, left_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components of a two-kind graph, labelled by their smallest left id.

    ``edges`` has ``left, right``; ``left_nodes`` lists every left node (``left``).
    Left ids sort before right ids after prefixing, so the smallest node of any
    component holding a left node is its smallest left id.
    Returns ``(left_labels, right_labels)`` as ``(left, label)`` and ``(right, label)``.
    """
    e = edges.select(F.concat(F.lit("0"), "left").alias("a"), F.concat(F.lit("1"), "right").alias("b"))
    nodes = left_nodes.select(F.concat(F.lit("0"), "left").alias("node")).unionByName(
        e.select(F.col("b").alias("node")))
    lab = components(e, nodes)
    unprefixed = lab.select(F.col("node").substr(F.lit(1), F.lit(1)).alias("_kind"),
                            F.expr("substring(node, 2)").alias("_id"),
                            F.expr("substring(label, 2)").alias("label"))
    left = unprefixed.filter(F.col("_kind") == "0").select(F.col("_id").alias("left"), "label")
    right = unprefixed.filter(F.col("_kind") == "1").select(F.col("_id").alias("right"), "label")
    return left, right


def component_table(left_labels: DataFrame, right_labels: DataFrame,
                    left_type: str, right_type: str) -> DataFrame:
    """One row per node: type, id, component id and component size."""
    nodes = left_labels.select(F.lit(left_type).alias("node_type"), F.col("left").alias("node_id"),
                               F.col("label").alias("cluster_id")).unionByName(
        right_labels.select(F.lit(right_type).alias("node_type"), F.col("right").alias("node_id"),
                            F.col("label").alias("cluster_id")))
    sizes = nodes.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return nodes.join(sizes, "cluster_id").select("node_type", "node_id", "cluster_id", "cluster_size")
