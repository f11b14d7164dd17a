"""Connected components by alternating star contractions.

Edges point from the larger node of a pair to the smaller. A round first lets every edge jump to the smallest
neighbour of its target, then hangs all of a node's targets on the smallest of them. Long chains shorten
several-fold a round, so the number of rounds grows with the logarithm of their length, and the loop runs
until a round changes nothing. A node's neighbours are only ever reduced to their minimum (combined before the
shuffle), never gathered. Each round is checkpointed to the shared checkpoint folder, which keeps plans short
and lets a lost executor's work be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.runtime import shared_dir


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_of_edges(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node it is connected with.

    Edges may repeat and point either way. Those with a null end or two equal ends are ignored, so a node that
    has no other edge is not in the result.
    """
    shared_dir(edges.sparkSession)
    x, y = F.col(left), F.col(right)
    edges = edges.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    before, now = None, _fingerprint(edges)
    while now != before:
        jumped = (edges.join(_parents(edges), F.col("b") == F.col("_node"), "left")
                  .select("a", F.coalesce("_least", "b").alias("b")).distinct())
        hung = jumped.join(_parents(jumped), F.col("a") == F.col("_node")).select(
            F.explode(F.array(F.struct("a", F.col("_least").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("e"))
        edges = hung.select("e.*").where("a <> b").distinct().checkpoint()
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def shared_key_edges(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(a, b): one edge from every node of a key to the smallest of them.

    A key held by many nodes makes one edge a node, and a key held by one node makes none. Null nodes and keys
    link nothing.
    """
    held = memberships.select(F.col(node).alias("_n"), F.col(key).alias("_k")).dropna()
    least = held.groupBy("_k").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last")).where("_first < _last")
    return held.join(least, "_k").select(F.col("_n").alias("a"), F.col("_first").alias("b"))


def connected_components(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component) for every node that has a key; nodes that share a key are connected."""
    nodes = memberships.select(F.col(node), F.col(key)).dropna().select(node).distinct()
    linked = component_of_edges(shared_key_edges(memberships, node, key)).withColumnRenamed("node", node)
    return nodes.join(linked, node, "left").select(node, F.coalesce("component", node).alias("component"))
