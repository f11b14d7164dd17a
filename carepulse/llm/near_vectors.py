"""Near-duplicate vectors of one label, by a forest of random projection trees.

A tree halves the vectors again and again by their projection on a random direction, another one on each level, until
a leaf is small. Vectors near a split go to both sides, so close ones seldom part. Every tree has other directions,
and vectors that share a leaf of any tree are compared. A pair that shares several leaves counts in the first.

Equal vectors are one point with a weight. A leaf gives the number of links of each of its points and one edge to its
group, never its pairs, so what leaves return grows with the points.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.operators.components import component_of_edges
from carepulse.runtime import shared_dir

TREES, LEAF, SPILL, ROWS_AT_ONCE = 6, 2048, 0.05, 512


def usable(vector: Column) -> Column:
    """The vector as doubles; null if it is null, all zeros or has a component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), F.transform(vector, lambda x: x.cast("double") + F.lit(0.0)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for to, row in zip(out, rows):
        to[:len(row)] = row
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _projections(trees: int, levels: int, seed: int):
    def project(batches):
        for batch in batches:
            unit = _matrix(batch.column(1))
            directions = [np.random.default_rng([seed, i]).standard_normal(trees * levels) for i in range(unit.shape[1])]
            made = (unit @ np.array(directions).reshape(unit.shape[1], trees * levels)).reshape(len(unit), trees, levels)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([row.tolist() for row in made], pa.list_(pa.list_(pa.float64())))],
                                             names=["point", "at"])
    return project


def leaves(points: DataFrame, trees: int, leaf: int, spill: float, seed: int) -> DataFrame:
    """(point, leaf) for every leaf that a row of ``points`` (point, label, v) is in; ``leaf`` names label, tree and path."""
    most = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    levels = max(0, math.ceil(math.log(max(1, most / leaf)) / -math.log(0.5 + spill)))
    trees = trees if levels else 1
    at = points.select("point", "v").mapInArrow(_projections(trees, levels, seed), "point long, at array<array<double>>")
    node = F.concat_ws(" ", F.col("label").cast("string"), F.col("tree").cast("string"))
    waiting = (points.select("point", "label").join(at, "point").select("point", "label", F.posexplode("at").alias("tree", "at"))
               .select("point", node.alias("leaf"), "at").checkpoint())
    done = []
    for level in range(levels):
        own = F.get("at", F.lit(level))
        splits = waiting.groupBy("leaf").agg(F.count(F.lit(1)).alias("_rows"), F.percentile_approx(own, [0.5 - spill, 0.5 + spill], 1000).alias("_cut"))
        split = waiting.join(splits, "leaf").checkpoint()
        done.append(split.where(F.col("_rows") <= leaf).select("point", "leaf"))
        sides = F.filter(F.array(F.when(own <= F.col("_cut")[1], F.lit(" 0")), F.when(own >= F.col("_cut")[0], F.lit(" 1"))), lambda s: s.isNotNull())
        waiting = split.where(F.col("_rows") > leaf).select("point", "at", "leaf", F.explode(sides).alias("_side")).select(
            "point", F.concat("leaf", "_side").alias("leaf"), "at")
    out = waiting.select("point", "leaf")
    for some in done:
        out = out.unionByName(some)
    return out


def compare_leaf(vectors: np.ndarray, weights: np.ndarray, earlier: list[list[int]], least: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, group) of each row of unit ``vectors``: the weight of rows linked to it, and the first row it is connected with.

    A pair is left out of the links if both rows are in one of their ``earlier`` leaves, which counts it.
    """
    n = len(vectors)
    names, which = np.unique(np.array([x for row in earlier for x in row], np.int64), return_inverse=True)
    inside = np.zeros((n, len(names)), np.float32)
    inside[np.repeat(np.arange(n), [len(row) for row in earlier]), which] = 1
    links, group = np.zeros(n, np.int64), np.arange(n)
    near = []
    for a in range(0, n, ROWS_AT_ONCE):
        close = vectors[a:a + ROWS_AT_ONCE] @ vectors.T >= least
        close[np.arange(len(close)), np.arange(a, a + len(close))] = False
        new = close & (inside[a:a + ROWS_AT_ONCE] @ inside.T == 0)
        links[a:a + ROWS_AT_ONCE] = new @ weights
        near += [np.flatnonzero(row) for row in close]
    seen = np.zeros(n, bool)
    for first in range(n):
        reached = [] if seen[first] else [first]
        seen[first] = True
        while reached:
            row = reached.pop()
            group[row] = first
            more = near[row][~seen[near[row]]]
            seen[more] = True
            reached += more.tolist()
    return links, group


def _compare(least: float):
    def compare(rows: pa.Table) -> pa.Table:
        points = rows.column("point").to_numpy()
        links, group = compare_leaf(_matrix(rows.column("v")), rows.column("weight").to_numpy(), rows.column("earlier").to_pylist(), least)
        return pa.table({"point": points, "links": links, "other": points[group]})
    return compare


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93,
                 trees: int = TREES, leaf: int = LEAF, spill: float = SPILL, seed: int = 5) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``table``.

    Two rows are linked when their labels are equal and the cosine of their vectors, in double precision, is at least
    ``least``. n_links counts a row's links, component_id is the smallest id reachable over them, and that row is kept.
    Rows without a label, and vectors that are null, all zeros or have a component that is null or not finite, link with
    nothing. A shorter vector counts as ending in zeros. Ids are unique and not null. An empty table gives an empty
    result, and other columns play no part. Links in leaves of at most ``leaf`` vectors are all found; with more vectors
    of a label a few may be missed, fewer with more ``trees`` or a larger share ``spill`` on both sides of a split.
    """
    shared_dir(table.sparkSession)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), usable(F.col(vector_col)).alias("v"))
    taking = rows.where("label is not null and v is not null").withColumn("key", F.xxhash64("label", "v"))
    points = taking.groupBy("key", "label", "v").agg(F.min("id").alias("point"), F.count(F.lit(1)).alias("weight")).checkpoint()

    # Leaves are numbered by their hash; a pair counts in the leaf with the smallest.
    placed = leaves(points, trees, leaf, spill, seed).select("point", F.xxhash64("leaf").alias("leaf")).checkpoint()
    every = placed.groupBy("point").agg(F.collect_set("leaf").alias("_all"))
    members = (placed.join(every, "point").join(points.select("point", "weight", "v"), "point")
               .select("leaf", "point", "weight", "v", F.filter("_all", lambda x: x < F.col("leaf")).alias("earlier")))
    found = members.groupBy("leaf").applyInArrow(_compare(least), "point long, links long, other long").checkpoint()
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    groups = component_of_edges(found.select(F.col("point").alias("a"), F.col("other").alias("b"))).toDF("point", "component")
    linked = points.join(links, "point").join(groups, "point", "left").select(
        "key", "label", "v", (F.col("links") + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "point").alias("component"))
    ends = taking.join(linked, ["key", "label", "v"]).select("id", "n_links", "component")
    component = F.coalesce("component", "id")
    return rows.select("id").join(ends, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every embedding of the corpus, and whether it is the one to keep."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
