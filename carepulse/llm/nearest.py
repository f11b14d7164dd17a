"""Exact top-k search of vectors by inner product.

Vectors and queries are dealt into blocks of bounded size by a hash of their ids, so copies of one vector spread
out. Every block of queries meets every block of vectors in a task of its own, which indexes both in cover trees
and searches them together. The best of each block are then ranked for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.cover_tree import largest_products

VECTORS_AT_ONCE, QUERIES_AT_ONCE = 8192, 2048


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _search(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, queries.v.map(len).max(), vectors.v.map(len).max())
        q_ids = queries.id.to_numpy()
        ids, scores = largest_products(_matrix(queries.v, width), q_ids, _matrix(vectors.v, width), vectors.id.to_numpy(), k)
        there = scores != np.iinfo(np.int64).min
        return pd.DataFrame({"query_id": np.repeat(q_ids, there.sum(axis=1)), "vec_id": ids[there], "score": scores[there]})
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product per query.

    Both tables are (id, v) with unique ids and whole-number vectors. A vector of the query's own id is left out, and
    ties go to the smaller id. Null vectors take no part. A shorter vector counts as ending in zeros. A query has
    fewer rows if there are fewer vectors, and none if there are none.
    """
    vectors, queries = (t.toDF("id", "v").where("v is not null") for t in (vectors, queries))
    v_blocks, q_blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, VECTORS_AT_ONCE), (queries, QUERIES_AT_ONCE)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    pairs = dealt(queries, "_q", q_blocks, "_v", v_blocks).groupBy("_q", "_v").cogroup(
        dealt(vectors, "_v", v_blocks, "_q", q_blocks).groupBy("_q", "_v"))
    found = pairs.applyInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth embedding of the corpus."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
