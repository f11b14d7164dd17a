"""Generic relational building blocks that know nothing about hospitals.

Each takes column names and returns a lazy DataFrame. They are written so that a key holding a large share
of all rows (one doctor, one placeholder patient) never lands whole in a single task: per-key picks and
top-n use rank filters over windows that Spark limits on both sides of the shuffle, and "has all of" is one
grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (a list of expressions, compared in turn).

    Nulls compare lowest; to rank nulls last, put ``x.isNotNull()`` before ``x``; to prefer smaller values,
    order by the negation. The pick is a ``row_number() = 1`` filter over a window, which Spark turns into a
    group limit on both sides of the shuffle: each task keeps one candidate per key before rows move, however
    many rows a key has.
    """
    keys = _cols(key)
    w = Window.partitionBy(*keys).orderBy(*[o.desc_nulls_last() for o in order])
    return (df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
            .select(*keys, *payload))


def top_n_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "_rank") -> DataFrame:
    """Rows ranked 1..n within each key by ``order`` (distinct order values share a rank: dense ranking).

    A rank filter directly over a window lets Spark insert a group limit before and after the exchange, so
    at most n distinct values per key and task are shuffled. Dense ranking keeps identical copies together,
    which a later ``distinct`` collapses.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)


def having_all(df: DataFrame, key: str, predicates: Sequence[Column]) -> DataFrame:
    """Keys with at least one row satisfying each predicate (one row may satisfy several).

    One grouped pass with ``bool_or`` per predicate instead of a self-join per predicate, so the number of
    rows never multiplies.
    """
    flags = [F.bool_or(F.coalesce(p, F.lit(False))).alias(f"_p{i}") for i, p in enumerate(predicates)]
    cond = F.lit(True)
    for i in range(len(predicates)):
        cond = cond & F.col(f"_p{i}")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*flags).where(cond).select(key)


def count_by(df: DataFrame, key: str | Sequence[str], name: str, where: Column | None = None) -> DataFrame:
    """Rows per key (optionally only rows matching ``where``), null keys dropped."""
    keys = _cols(key)
    rows = df if where is None else df.where(where)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
