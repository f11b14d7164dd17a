"""Ranking without a single-task window.

``rank()`` over a window with no (or a coarse) partition puts every row of that partition into one task. A
competition rank only depends on how many rows are strictly ahead, so it can be computed on the distinct
order values instead: count rows per distinct value (a partial aggregate), rank the distinct values by a
running sum of those counts, and join the rank back. Without a partition the distinct values are cut into ranges
first: each is summed up on its own and starts from the number of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.runtime import shared_dir


def competition_rank(df: DataFrame, partition: Sequence[str], order: Sequence[tuple[str, bool, bool]],
                     rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + rows of the same partition strictly ahead in ``order``.

    ``order`` holds ``(column, descending, nulls_first)`` triples. Null partition values form one group.
    Ties share a rank and leave gaps (5, 5, 3 rank 1, 1, 3).
    """
    keys = list(partition) + [c for c, _, _ in order]
    sort: list[Column] = []
    for c, desc, nulls_first in order:
        col = F.col(c)
        if desc:
            sort.append(col.desc_nulls_first() if nulls_first else col.desc_nulls_last())
        else:
            sort.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    values = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    groups = list(partition)
    if not groups:
        shared_dir(df.sparkSession)
        values = values.repartitionByRange(*sort).withColumn("_range", F.spark_partition_id()).checkpoint()
        groups = ["_range"]
    w = Window.partitionBy(*groups).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("_n").over(w), F.lit(0))
    if not partition:
        ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        before = values.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
            "_range", F.coalesce(F.sum("_rows").over(ranges), F.lit(0)).alias("_before"))
        values, ahead = values.join(before, "_range"), ahead + F.col("_before")
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    values = values.select(*renamed, (ahead + 1).cast("int").alias(rank_col))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return df.join(values, cond, "inner").select(*df.columns, rank_col)
