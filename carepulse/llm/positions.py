"""Numbering the rows of each group in order, when a group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.runtime import shared_dir


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 in each group by ``order`` (nulls first), and ``group_rows``, its size.

    Rows are cut into ranges of the whole order, each range is numbered on its own and starts where the group's
    ranges before it end. ``group`` has no nulls. Equal rows take neighbouring positions in any order.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(group)
    starts = (ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_range", (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"),
                      F.sum("_rows").over(whole).alias("group_rows")))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (ranged.join(starts, [group, "_range"]).withColumn("position", F.col("_before") + own - 1)
            .select(*rows.columns, "position", "group_rows"))
