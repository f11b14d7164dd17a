"""Per-entity sequence operators that stay balanced when one entity owns a large share of the rows.

A plain ``Window.partitionBy(entity)`` sends every row of an entity to one task, so a placeholder patient or
an emergency-desk doctor with a third of all rows would stall the job. These operators split each entity's
sequence by calendar day, do the per-row work inside ``(entity, day)`` partitions, and carry what crosses a day
boundary through a per-day summary. The summary is just the first or last row of each day (picked by the same
window, so it costs no aggregate), and its own per-entity window holds at most one row per day.

All operators expect non-null entity and time columns; the order within an entity is ``(time, tiebreak)``
ascending, with a unique tiebreak.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_day"


def _in_day(df: DataFrame, key: str, time: str, tiebreak: str) -> tuple[DataFrame, Window]:
    """Add the day column (kept when an earlier pass already added it, so that pass's partitioning by
    entity and day is reused instead of shuffling again)."""
    w = Window.partitionBy(key, _B).orderBy(time, tiebreak)
    return (df if _B in df.columns else df.withColumn(_B, F.to_date(F.col(time)))), w


def _edges(base: DataFrame, w: Window) -> DataFrame:
    """Mark the first and last row of every (entity, day)."""
    return base.select("*", F.lag(F.lit(True)).over(w).isNull().alias("_first"),
                       F.lead(F.lit(True)).over(w).isNull().alias("_last"))


def with_neighbor(df: DataFrame, key: str, time: str, tiebreak: str, cols: Sequence[str],
                  direction: str = "next", prefix: str | None = None, keep_day: bool = False) -> DataFrame:
    """Add, for each row, ``cols`` of the next (or previous) row of the same ``key``.

    Adds ``<prefix><col>`` for each column and ``<prefix>exists`` (false for the last, or first, row).
    With ``keep_day`` the day column stays, so a following day-split pass needs no new shuffle.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    prefix = prefix if prefix is not None else f"{direction}_"
    ahead = direction == "next"
    shift = F.lead if ahead else F.lag
    base, w = _in_day(df, key, time, tiebreak)
    base = _edges(base.select("*", *[shift(F.col(c)).over(w).alias(f"_in_{i}") for i, c in enumerate(cols)]), w)
    # The neighbour of a day's last (first) row is the first (last) row of the next (previous) busy day.
    edge = "_first" if ahead else "_last"
    w_days = Window.partitionBy(key).orderBy(_B)
    across = (base.where(F.col(edge)).select(key, _B, *[F.col(c).alias(f"_e_{i}") for i, c in enumerate(cols)])
              .select(key, _B, shift(F.lit(True)).over(w_days).alias("_x_exists"),
                      *[shift(F.col(f"_e_{i}")).over(w_days).alias(f"_x_{i}") for i in range(len(cols))]))
    out = base.join(across, [key, _B], "left")
    inside = ~F.col("_last" if ahead else "_first")
    new_cols = [F.when(inside, F.col(f"_in_{i}")).otherwise(F.col(f"_x_{i}")).alias(f"{prefix}{c}")
                for i, c in enumerate(cols)]
    exists = (inside | F.coalesce(F.col("_x_exists"), F.lit(False))).alias(f"{prefix}exists")
    kept = [*df.columns, _B] if keep_day and _B not in df.columns else df.columns
    return out.select(*kept, *new_cols, exists)


def running_totals(df: DataFrame, key: str, time: str, tiebreak: str,
                   values: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums per ``key`` in ``(time, tiebreak)`` order: ``{name: value expression}``."""
    base, w = _in_day(df, key, time, tiebreak)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    base = base.select("*", *[F.coalesce(F.sum(v).over(run), F.lit(0)).alias(f"_in_{n}") for n, v in values.items()])
    base = _edges(base, w)
    # A day's last row holds the day's total; earlier days' totals are summed per entity.
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = (base.where(F.col("_last"))
               .select(key, _B, *[F.coalesce(F.sum(f"_in_{n}").over(before), F.lit(0)).alias(f"_b_{n}")
                                  for n in values]))
    out = base.join(carried, [key, _B], "left")
    return out.select(*df.columns, *[(F.col(f"_b_{n}") + F.col(f"_in_{n}")).alias(n) for n in values])


def segment_positions(df: DataFrame, key: str, time: str, tiebreak: str, starts: str,
                      segment_col: str = "segment_id", position_col: str = "position") -> DataFrame:
    """Split each key's sequence into segments that begin at rows where ``starts`` is true.

    Adds the tiebreak value of the segment's first row (``segment_col``) and the 1-based position of the row
    within its segment (``position_col``). The first row of every key must be a start.
    """
    base, w = _in_day(df, key, time, tiebreak)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    base = base.withColumn("_pos_in", F.row_number().over(w))
    # Latest start so far inside the day: its position and id (positions grow, so max picks the latest).
    base = base.select("*", F.max(F.when(F.col(starts), F.col("_pos_in"))).over(run).alias("_sp_in"),
                       F.last(F.when(F.col(starts), F.col(tiebreak)), ignorenulls=True).over(run).alias("_sid_in"))
    base = _edges(base, w)
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    days = base.where(F.col("_last")).select(key, _B, F.col("_pos_in").alias("_n"), "_sp_in", "_sid_in")
    days = days.withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    days = days.select(
        key, _B, "_n_before",
        F.last(F.col("_n_before") + F.col("_sp_in"), ignorenulls=True).over(before).alias("_sp_carried"),
        F.last(F.col("_sid_in"), ignorenulls=True).over(before).alias("_sid_carried"))
    out = base.join(days, [key, _B], "left")
    pos = F.col("_n_before") + F.col("_pos_in")
    start_pos = F.coalesce(F.col("_n_before") + F.col("_sp_in"), F.col("_sp_carried"))
    start_id = F.coalesce(F.col("_sid_in"), F.col("_sid_carried"))
    return out.select(*df.columns, start_id.alias(segment_col), (pos - start_pos + 1).cast("int").alias(position_col))


def running_max_before(df: DataFrame, key: str, time: str, tiebreak: str, value: str, name: str) -> DataFrame:
    """Add the largest ``value`` among the earlier rows of the same key; null for the first. Keeps the day column."""
    base, w = _in_day(df, key, time, tiebreak)
    base = base.withColumn("_in", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    days = base.groupBy(key, _B).agg(F.max(value).alias("_top")).select(key, _B, F.max("_top").over(before).alias("_carried"))
    return base.join(days, [key, _B]).select(*df.columns, *([] if _B in df.columns else [_B]),
                                             F.greatest("_in", "_carried").alias(name))
