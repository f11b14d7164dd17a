"""Data-quality audits of the raw extract: primary keys, references and declared text lengths.

The source database enforced keys and lengths when rows were written; the extract files enforce nothing, so
these jobs report what a loader would have rejected. Each audit is one grouped pass per table (or per
reference), and the per-table results are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.sources.schema import FOREIGN_KEYS, REDELIVERED, TABLE_NAMES, primary_key, text_limits
from carepulse.sources.tables import Tables

Source = "str | Tables"


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by two or more rows, with their row counts (nothing collapsed)."""
    return (df.groupBy(F.col(key).cast(T.LongType()).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("key_value").isNull() | (F.col("n") > 1)))


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Null or repeated primary-key values per raw table."""
    t = Tables.of(spark, source)
    return _stack([key_violations(t.raw(name), primary_key(name))
                   .select(F.lit(name).alias("table_name"), "key_value", "n") for name in TABLE_NAMES])


KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {primary_key(name)} AS key_value, count(*)::BIGINT AS n FROM {name} "
    f"GROUP BY {primary_key(name)} HAVING {primary_key(name)} IS NULL OR count(*) > 1"
    for name in TABLE_NAMES)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
            child_key: str | None = None) -> DataFrame:
    """Non-null reference values that match no parent key, with the number of child rows carrying them.

    Children are counted per value before the anti join, so only one row per distinct value meets the
    parent keys. With ``child_key`` set, rows are counted by distinct child key (copies once).
    """
    live = child.where(F.col(column).isNotNull())
    n = F.count_distinct(child_key) if child_key else F.count(F.lit(1))
    counts = live.groupBy(F.col(column).alias("fk_value")).agg(n.alias("n"))
    keys = parent.select(F.col(parent_key).alias("fk_value")).where(F.col("fk_value").isNotNull())
    return counts.join(keys, "fk_value", "left_anti")


def orphan_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reference values pointing at no parent row, per relationship."""
    t = Tables.of(spark, source)
    frames = []
    for fk in FOREIGN_KEYS:
        child_key = primary_key(fk.child) if fk.child in REDELIVERED else None
        found = orphans(t.raw(fk.child), fk.column, t.raw(fk.parent), fk.parent_key, child_key)
        frames.append(found.select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"),
                                   F.col("fk_value").cast(T.LongType()).alias("fk_value"),
                                   F.col("n").cast(T.LongType()).alias("n")))
    return _stack(frames)


ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS fk_column, c.{fk.column} AS fk_value, "
    f"count(DISTINCT c.{primary_key(fk.child)})::BIGINT AS n FROM {fk.child} c "
    f"WHERE c.{fk.column} IS NOT NULL AND c.{fk.column} NOT IN "
    f"(SELECT {fk.parent_key} FROM {fk.parent} WHERE {fk.parent_key} IS NOT NULL) GROUP BY c.{fk.column}"
    for fk in FOREIGN_KEYS)


def type_violations(df: DataFrame, table: str) -> DataFrame:
    """Per declared text column of ``table``: non-null values longer than the declared length (characters)."""
    limits = text_limits(table)
    counts = df.agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(c) for c, n in limits])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.LongType()).alias("violations"))
                        for c, _ in limits])
    return counts.select(F.inline(entries)).select(F.lit(table).alias("table_name"), "column_name", "violations")


def type_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Text values longer than the source schema allows, per table and column, zero counts included."""
    t = Tables.of(spark, source)
    return _stack([type_violations(t.table(name), name) for name in TABLE_NAMES])


TYPE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n})::BIGINT "
    f"AS violations FROM (SELECT DISTINCT * FROM {name}) x"
    for name in TABLE_NAMES for c, n in text_limits(name))
