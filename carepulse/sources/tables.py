"""Typed loading, scanning and saving of the clinical extract tables.

``Tables`` is the single way reports reach their inputs. It reads each table lazily with its declared schema
from a folder of ``<table>.parquet`` files (or takes ready DataFrames, which tests use) and hands out

* ``raw(name)``: the rows exactly as delivered, for audits and ingestion;
* ``table(name, *columns)``: the rows with re-delivered copies collapsed, which is what reports count.

Only the feeds known to re-deliver rows (appointment, lab_result) are de-duplicated. In those, rows with equal
keys are identical, so a ``distinct`` over the key plus the columns a report needs removes exactly the
copies. Projecting first keeps the shuffle narrow, and because every column of a ``distinct`` is a grouping
column, later filters are pushed through it down to the Parquet scan (a de-duplication on the key alone
would keep the other columns as aggregate values and block that pushdown).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.schema import REDELIVERED, SCHEMAS, TABLE_NAMES, primary_key, schema_of


def table_path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def load(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(schema_of(table)).format(fmt).load(path)


def save(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a table or result as Parquet, optionally partitioned (e.g. by month) for partition pruning.

    By default an existing path is an error; pass ``mode="overwrite"`` to replace it deliberately.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def unique_rows(df: DataFrame) -> DataFrame:
    """Collapse identical rows (combined map-side before the shuffle, and transparent to filter pushdown)."""
    return df.distinct()


class Tables:
    """Lazy access to the twelve extract tables of one location."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet", deduplicated: bool = False):
        """``deduplicated=True`` declares that no table carries identical copies (as after ingestion), so
        reports skip the collapsing shuffle."""
        if location is None and frames is None:
            raise ValueError("Tables needs a location or a dict of DataFrames")
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.deduplicated = deduplicated
        self._frames = dict(frames or {})
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, location=source)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if name in self._frames:
                df = self._frames[name]
            elif self.location is not None:
                df = load(self.spark, table_path(self.location, name), name, self.fmt)
            else:
                raise KeyError(f"no DataFrame given for table {name!r}")
            self._raw[name] = df
        return self._raw[name]

    def table(self, name: str, *columns: str) -> DataFrame:
        """Rows of a table with re-delivered copies collapsed; only ``columns`` (plus the key) when given."""
        cache_key = (name, columns)
        if cache_key not in self._clean:
            df = self.raw(name)
            if name in REDELIVERED and not self.deduplicated:
                key = primary_key(name)
                df = unique_rows(df.select(*dict.fromkeys([key, *columns])) if columns else df)
            elif columns:
                df = df.select(*dict.fromkeys([primary_key(name), *columns]) if name in REDELIVERED else columns)
            self._clean[cache_key] = df
        return self._clean[cache_key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view, for users who prefer SQL."""
        for name in SCHEMAS:
            self.table(name).createOrReplaceTempView(prefix + name)


def scan(spark: SparkSession, source: "str | Tables", table: str) -> DataFrame:
    """A whole table as delivered, typed."""
    return Tables.of(spark, source).raw(table)
