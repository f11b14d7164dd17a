"""Keyed tables that streams keep up to date in plain Parquet.

A micro-batch writes a new folder with the rows of just those keys it changes, and readers take each key's newest
rows. Every so many batches the whole table is written once more, so readers never have many folders to look at. A
batch that runs again after a failure replaces its own folder and no other. Rows lie in buckets by a hash of their key, and
a batch reads only the buckets of the keys it brings.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.runtime import complete_folders, mark_complete, new_output_dir

CHANGES, WHOLE = "changes", "whole"
BATCHES_PER_WHOLE = 24
BUCKETS = 64


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _write(rows: DataFrame, output: str, label: str, epoch: int, keys: Sequence[str]) -> None:
    folder = new_output_dir(output, f"{label}-{epoch:012d}")
    (rows.withColumn("_version", F.lit(epoch).cast("long")).withColumn("_bucket", _bucket(keys)).repartition("_bucket")
     .write.partitionBy("_bucket").parquet(folder))
    mark_complete(rows.sparkSession, folder)


def upsert(rows: DataFrame, output: str, epoch: int, keys: Sequence[str]) -> None:
    """Replace all rows of the keys in ``rows`` by ``rows``."""
    _write(rows, output, CHANGES, epoch, keys)
    if epoch % BATCHES_PER_WHOLE == BATCHES_PER_WHOLE - 1:
        _write(current_rows(rows.sparkSession, output, rows.schema, keys, epoch + 1), output, WHOLE, epoch, keys)


def current_rows(spark: SparkSession, output: str, schema: T.StructType, keys: Sequence[str],
                 before: int | None = None, touched: DataFrame | None = None) -> DataFrame:
    """The table as it is now, or as it was before batch ``before``; empty before the first batch.

    With ``touched`` only the buckets that hold its keys are read, so other keys may be missing.
    """
    def until(label: str) -> dict[int, str]:
        return {n: f for n, f in complete_folders(spark, output, label).items() if before is None or n < before}

    whole = until(WHOLE)
    start = max(whole, default=-1)
    folders = ([whole[start]] if whole else []) + [f for n, f in until(CHANGES).items() if n > start]
    if not folders:
        return spark.createDataFrame([], schema)
    versioned = T.StructType([*schema.fields, T.StructField("_version", T.LongType()), T.StructField("_bucket", T.IntegerType())])
    stored = functools.reduce(DataFrame.unionByName, [spark.read.schema(versioned).parquet(f) for f in folders])
    if touched is not None:
        stored = stored.where(F.col("_bucket").isin([r[0] for r in touched.select(_bucket(keys)).distinct().collect()]))
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_version")))
    return (stored.withColumn("_age", newest).where("_age = 1")
            .select(*schema.names))
