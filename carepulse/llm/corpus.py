"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder, which holds ``<name>.parquet`` for each."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
