"""From raw documents to packed training sequences.

Each stage takes what the one before kept. All but the last return documents in the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.mixing import mixed_documents
from carepulse.llm.near_duplicates import near_duplicates
from carepulse.llm.packing import pack_documents
from carepulse.llm.quality import good_documents, learn_quality
from carepulse.runtime import new_output_dir, shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble the labelled good ones more than the bad ones; null texts are judged as empty ones."""
    voters = learn_quality(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    return good_documents(docs, voters)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id.

    Equal rows become one. Rows that share an id but differ stay or go together, and a row without an id stays only if
    nothing with an id is like it. Documents without text all stay.
    """
    row = F.xxhash64(*docs.columns)
    key = F.coalesce("doc_id", F.shiftrightunsigned(row, 2).bitwiseOR(F.lit(1 << 62)))
    rows = docs.select(F.struct("*").alias("_doc"), key.alias("_key"), row.alias("_row"), "text")
    kept = near_duplicates(rows, "_key").where("kept").select("_key")
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key", "_row"]).select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and those of small sources up to three times, in random order within shards.

    Sources weigh their number of documents to the power 0.8, so large ones lose some of their share. Documents without a
    source are a source of their own, and those without words stay too.
    """
    weights = docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(0.8)).alias("weight"))
    return mixed_documents(docs, weights, keep_all=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 1024 tokens; a null text is empty."""
    return pack_documents(docs)


STAGES = [("quality classifier", keep_good), ("near duplicates", keep_one_of_each), ("source mixing", mix_sources),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus documents; each result is written to the shared folder and read again."""
    docs, folder = corpus_table(spark, sf_dir, "documents"), new_output_dir(shared_dir(spark), "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
