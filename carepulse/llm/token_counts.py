"""Lengths of the documents in flat token files.

Such a file holds token ids of a fixed width one after another, a separator id after each document, and no index.
Blocks of the files are searched for separators on their own. Documents that cross blocks are put together by a
running sum of block lengths and separators over each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.runtime import shared_dir

TYPES = {2: "<u2", 4: "<u4"}
BLOCK_BYTES = 1 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:///", "/").replace("file:/", "/"))


def token_blocks(spark: SparkSession, folder: str, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, block, tokens): the bytes of every file of ``folder`` in blocks of ``block_bytes``.

    Tasks open the files themselves, each for its own blocks, by any path that Arrow's file systems read. A file whose
    size isn't a multiple of ``width`` fails.
    """
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "length").where("length > 0")
    blocks = files.select("file", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} ends within a token")
                system, path = _opened(row["file"])
                with system.open_input_file(path) as f:
                    data = f.read_at(block_bytes, row["block"] * block_bytes)
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "block": row["block"], "tokens": data}],
                                                 schema=pa.schema([("file", pa.string()), ("block", pa.int64()), ("tokens", pa.binary())]))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, "file", "block").mapInArrow(read, "file string, block long, tokens binary")


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(file, document, start, length, ended) for every document, counted from 0 in each file.

    ``blocks`` is (file, block, tokens) with whole tokens of ``width`` bytes; blocks are in order but need not be
    equally long. start is the document's first token in the file, and length leaves out the separator, so two
    separators in a row have a document of length 0 between them. Tokens after a file's last separator are a
    document that has not ended. Null and empty blocks hold no tokens; files without tokens have no documents.
    """
    shared_dir(blocks.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(t or b"", TYPES[width]) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, ids), pa.int64()),
                 pa.array([np.flatnonzero(x == separator) for x in ids], pa.list_(pa.int64()))], names=["file", "block", "n", "ends"])

    found = (blocks.select("file", F.col("block").cast("long"), "tokens")
             .mapInArrow(search, "file string, block long, n long, ends array<long>").checkpoint())
    upto = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "block", "n", F.size("ends").cast("long").alias("m"),
                        F.get("ends", F.size("ends") - 1).alias("last"))
    sums = sums.withColumn("first", F.coalesce(F.sum("n").over(upto), F.lit(0))).withColumn("before", F.coalesce(F.sum("m").over(upto), F.lit(0)))
    sums = sums.withColumn("open", F.coalesce(F.max(F.col("first") + F.col("last") + 1).over(upto), F.lit(0))).checkpoint()

    ended = (found.join(sums.select("file", "block", "first", "before", "open"), ["file", "block"])
             .select("file", "first", "before", "open", "ends", F.posexplode("ends").alias("k", "end")))
    start = F.when(F.col("k") == 0, F.col("open")).otherwise(F.col("first") + F.get("ends", F.col("k") - 1) + 1)
    ended = ended.select("file", (F.col("before") + F.col("k")).alias("document"), start.alias("start"),
                         (F.col("first") + F.col("end") - start).alias("length"), F.lit(True).alias("ended"))
    rest = (sums.groupBy("file").agg(F.sum("m").alias("document"), F.coalesce(F.max(F.col("first") + F.col("last") + 1), F.lit(0)).alias("start"),
                                     F.sum("n").alias("all")).where("all > start")
            .select("file", "document", "start", (F.col("all") - F.col("start")).alias("length"), F.lit(False).alias("ended")))
    return ended.unionByName(rest)
