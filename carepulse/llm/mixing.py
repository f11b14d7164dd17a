"""Mixing documents of several sources to target weights, in words.

Every source is cut into blocks by a hash of the document ids, so any run of blocks is a random sample of it. A
source's target becomes a quota of block draws: each full pass takes all blocks, and the rest takes blocks in
order up to a document within the last one. A splitting tree deals the draws to output shards. At each node a
random half of the draws goes left, which makes every source's share of that half a multivariate hypergeometric
draw and keeps all quotas exact. Only rows for each source and block pass through the tree; documents then find
their shards in one join and are shuffled within them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.positions import numbered
from carepulse.runtime import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
LEVELS_AT_ONCE = 8


def targets(totals: DataFrame, weights: DataFrame, most_passes: int, keep_all: bool = False) -> DataFrame:
    """(_source, _total, _target): words to take of each source.

    As many words as there are get shared by weight. No source gives more than ``most_passes`` times its words; what
    it can't give is shared among the others. With ``keep_all`` the mix grows until every source gives at least all
    its words. Windows here see one row for each source.
    """
    by_need, rest = Window.orderBy(F.col("_most") / F.col("_weight"), "_source"), Window.orderBy(F.lit(0))
    before = F.coalesce(F.sum("_most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("_total").over(rest).cast("double")
    unit = F.col("_total") / F.col("_weight") if keep_all else (wanted - before) / others
    least = F.col("_total").cast("double") if keep_all else F.lit(0.0)
    return (totals.join(weights.toDF("_s", "_weight"), F.col("_source").eqNullSafe(F.col("_s")))
            .where("_weight > 0").withColumn("_most", F.col("_total") * F.lit(float(most_passes)))
            .withColumn("_unit", unit).withColumn("_share", F.max("_unit").over(rest) * F.col("_weight"))
            .select("_source", "_total", F.greatest(least, F.least("_most", "_share")).alias("_target")))


def _dealt(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Block draws with the output shard of each.

    A node's draws are halved in one task if at most ``LEVELS_AT_ONCE`` levels lie below it. Above, all draws are numbered
    in random order, of which every node takes its run: that halves them at random on each level too.
    """
    top = max(0, levels - LEVELS_AT_ONCE)
    if top:
        order = F.xxhash64("_source", "_block", "_pass", F.lit(seed - 1))
        draws = numbered(draws.withColumn("_all", F.lit("")).withColumn("_order", order), "_all", ["_order", "_source", "_block", "_pass"])
        draws = draws.withColumn("_shard", F.floor(F.col("position") * 2**top / F.col("group_rows")).cast("int"))
    else:
        draws = draws.withColumn("_shard", F.lit(0))
    for level in range(top, levels):
        node = Window.partitionBy("_shard")
        order = F.xxhash64("_source", "_block", "_pass", F.lit(seed + level))
        right = F.row_number().over(node.orderBy(order, "_source", "_block", "_pass")) * 2 > F.count(F.lit(1)).over(node)
        draws = draws.withColumn("_shard", F.col("_shard") * 2 + right.cast("int"))
    return draws


def _words(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def _taken(rows: DataFrame, weights: DataFrame, most_passes: int, keep_all: bool, shard_levels: int, blocks_per_shard: int,
           seed: int) -> DataFrame:
    """``rows`` with (_total, _target, _copies, _shards), computed from their columns (_id, _source, _size)."""
    shared_dir(rows.sparkSession)
    sizes = rows.select("_id", "_source", "_size").checkpoint()
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("_total"))
    passes = F.greatest(F.floor(F.col("_target") / F.greatest("_total", F.lit(1))), F.lit(int(keep_all)))
    all_words = F.sum("_total").over(Window.orderBy(F.lit(0)))
    sources = targets(totals, weights, most_passes, keep_all).select(
        F.col("_source").alias("_s"), "_total", "_target", passes.alias("_passes"),
        (F.col("_target") - passes * F.col("_total")).alias("_rest"),
        F.ceil(F.greatest(F.lit(1.0), F.col("_total") * F.lit(float(blocks_per_shard << shard_levels))
                          / F.greatest(all_words, F.lit(1)))).alias("_blocks")).checkpoint()

    def place(some: DataFrame) -> DataFrame:
        return (some.join(sources, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
                .withColumn("_block", F.pmod(F.xxhash64("_id", F.lit(seed)), "_blocks")).withColumn("_key", F.xxhash64("_id", F.lit(seed + 1))))

    placed = place(sizes)
    in_order = Window.partitionBy("_source").orderBy("_block")
    blocks = (placed.groupBy("_source", "_block", "_passes", "_rest").agg(F.sum("_size").alias("_words"))
              .withColumn("_left", F.col("_rest") - F.sum("_words").over(in_order) + F.col("_words"))
              .select("_source", "_block", "_passes", F.when(F.col("_left") > 0, F.col("_left")).alias("_left"),
                      (F.col("_left") >= F.col("_words")).alias("_whole")).checkpoint())

    cut = blocks.where("_left is not null and not _whole").select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), "_left")
    by_key = Window.partitionBy("_source").orderBy("_key")
    cuts = (placed.join(cut, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
            .withColumn("_upto", F.sum("_size").over(by_key) - F.col("_size") / 2).where("_upto <= _left")
            .groupBy("_source").agg(F.max("_key").alias("_last")))

    times = F.col("_passes") + F.col("_left").isNotNull().cast("int")
    draws = blocks.where(times > 0).select("_source", "_block", F.explode(F.sequence(F.lit(1), times)).alias("_pass"))
    shards = (_dealt(draws, shard_levels, seed).groupBy("_source", "_block")
              .agg(F.sort_array(F.collect_list(F.struct("_pass", "_shard"))).alias("_drawn")))
    null_safe = [blocks["_source"].eqNullSafe(F.col("_s")), blocks["_block"] == F.col("_b")]
    table = (blocks.join(shards.toDF("_s", "_b", "_drawn"), null_safe, "left").drop("_s", "_b")
             .join(cuts.toDF("_s", "_last"), F.col("_source").eqNullSafe(F.col("_s")), "left")
             .select(F.col("_source").alias("_s"), F.col("_block").alias("_b"), "_left", "_whole", "_last",
                     F.col("_drawn._shard").alias("_drawn")))

    partly = F.col("_left").isNotNull() & (F.col("_whole") | F.coalesce(F.col("_key") <= F.col("_last"), F.lit(False)))
    copies = (F.col("_passes") + partly.cast("int")).cast("int")
    return (place(rows).join(table, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
            .withColumn("_copies", copies)
            .withColumn("_shards", F.slice(F.coalesce("_drawn", F.array().cast("array<int>")), F.lit(1), F.col("_copies"))))


def mixture(docs: DataFrame, weights: DataFrame, most_passes: int = 3, keep_all: bool = False,
            shard_levels: int = 6, blocks_per_shard: int = 64, seed: int = 17, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, source, size, source_size, target, taken, shards) for every row of ``docs``.

    ``weights`` has a source and its positive weight; sources it lacks or weighs 0 give nothing and are not in
    the result. size counts a text's words (null: 0), taken those that the mix takes, repeats included. shards
    lists the output shard, of 2 to the power ``shard_levels``, for each time the document is taken. The words
    taken of a source differ from its target by about half a document. With ``keep_all`` every document is taken
    at least once. A null source is a source of its own, repeated rows are taken alike, and so are rows without an
    id. Documents without words may be taken but add none. An empty table gives an empty result. The choice depends
    on ids and sizes only, so reruns agree.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), _words(text_col).alias("_size")).checkpoint()
    return _taken(sizes, weights, most_passes, keep_all, shard_levels, blocks_per_shard, seed).select(
        F.col("_id").alias(id_col), F.col("_source").alias(source_col), F.col("_size").alias("size"),
        F.col("_total").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).cast("long").alias("taken"), F.col("_shards").alias("shards"))


def mixed_documents(docs: DataFrame, weights: DataFrame, most_passes: int = 3, keep_all: bool = False, docs_per_shard: int = 1024,
                    blocks_per_shard: int = 64, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``mixture`` takes them, shard by shard in random order.

    Rows of a shard lie together and each shard is a random sample of the mix. The number of shards grows with
    the documents, so a shard stays small. A row that occurs twice is taken twice as often.
    """
    levels = math.ceil(math.log2(max(1, docs.count() / docs_per_shard)))
    rows = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), _words(text_col).alias("_size"))
    taken = _taken(rows, weights, most_passes, keep_all, levels, blocks_per_shard, seed)
    copies = taken.select("_doc", "_id", F.posexplode("_shards").alias("_copy", "_shard")).repartition("_shard")
    return copies.sortWithinPartitions("_shard", F.xxhash64("_id", "_copy", F.lit(seed))).select("_doc.*")


def source_weights(docs: DataFrame, weight: Column, source_col: str = "source") -> DataFrame:
    """(source, weight) with the weight computed from ``rank``: 1 for the first source by code point, null last."""
    ranked = docs.select(source_col).distinct().select(
        source_col, F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())).alias("rank"))
    return ranked.select(source_col, weight.cast("double").alias("weight"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix takes each corpus document when its sources weigh 1, 2 and 3 in turn."""
    docs = corpus_table(spark, folder, "documents")
    return mixture(docs, source_weights(docs, (F.col("rank") - 1) % 3 + 1)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards")
