"""SimHash fingerprints of texts, and the search for close ones.

Every distinct word of a text votes on each of 128 bits with its hash and a weight that grows with its length; a
bit is set if more than half of the weight votes for it. Two counters share one long while votes are added up.

The search keeps several tables of the fingerprints, each keyed by another choice of bit blocks. Fingerprints
that differ in at most ``radius`` bits agree in all but that many blocks, so some table puts them under one key.
"""

from __future__ import annotations

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
LONGEST_WORD = 8
_PAIR = (1 << 32) + 1


def _or(columns: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a.bitwiseOR(b), columns)


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(*keys, fingerprint) for every row: 32 hexadecimal digits.

    ``keys`` together are unique; rows that repeat them are read as one text. Words are separated by white space
    and compared in lower case. A text without words, empty or null, has the fingerprint 0. Equal texts have
    equal fingerprints. An empty table gives an empty result, and other columns play no part.
    """
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), r"[\x20\x09-\x0D]+"))
    terms = docs.select(*keys, F.explode_outer(words).alias("_word")).select(
        *keys, F.least(F.coalesce(F.length("_word"), F.lit(0)), F.lit(LONGEST_WORD)).cast("long").alias("_w"),
        F.xxhash64("_word").alias("_h0"), F.xxhash64("_word", F.lit(1)).alias("_h1"))
    votes = [F.sum(F.shiftrightunsigned(f"_h{half}", bit).bitwiseAND(F.lit(_PAIR)) * F.col("_w")).alias(f"_v{half}_{bit}")
             for half in (0, 1) for bit in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("_w").alias("_all"), *votes)

    def half(h: int) -> Column:
        low = [F.when(F.col(f"_v{h}_{b}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("_all"), F.lit(1 << b)).otherwise(F.lit(0))
               for b in range(32)]
        high = [F.when(F.shiftrightunsigned(f"_v{h}_{b}", 32) * 2 > F.col("_all"), F.lit(1 << b)).otherwise(F.lit(0))
                for b in range(32)]
        digits = [F.lpad(F.hex(_or([c.cast("long") for c in part])), 8, "0") for part in (high, low)]
        return F.concat(*digits)

    return counted.select(*keys, F.concat(half(0), half(1)).alias("fingerprint"))


def _numbers(fingerprint: Column) -> list[Column]:
    """The fingerprint's bits as four numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in range(1, BITS // 4, 8)]


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return functools.reduce(operator.add, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_numbers(a), _numbers(b))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1; unrelated texts have about a half."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def close_fingerprints(searched: DataFrame, wanted: DataFrame, radius: int = 3) -> DataFrame:
    """(wanted, found, distance): distinct fingerprints at most ``radius`` bits apart, each with itself included.

    Both tables have a column ``fingerprint``; nulls find nothing. Copies are reduced to one fingerprint first, so
    the result holds pairs of different fingerprints that a caller joins back to its documents.
    """
    blocks = 1 << radius.bit_length()
    size = BITS // 4 // blocks
    tables = list(itertools.combinations(range(blocks), blocks - radius))

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        fingerprint = F.col("fingerprint")
        keys = [F.concat(F.lit(f"{n} "), *[F.substring(fingerprint, 1 + size * b, size) for b in chosen])
                for n, chosen in enumerate(tables)]
        return (frame.select("fingerprint").dropna().distinct()
                .select(fingerprint.alias(name), F.explode(F.array(*keys)).alias("_key")))

    return (keyed(wanted, "wanted").join(keyed(searched, "found"), "_key")
            .withColumn("distance", distance(F.col("wanted"), F.col("found"))).where(F.col("distance") <= radius)
            .select("wanted", "found", "distance").distinct())


def count_close(prints: DataFrame, wanted: Column, radius: int = 3, id_col: str = "doc_id") -> DataFrame:
    """(id, n_close) for the rows of ``prints`` (id, fingerprint) that ``wanted`` picks.

    n_close counts the other rows with a fingerprint at most ``radius`` bits away. Copies are counted, not written out.
    Ids are unique. Rows without a fingerprint are left out, and an empty table gives an empty result.
    """
    known = prints.select(F.col(id_col).alias("_id"), "fingerprint", wanted.alias("_wanted")).where("fingerprint is not null")
    copies = known.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_copies"), F.bool_or("_wanted").alias("_wanted"))
    close = (close_fingerprints(copies, copies.where("_wanted"), radius)
             .join(copies.select(F.col("fingerprint").alias("found"), "_copies"), "found")
             .groupBy(F.col("wanted").alias("fingerprint")).agg((F.sum("_copies") - 1).alias("n_close")))
    return known.where("_wanted").join(close, "fingerprint").select(F.col("_id").alias(id_col), "n_close")
