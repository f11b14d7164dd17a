"""Finding licence texts and notices in documents.

One pass counts the words of every text and keeps those that contain a keyword of any rule. Only these are
normalised and matched, each against the rules whose keyword it has. A match is an interval of the text; one
that lies within a match of the same or a higher priority is dropped, so "gpl 3" does not also report "gpl".
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.license_rules import Rule, rules
from carepulse.runtime import shared_dir

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONFIDENCE = {1: 0.4, 2: 0.8, 3: 0.95}
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _stems(found: list[Rule], phrases: dict[str, str]) -> list[str]:
    """Words such that every keyword and phrase contains one of them: the longest word of each."""
    longest = {max(k.split(), key=len) for k in [*phrases, *(r.keyword for r in found)]}
    return sorted(w for w in longest if not any(o != w and o in w for o in longest))


def matches(texts: DataFrame, found: list[Rule]) -> DataFrame:
    """(_id, label, priority, begin, end) for every match in ``_words``, contained ones left out."""
    rows = [F.struct(F.lit(i).alias("_rule"), *[F.lit(v).alias(k) for k, v in r._asdict().items()]) for i, r in enumerate(found)]
    table = texts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    by_keyword = {k: [i for i, r in enumerate(found) if r.keyword == k] for k in {r.keyword for r in found}}
    gated = F.flatten(F.array(*[F.when(F.contains("_words", F.lit(k)), F.array(*map(F.lit, at))).otherwise(F.array().cast("array<int>"))
                                for k, at in sorted(by_keyword.items())]))
    pattern = F.concat(F.lit("(?<= )(?:"), F.col("pattern"), F.lit(")(?= )"))
    tried = (texts.select("_id", "_words", F.explode(gated).alias("_rule")).join(F.broadcast(table), "_rule")
             .withColumn("_hits", F.expr("regexp_extract_all(_words, concat('(?<= )(?:', pattern, ')(?= )'), 0)"))
             .where(F.size("_hits") > 0).withColumn("_gaps", F.split("_words", pattern, -1)))
    lengths = F.zip_with(F.slice("_gaps", 1, F.size("_hits")), "_hits",
                         lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")))
    each = tried.select("_id", "label", "priority", "_rule", F.posexplode(lengths).alias("_k", "_l"))
    so_far = Window.partitionBy("_id", "_rule").orderBy("_k")
    spans = each.withColumn("end", F.sum(F.col("_l.gap") + F.col("_l.hit")).over(so_far)).withColumn("begin", F.col("end") - F.col("_l.hit"))
    earlier = (Window.partitionBy("_id").orderBy("begin", F.desc("end"), F.desc("priority"), "_rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = functools.reduce(operator.or_, [
        (F.col("priority") == p) & (F.coalesce(F.max(F.when(F.col("priority") >= p, F.col("end"))).over(earlier), F.lit(-1)) >= F.col("end"))
        for p in sorted({r.priority for r in found})])
    return spans.withColumn("_covered", covered).where(~F.col("_covered")).select("_id", "label", "priority", "begin", "end")


def scan_licenses(docs: DataFrame, found: list[Rule] | None = None, phrases: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every document: (id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    Words are runs of ASCII letters, digits and other than ASCII characters, with A-Z lower-cased. n_base counts the
    places where a phrase of ``phrases`` stands, first_word and last_word are the smallest and largest word number
    at which one starts, else null. labels has the labels of phrases and of ``found``, distinct, sorted and joined by
    commas; no labels give empty text. score is the chance that some notice is real, from the priorities of what was
    found. Ids are unique. Null and empty texts have no words. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    found, phrases = rules() if found is None else found, BASE_PHRASES if phrases is None else phrases
    text = F.coalesce(F.col(text_col), F.lit(""))
    lowered = F.lower(text)
    gate = functools.reduce(operator.or_, [F.contains(lowered, F.lit(w)) for w in _stems(found, phrases)])
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, _UPPER, _UPPER.lower()), BREAK, " ")), F.lit(" "))
    scanned = docs.select(F.col(id_col).alias("_id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                          F.when(gate, words).alias("_words")).checkpoint()

    count, first, last, labels = [], [], [], []
    for phrase, label in phrases.items():
        places = F.coalesce(F.regexp_count("_words", F.lit(f" {phrase}(?= )")), F.lit(0))
        count.append(places)
        first.append(F.when(places > 0, _spaces(F.substring_index("_words", f" {phrase} ", 1))))
        last.append(F.when(places > 0, F.col("n_words") - len(phrase.split()) - _spaces(F.substring_index("_words", f" {phrase} ", -1))))
        labels.append(F.when(places > 0, F.lit(label)))
    only = lambda columns, pick: pick(*columns) if len(columns) > 1 else columns[0]
    base = scanned.select("_id", "n_words", functools.reduce(operator.add, count).cast("long").alias("n_base"),
                          only(first, F.least).cast("long").alias("first_word"), only(last, F.greatest).cast("long").alias("last_word"),
                          F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("_base"))

    doubt = functools.reduce(lambda rest, p: rest.when(F.col("priority") == p, 1 - CONFIDENCE[p]), sorted(CONFIDENCE), F)
    own = (matches(scanned.where("_words is not null").select("_id", "_words"), found).groupBy("_id", "label")
           .agg(F.max("priority").alias("priority")).groupBy("_id")
           .agg(F.collect_set("label").alias("_own"), F.exp(F.sum(F.log(doubt))).alias("_doubt")))
    all_labels = F.array_sort(F.array_union("_base", F.coalesce("_own", F.array().cast("array<string>"))))
    doubtful = F.coalesce("_doubt", F.lit(1.0)) * F.when(F.size("_base") > 0, F.lit(0.5)).otherwise(F.lit(1.0))
    return base.join(own, "_id", "left").select(
        F.col("_id").alias(id_col), "n_words", "n_base", "first_word", "last_word", F.array_join("_base", ",").alias("base_labels"),
        F.array_join(all_labels, ",").alias("labels"), (1 - doubtful).alias("score"))


def licenses_in_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels and notices of every corpus document."""
    return scan_licenses(corpus_table(spark, folder, "documents"))
