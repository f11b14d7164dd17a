"""Judging web addresses by host and path rules, and by two character models where no rule applies.

The models give the chance of each next character after up to four others, one for rejected and one for accepted
addresses. A long context that was rarely seen leans on the shorter ones. An address scores the mean logarithm of
the ratio of both chances, so long and short addresses compare. A few words that only unwanted hosts bear give the
first examples; the models find the others. The threshold is set on addresses that a rule allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.runtime import shared_dir

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
REJECTED_WORDS = ("adult", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")
ORDER, LEAN, ALPHABET, PARTS = 5, 2.0, 128, 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null address or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(r"(?s)^([^/?#]*)"), upper, upper.lower()), part(r"(?s)^[^/?#]*(/[^?#]*)")


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, a host and the start of a path, that fits the host or a subdomain; else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def character_models(counts: DataFrame) -> DataFrame:
    """(gram, ratios) from (gram, accepted, rejected): log of the last character's chances, rejected over accepted.

    ``accepted`` holds one count for each of the ``PARTS`` parts of the hosts, and ``ratios`` one ratio for each part,
    taken from the accepted addresses of all others.
    """
    names = ["r", *(f"a{part}" for part in range(PARTS))]
    others = lambda part: sum((F.get("accepted", F.lit(p)) for p in range(PARTS) if p != part), F.lit(0))
    counts = counts.select("gram", F.col("rejected").alias("r"), *[others(part).alias(f"a{part}") for part in range(PARTS)])
    below = None
    for k in range(1, ORDER + 1):
        gram, context = F.substring("gram", ORDER - k + 1, k), Window.partitionBy(F.substring("gram", 1, k - 1))
        level = counts.select(gram.alias("gram"), *names).groupBy("gram").agg(*[F.sum(n).alias(n) for n in names])
        level = level.select("*", *[F.sum(n).over(context).alias(f"all_{n}") for n in names])
        if below is None:
            level = level.select("*", *[F.lit(1 / ALPHABET).alias(f"short_{n}") for n in names])
        else:
            shorter = below.toDF("_short", *[f"short_{n}" for n in names])
            level = level.withColumn("_short", F.substring("gram", 2, k - 1)).join(shorter, "_short")
        below = level.select("gram", *[((F.col(n) + LEAN * F.col(f"short_{n}")) / (F.col(f"all_{n}") + LEAN)).alias(n) for n in names])
    return below.select("gram", F.array(*[F.log(F.col("r") / F.col(n)) for n in names[1:]]).alias("ratios"))


def model_scores(addresses: DataFrame) -> DataFrame:
    """(address, score) for the distinct rows of ``addresses`` (address, host, rejected), which also train.

    The hosts are dealt into ``PARTS`` parts. The accepted addresses of a part don't teach the model that scores it, so
    an unwanted host that nobody listed can't vouch for itself.
    """
    known = addresses.where("address <> ''").distinct().withColumn("part", F.pmod(F.xxhash64("host"), F.lit(PARTS)).cast("int"))
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "address")
    grams = known.select("address", "rejected", "part", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("address")), lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"))
    accepted = [F.count_if(~F.col("rejected") & (F.col("part") == part)) for part in range(PARTS)]
    counts = grams.groupBy("gram").agg(F.array(*accepted).alias("accepted"), F.count_if("rejected").alias("rejected"))
    return (grams.join(character_models(counts.checkpoint()), "gram").groupBy("address")
            .agg(F.avg(F.get("ratios", F.col("part"))).alias("score")))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, rejected_words: tuple[str, ...] = REJECTED_WORDS,
               accepted_lost: float = 0.005, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row of ``pages``.

    A rule's verdict is final. Other addresses are blocked if they score above the threshold, which is at least 0
    and loses at most a share ``accepted_lost`` of the addresses that rules allow, or of all accepted ones where no rule
    allows any. The models learn from all addresses; those whose host has one of ``rejected_words`` between dots and
    hyphens are the rejected ones. Others like these are blocked without being listed; where no host is listed, the
    models block nothing. An address that is null or has no host and path has no score and is allowed. Repeated rows are judged alike; an empty table gives an empty result.
    """
    shared_dir(pages.sparkSession)
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    rejected = F.rlike("host", F.lit(rf"(^|[.-])({'|'.join(rejected_words)})([.-]|$)"))
    seen = judged.select("address", "host", rejected.alias("rejected"), F.coalesce(by_rule == "allow", F.lit(False)).alias("trusted"))
    scores = model_scores(seen.select("address", "host", "rejected")).checkpoint()
    cut = lambda group: F.percentile_approx(F.when(group, F.col("score")), 1 - accepted_lost, 10_000)
    taught, trusted, accepted = scores.join(seen.distinct(), "address").agg(
        F.bool_or("rejected"), cut(F.col("trusted") & ~F.col("rejected")), cut(~F.col("rejected"))).first()
    threshold = max(0.0, (accepted or 0.0) if trusted is None else trusted)
    by_model = F.when(F.lit(bool(taught)) & (F.col("score") > threshold), "block").otherwise("allow")
    return judged.join(scores, "address", "left").select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each corpus page is allowed, and the rule that says so."""
    return judge_urls(corpus_table(spark, folder, "pages"))
