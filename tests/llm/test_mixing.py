"""Mixing: targets against a plain loop, words taken against targets, and shards against their quotas."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepulse.llm import mixing
from carepulse.llm.mixing import mixed_documents, mixture, source_weights


def plain_targets(sizes, weights, most):
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_}
        for s in full:
            target[s] = float(most * sizes[s])
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(2), []
    for source, n in ((None, 40), ("b", 400), ("B", 60), ("a", 90), ("c", 1500), ("é", 3), ("none", 2)):
        for _ in range(n):
            words = 0 if source == "none" else rng.randint(0, 80)
            rows.append((len(rows), " \t".join("w" * words) if words or rng.random() < .5 else None, source, 1))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3)


def test_targets_and_words_taken(corpus):
    weights = source_weights(corpus, (F.col("rank") - 1) % 3 + 1)
    ranked = ["B", "a", "b", "c", "none", "é", None]
    assert {r.source: r.weight for r in weights.collect()} == {s: i % 3 + 1 for i, s in enumerate(ranked)}
    rows = mixture(corpus, weights, shard_levels=2, blocks_per_shard=16).collect()
    words = {r.doc_id: len((r.text or "").split()) for r in corpus.collect()}
    assert {r.doc_id: r["size"] for r in rows} == words and len(rows) == len(words)
    sizes, taken, shards = Counter(), Counter(), defaultdict(Counter)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken == r["size"] * len(r.shards) <= 3 * r["size"]
        for s in r.shards:
            shards[s][r.source] += r["size"]
    expected = plain_targets(dict(sizes), {s: i % 3 + 1 for i, s in enumerate(ranked)}, 3)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 80 for s in sizes)
    assert sorted(shards) == [0, 1, 2, 3]
    per_shard = [sum(c.values()) for c in shards.values()]
    assert max(per_shard) < 1.5 * min(per_shard)
    assert sorted(map(str, rows)) == sorted(map(str, mixture(corpus.repartition(5), weights, shard_levels=2, blocks_per_shard=16).collect()))


def test_documents_repeat_as_taken(corpus):
    weights = source_weights(corpus, F.lit(1))
    times = {r.doc_id: len(r.shards) for r in mixture(corpus, weights, shard_levels=2).collect()}
    got = mixed_documents(corpus, weights)
    assert got.columns == corpus.columns
    assert Counter(r.doc_id for r in got.collect()) == {i: n for i, n in times.items() if n}


def test_every_document_can_stay(corpus):
    weights = corpus.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(0.5)).alias("weight"))
    rows = mixture(corpus, weights, keep_all=True).collect()
    assert len(rows) == corpus.count() and all(1 <= len(r.shards) <= 3 for r in rows)


def test_repeated_rows_rows_without_id_and_clashing_columns(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame([(*r, 7, "z") for r in rows], "doc_id long, text string, source string, _shard int, _id string")
    weights = source_weights(docs, F.lit(1))
    times = {r.source: set() for r in docs.collect()}
    for r in mixture(docs, weights, keep_all=True).collect():
        times[r.source].add(len(r.shards))
    got = Counter(tuple(r) for r in mixed_documents(docs, weights, keep_all=True).collect())
    assert set(got) == {(*r, 7, "z") for r in rows} and got[(1, "a b", "x", 7, "z")] % 2 == 0
    assert all(got[(*r, 7, "z")] // rows.count(r) in times[r[2]] for r in rows)


def test_many_levels_keep_shares_even(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "LEVELS_AT_ONCE", 1)
    rows = mixture(corpus, source_weights(corpus, F.lit(1)), shard_levels=3, blocks_per_shard=16).collect()
    draws = Counter(s for r in rows for s in r.shards if r["size"])
    assert sorted(draws) == list(range(8)) and max(draws.values()) < 2 * min(draws.values())


def test_empty_table(corpus):
    assert mixture(corpus.limit(0), source_weights(corpus, F.lit(1))).count() == 0
