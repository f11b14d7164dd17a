"""Quality votes: held-out accuracy on the corpus, exact neighbours and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm import quality
from carepulse.llm.corpus import corpus_table
from carepulse.llm.quality import corpus_quality, fit_voters, learn_quality, score_quality, vote


def test_held_out_accuracy(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    rows = (corpus_quality(spark, folder).where("held_out")
            .join(corpus_table(spark, folder, "labels"), "doc_id").select("score", "predicted", "quality").collect())
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    auc = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    kept, missed = np.mean(good >= 0.3), np.mean(bad >= 0.3)
    print(f"AUC {auc:.4f}, good kept {kept:.4f}, bad kept {missed:.4f} of {len(good)} and {len(bad)}")
    assert auc > 0.95 and kept > 0.98 and missed < 0.2


def test_votes_match_a_plain_search(monkeypatch):
    monkeypatch.setattr(quality, "NEIGHBOURS", 3)
    rng = np.random.default_rng(1)
    counts, labels = rng.poisson(0.05, (60, quality.FEATURES + 1)).astype(np.float32), rng.integers(0, 2, 60)
    voters = fit_voters(counts, labels)
    for row, got in zip(counts[:20], vote(counts[:20], voters)):
        x = np.log1p(row[:-1]) * voters.weights
        x = np.append(x / np.sqrt(x @ x), np.sqrt(row[-1])) @ voters.axes
        near = sorted(((x @ v / np.sqrt(x @ x), y) for v, y in zip(voters.vectors, voters.labels)), reverse=True)[:3]
        weight = [max(s, 0) ** 4 for s, _ in near]
        plain = (sum(w * y for w, (_, y) in zip(weight, near)) + 0.1 * labels.mean()) / (sum(weight) + 0.1)
        assert abs(got - plain) < 1e-3


def test_odd_texts(spark):
    texts = [None, "", "a", "é", "one two three", "x" * 5_000_000, "one two three"]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(4, 1), (5, 0), (3, None), (77, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert scores[0] == scores[1] == scores[2] == 0.5 and scores[4] == scores[6] > 0.5 > scores[5]
    none = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.where(F.lit(False)), none).count() == 0
