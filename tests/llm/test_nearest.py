"""Top-k search against all products."""

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm import nearest
from carepulse.llm.nearest import top_products, whole_numbers


def expected(vectors, queries, k):
    out = set()
    for q, v in queries.items():
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors.items() if i != q)[:k]
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return out


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_AT_ONCE", 400)
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 30)
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 8))
    points = centres[rng.integers(0, 12, 1500)] + rng.integers(-40, 40, (1500, 8))
    points[rng.random(1500) < 0.3] = centres[0]
    vectors = {int(i): list(map(int, p)) for i, p in zip(rng.permutation(5000) - 1000, points)}
    queries = {i: v for i, v in vectors.items() if i % 20 == 0}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<long>")
    for k in (1, 10):
        assert {tuple(r) for r in top_products(frame(vectors), frame(queries), k).collect()} == expected(vectors, queries, k)


def test_few_and_odd_vectors(spark):
    big = 2**28
    rows = {1: [big, big], 2: [big, big - 1], 3: [-big, 0], 4: [0], 5: []}
    frame = spark.createDataFrame([*rows.items(), (6, None)], "vec_id long, embedding array<long>")
    assert {tuple(r) for r in top_products(frame, frame).collect()} == expected({i: v + [0] * (2 - len(v)) for i, v in rows.items()},
                                                                              {i: v + [0] * (2 - len(v)) for i, v in rows.items()}, 10)
    assert top_products(frame.limit(0), frame).count() == 0 and top_products(frame, frame.limit(0)).count() == 0


def test_whole_numbers(spark):
    rows = [([0.5, -0.0001],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").coalesce(1).select(whole_numbers(F.col("v"))).collect()]
    assert got == [[512, -1], None, None, None, None, []]
