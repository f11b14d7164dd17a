"""Near-duplicate vectors against all pairs compared one by one."""

import os

import numpy as np

from carepulse.llm.corpus import corpus_table
from carepulse.llm.near_vectors import near_embeddings, near_vectors


def all_pairs(rows, least=0.93):
    """{id: (links, component)} by comparing every row with every other."""
    ids = np.array([i for i, _, _ in rows])
    order = np.argsort(ids)
    ids, labels = ids[order], [rows[i][1] for i in order]
    width = max(len(v or []) for _, _, v in rows)
    m = np.array([[np.nan if x is None else x for x in v or []] + [0.0] * (width - len(v or [])) for v in (rows[i][2] for i in order)])
    size = np.sqrt((m * m).sum(axis=1))
    good = np.isfinite(size) & (size > 0) & np.array([x is not None for x in labels])
    unit = np.where(good[:, None], m / np.where(good, size, 1)[:, None], 0)
    _, code = np.unique([str(x) for x in labels], return_inverse=True)
    near = (unit @ unit.T >= least) & (code[:, None] == code) & good[:, None] & good
    np.fill_diagonal(near, False)
    component = np.arange(len(ids))
    while True:
        lower = np.minimum(component, np.where(near, component, len(ids)).min(axis=1))
        if (lower == component).all():
            return {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, near.sum(axis=1), component)}
        component = lower


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    out = {r.vec_id: (r.n_links, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


def test_corpus_links_match_all_pairs(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    rows = [(r.vec_id, r.label, r.embedding) for r in corpus_table(spark, folder, "embeddings").collect()]
    assert found(near_embeddings(spark, folder)) == all_pairs(rows)


def test_small_leaves_lose_few_links_and_count_none_twice(spark):
    rng, rows = np.random.default_rng(4), []
    for label in (1, 1, 1, 2):
        for _ in range(60):
            centre = rng.standard_normal(24)
            for _ in range(rng.integers(1, 8)):
                v = centre + rng.standard_normal(24) * rng.choice([0.0, 0.1, 0.2, 0.3])
                rows.append((len(rows), label, v.tolist()))
    expected = all_pairs(rows)
    got = found(near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), leaf=40))
    links, wanted = (sum(n for n, _ in x.values()) for x in (got, expected))
    assert all(got[i][0] <= expected[i][0] for i in expected) and links >= 0.97 * wanted
    assert sum(got[i][1] == expected[i][1] for i in expected) >= 0.97 * len(expected)


def test_odd_vectors(spark):
    one = [1.0, 0.0]
    rows = [(9, 1, one), (8, 1, one), (7, 1, [2.0, 0.0]), (6, 2, one), (5, None, one), (4, 1, None), (3, 1, [0.0, 0.0]), (2, 1, [1.0, None]),
            (1, 1, [float("nan"), 1.0]), (0, 1, [float("inf"), 1.0]), (-1, 1, []), (-2, 1, [1.0]), (-3, 1, [-0.0, 1.0]), (-4, 1, [0.0, 1.0])]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows],
                                  "vec_id long, label int, embedding array<double>, point int, leaf int, key string")
    linked = {9: (3, -2), 8: (3, -2), 7: (3, -2), -2: (3, -2), -3: (1, -4), -4: (1, -4)}
    assert found(near_vectors(table)) == {i: linked.get(i, (0, i)) for i, _, _ in rows}
    assert near_vectors(table.limit(0)).count() == 0
