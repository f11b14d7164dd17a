"""Near duplicates against all pairs compared one by one."""

import itertools
import random

import numpy as np
import pytest

from carepulse.llm.near_duplicates import SHINGLES_AT_ONCE, links_between, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, **options).collect()}
    assert got == expected(rows)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for size in (12, 40, 150, 600):
        for _ in range(12):
            base = rng.choices(vocabulary, k=size)
            for copy in range(rng.randint(1, 6)):
                words = list(base)
                for _ in range(rng.randint(0, max(1, size // 60))):
                    words[rng.randrange(size)] = rng.choice(vocabulary)
                rows.append(" ".join(words))
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows += [passage + " " + " ".join(rng.choices(vocabulary, k=200)) for _ in range(40)]
    rng.shuffle(rows)
    check(spark, list(enumerate(rows)))


@pytest.mark.parametrize("at_once", [SHINGLES_AT_ONCE, 2000])
def test_pairs_among_many_that_share_a_passage(spark, at_once):
    # Made-up texts: all hold one passage, and each planted pair shares a few words more.
    rng = random.Random(3)
    words = (f"w{i}" for i in itertools.count())
    some = lambda n: [next(words) for _ in range(n)]
    passage, rows = some(150), []
    for _ in range(60):
        shared = some(4)
        rows += [" ".join(passage + shared + some(24)) for _ in range(2)]
    rows += [" ".join(passage + some(40)) for _ in range(200)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert sum(not kept for _, _, kept in expected(rows).values()) == 60
    check(spark, rows, shingles_at_once=at_once)


def test_links_between_sets_connect_what_all_pairs_connect():
    rng = np.random.default_rng(8)
    for _ in range(30):
        base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
        sets = []
        for _ in range(25):
            keep = rng.random(60) > rng.choice([0.02, 0.1, 0.2])
            sets.append(np.unique(np.concatenate([base[keep], rng.integers(0, 1 << 60, rng.integers(1, 15), dtype=np.uint64)])))
        known = np.maximum(np.arange(25) - rng.integers(0, 2, 25), 0)
        similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))

        def components(links):
            label = known.copy()
            for _ in range(25):
                for a, b in links:
                    x, y = label[a], label[b]
                    label[label == max(x, y)] = min(x, y)
            return label.tolist()

        found = links_between(sets, known, 75)
        assert all(similar(sets[a], sets[b]) for a, b in found)
        assert components(found) == components([(a, b) for a, b in itertools.combinations(range(25), 2) if similar(sets[a], sets[b])])


def test_odd_texts(spark):
    check(spark, [(9, None), (8, ""), (7, " \t\n"), (6, "one two"), (5, "ONE\x0btwo "), (4, "one two"), (3, "a"),
                  (2, "x " * 200_000), (1, "X x x x x x x"), (-1, "a"), (2**62, "é a b c d"), (2**62 + 1, "É a b c d")])


def test_empty_table(spark):
    check(spark, [])
