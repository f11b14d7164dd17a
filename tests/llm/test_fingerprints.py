"""Fingerprints against votes counted in plain Python, and the search against all pairs."""

import random

from pyspark.sql import functions as F

from carepulse.llm.fingerprints import close_fingerprints, count_close, distance, fingerprints, likeness


def test_votes(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "one", "One  ONE\tone", "x" * 100_000, "a " * 50_000,
             *(" ".join(rng.choices(["to", "be", "question", "slings", "arrows", "é漢字"], k=9)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "id long, text string, fingerprint string")
    words = sorted({w for t in texts for w in (t or "").lower().split()})
    hashes = {r.word: (r.a % 2**64) << 64 | r.b % 2**64 for r in spark.createDataFrame([(w,) for w in words], "word string")
              .select("word", F.xxhash64("word").alias("a"), F.xxhash64("word", F.lit(1)).alias("b")).collect()}
    got = {r.id: r.fingerprint for r in fingerprints(docs, ["id"]).collect()}
    for i, t in enumerate(texts):
        bag = {w: min(len(w), 8) for w in (t or "").lower().split()}
        bits = sum(1 << b for b in range(128) if 2 * sum(n for w, n in bag.items() if hashes[w] >> b & 1) > sum(bag.values()))
        assert got[i] == f"{bits:032X}"
    assert got[3] == got[4]


def test_search_finds_all_within_the_radius(spark):
    rng, numbers = random.Random(6), [0, 2**128 - 1]
    for _ in range(60):
        base = rng.getrandbits(128)
        numbers += [base ^ sum(1 << b for b in rng.sample(range(128), k)) for k in range(6)]
    frame = spark.createDataFrame([(f"{n:032X}",) for n in numbers] * 2 + [(None,)], "fingerprint string")
    for radius in (0, 1, 3, 5):
        got = {(r.wanted, r.found, r.distance) for r in close_fingerprints(frame, frame, radius).collect()}
        assert got == {(f"{a:032X}", f"{b:032X}", d) for a in numbers for b in numbers if (d := (a ^ b).bit_count()) <= radius}
    pair = spark.createDataFrame([("0" * 32, "F" * 32)], "a string, b string")
    assert pair.select(distance(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b"))).first() == (128, 0.0)


def test_close_rows_are_counted_with_their_copies(spark):
    rng, numbers = random.Random(7), [0] * 50
    for _ in range(30):
        base = rng.getrandbits(128)
        numbers += [base ^ sum(1 << b for b in rng.sample(range(128), rng.randint(0, 4))) for _ in range(8)]
    prints = spark.createDataFrame([(i, f"{n:032X}", "x") for i, n in enumerate(numbers)] + [(-5, None, "x")], "id long, fingerprint string, found string")
    got = {r.id: r.n_close for r in count_close(prints, F.col("id") % 5 == 0, id_col="id").collect()}
    assert got == {i: sum((a ^ b).bit_count() <= 3 for b in numbers) - 1 for i, a in enumerate(numbers) if i % 5 == 0}


def test_empty_table(spark):
    empty = fingerprints(spark.createDataFrame([], "id long, text string"), ["id"])
    assert empty.count() == 0 and close_fingerprints(empty, empty).count() == 0
    assert count_close(empty, F.lit(True), id_col="id").count() == 0
