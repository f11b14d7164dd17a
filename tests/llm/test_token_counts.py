"""Document lengths in token files against a split of the whole file."""

import numpy as np
import pytest

from carepulse.llm.token_counts import document_lengths, token_blocks


def plain(ids, separator):
    out, start = [], 0
    for i, x in enumerate(ids):
        if x == separator:
            out.append((len(out), start, i - start, True))
            start = i + 1
    return out + ([(len(out), start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("width", [2, 4])
def test_files(spark, scratch_dir, width):
    rng, files = np.random.default_rng(4), {}
    for name, n, separators in (("a", 5000, .1), ("b", 3000, .001), ("c", 64, 1), ("d", 700, 0), ("e", 0, 0), ("f", 33, .5)):
        files[name] = np.where(rng.random(n) < separators, 2, rng.integers(3, 60_000, n)).astype(f"<u{width}")
        files[name].tofile(f"{scratch_dir}/{name}.bin")
    rows = document_lengths(token_blocks(spark, scratch_dir, width, 128), 2, width).collect()
    for name, ids in files.items():
        got = sorted((r.document, r.start, r.length, r.ended) for r in rows if r.file.endswith(f"{name}.bin"))
        assert got == plain(ids.tolist(), 2)


def test_uneven_and_null_blocks(spark):
    data = lambda *ids: np.array(ids, "<u2").tobytes()
    blocks = [("x", 0, data(5, 5)), ("x", 1, None), ("x", 2, b""), ("x", 3, data(2)), ("x", 7, data(5, 2, 2, 5)), (None, 0, data())]
    rows = document_lengths(spark.createDataFrame(blocks, "file string, block int, tokens binary"), 2).collect()
    assert sorted(tuple(r)[1:] for r in rows) == plain([5, 5, 2, 5, 2, 2, 5], 2)
    assert document_lengths(spark.createDataFrame([], "file string, block long, tokens binary"), 2).count() == 0
