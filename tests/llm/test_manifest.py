"""The manifest against a tree built whole by plain recursion."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from carepulse.llm.manifest import COLUMNS, _prove, audit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, position int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def fold(nodes, paths):
    """Root of the nodes; ``paths`` gets the (before, after) siblings of every leaf below each node."""
    while len(nodes) > 1:
        up, up_paths = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for k, below in enumerate(paths[i:i + 8]):
                for way in below:
                    way.append(("".join(run[:k]), "".join(run[k + 1:])))
            up.append(sha(*run))
            up_paths.append([way for below in paths[i:i + 8] for way in below])
        nodes, paths = up, up_paths
    return nodes[0]


def expected(rows, copies):
    parts, out, tops, ways = defaultdict(list), {}, [], []
    for row in rows:
        parts[row["lang"]].append(row)
    for lang in sorted(parts, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(parts[lang], key=lambda r: r["doc_id"])
        below = [[] for _ in own]
        top = fold([leaf(r) for r in own], [[w] for w in below])
        tops.append(top)
        ways.append(below)
        out |= {r["doc_id"]: (top, w) for r, w in zip(own, below)}
    root = fold(tops, ways)
    result = {}
    for row in rows:
        top, way = out[row["doc_id"]]
        folded = leaf(copies.get(row["doc_id"], row))
        for before, after in way:
            folded = sha(before, folded, after)
        result[row["doc_id"]] = (leaf(row), top, root, sha(*[s for pair in way for s in pair]), folded, folded == root)
    return result


def made_rows(sizes):
    i, rows = 0, []
    for lang, n in sizes.items():
        for _ in range(n):
            i += 7
            rows.append({"doc_id": i % 10007, "text": None if i % 5 == 0 else f"Text é {i}" * (i % 3), "lang": lang,
                         "source": None if i % 4 == 0 else "s", "n_chars": i, "tree": "x", "position": 1})
    return rows


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "é": 64, "z": 65, "Z": 600},
                                   {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_matches_plain_tree(spark, levels, sizes):
    rows = made_rows(sizes)
    copies = {r["doc_id"]: r | {"text": (r["text"] or "").lower() or r["text"]} for r in rows if r["doc_id"] % 3 == 0}
    frame = lambda some: spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in some], SCHEMA)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified)
           for r in audit(frame(rows), frame(copies.values()), levels=levels).collect()}
    assert got == expected(rows, copies)


def test_repeated_null_and_no_rows(spark):
    rows = [(None, "a"), (None, "a"), (1, None), (1, None), (2, "B")]
    docs = spark.createDataFrame([(i, t, None, None, None, "", 0) for i, t in rows], SCHEMA)
    got = audit(docs, docs.where("doc_id = 2")).collect()
    assert len(got) == 5 and all(r.verified for r in got) and {len(r.version) for r in got if r.doc_id != 2} == {0}
    assert audit(docs.limit(0), docs).count() == 0


def test_unchanged_rows_are_folded_with_their_siblings():
    leaves = [sha(str(i)) for i in range(10)]
    block = pa.table({"id": range(10), "tree": ["=en"] * 10, "position": range(10), "group_rows": [10] * 10, "node": leaves,
                      "changed": pa.nulls(10, pa.string())})
    top = pa.table({"tree": ["=en"], "position": [0], "before": [["left"]], "after": [["right"]]})
    found = _prove(4)(block, top)
    assert set(found["folded"].to_pylist()) == {sha("left", sha(sha(*leaves[:8]), sha(*leaves[8:])), "right")}
    assert found["version"].to_pylist() == [[]] * 10
