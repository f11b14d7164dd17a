"""A Merkle tree over the rows of a dataset, to prove what it holds and to find rows that were changed.

Every row is a leaf. Each part of the dataset (a language, say) has a tree of its own, in which eight consecutive
nodes become one, and the parts' roots are the leaves of the tree that gives the root of the dataset.

Trees are built block by block: a task takes 4096 aligned nodes up to one, and the next pass takes those on. The
way back down gives every block the siblings above it. With them every row is folded up to the root again, inside its
own block. A changed row so makes a new version of the tree that shares all nodes but the row's ancestors.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.positions import numbered

RUN, LEVELS = 8, 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and the value; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], in_tree: int, most: int) -> list[list[str]]:
    """At most ``most`` levels over the nodes of a block, where the whole tree has ``in_tree`` nodes beside them."""
    levels = [nodes]
    while in_tree > 1 and len(levels) <= most:
        below, in_tree = levels[-1], -(-in_tree // RUN)
        levels.append([digest(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level below the top, the joined digests before and after node ``at``'s ancestor in its run."""
    before, after = [], []
    for level in levels[:-1]:
        run = at - at % RUN
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1:run + RUN]))
        at //= RUN
    return before, after


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.floor(F.col("position") / RUN**levels).alias("block"))


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of (tree, position, group_rows, node), from the given one up to the one that has a single node a tree."""
    size = RUN**levels

    def tops(block: pa.Table) -> pa.Table:
        rows = block.sort_by("position")
        tree, at, in_tree = (rows.column(c)[0].as_py() for c in ("tree", "position", "group_rows"))
        return pa.table({"tree": [tree], "position": [at // size], "group_rows": [-(-in_tree // size)],
                         "node": block_levels(rows.column("node").to_pylist(), in_tree, levels)[-1]})

    passes, most = [nodes], nodes.agg(F.max("group_rows")).first()[0] or 0
    while most > 1:
        passes.append(_blocks(passes[-1], levels).applyInArrow(tops, "tree string, position long, group_rows long, node string").checkpoint())
        most = -(-most // size)
    return passes


ABOVE = "tree string, position long, before array<string>, after array<string>"


def _descend(passes: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The siblings on the way up from each node of the lowest of ``passes``; ``above`` has those of the highest."""
    def lower(block: pa.Table, top: pa.Table) -> pa.Table:
        rows = block.sort_by("position")
        built = block_levels(rows.column("node").to_pylist(), rows.column("group_rows")[0].as_py(), levels)
        upper = top.to_pylist()[0]
        found = [siblings(built, i) for i in range(len(rows))]
        return pa.table({"tree": rows.column("tree"), "position": rows.column("position"),
                         "before": pa.array([b + upper["before"] for b, _ in found], pa.list_(pa.string())),
                         "after": pa.array([a + upper["after"] for _, a in found], pa.list_(pa.string()))})

    for nodes in reversed(passes[:-1]):
        above = _blocks(nodes, levels).cogroup(above.groupBy("tree", "position")).applyInArrow(lower, ABOVE)
    return above


def _prove(levels: int):
    def prove(block: pa.Table, top: pa.Table) -> pa.Table:
        rows = block.sort_by("position")
        built = block_levels(rows.column("node").to_pylist(), rows.column("group_rows")[0].as_py(), levels)
        upper, proofs, versions, folded = top.to_pylist()[0], [], [], []
        for i, (leaf, changed) in enumerate(zip(rows.column("node").to_pylist(), rows.column("changed").to_pylist())):
            before, after = siblings(built, i)
            pairs = list(zip(before + upper["before"], after + upper["after"]))
            proofs.append(digest([part for pair in pairs for part in pair]))
            way = [changed or leaf]
            for left, right in pairs:
                way.append(digest([left, way[-1], right]))
            versions.append(way if changed else [])
            folded.append(way[-1])
        return pa.table({"id": rows.column("id"), "tree": rows.column("tree"), "leaf": rows.column("node"), "proof": proofs,
                         "version": pa.array(versions, pa.list_(pa.string())), "folded": folded})
    return prove


def audit(docs: DataFrame, copy: DataFrame, id_col: str = "doc_id", part_col: str = "lang",
          columns: tuple[str, ...] = COLUMNS, levels: int = LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, version, folded_root, verified) for every row of ``docs``.

    ``copy`` holds rows of the same dataset as found elsewhere; a row that it lacks counts as unchanged. version lists
    the digests that a copied row replaces, from its leaf to the root, and is empty for rows not in ``copy``.
    folded_root is the root computed anew from the copied row, or else from the row itself, and its siblings; verified
    tells whether it is still the dataset's.
    proof_sha256 is the digest of all siblings on the way from leaf to root.

    Parts are ordered by their text in UTF-8, rows within them by id; nulls come first and are a part of their own. Rows
    with a null id can't be found in ``copy``. Repeated rows are leaves next to each other; ids in ``copy`` are unique.
    An empty table has no root and gives an empty result. Other columns play no part. A task builds ``levels`` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    found = copy.select(F.col(id_col).alias("id"), record_digest([F.col(c) for c in columns]).alias("changed"))
    leaves = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), record_digest([F.col(c) for c in columns]).alias("node"))
    leaves = numbered(leaves.join(found, "id", "left"), "tree", ["id", "node"]).checkpoint()

    parts = _climb(leaves.select("tree", "position", "group_rows", "node"), levels)
    tops = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("node"))
    tops = numbered(tops, "tree", ["part"]).checkpoint()
    whole = _climb(tops.select("tree", "position", "group_rows", "node"), levels)
    nothing = F.array().cast("array<string>")
    over_root = whole[-1].select("tree", "position", nothing.alias("before"), nothing.alias("after"))
    over_parts = _descend(whole, over_root, levels).join(tops.select("position", "part"), "position").select(
        F.col("part").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after")

    over_blocks = _descend(parts[1:], over_parts, levels) if len(parts) > 1 else over_parts
    id_type = dict(leaves.dtypes)["id"]
    proved = _blocks(leaves, levels).cogroup(over_blocks.groupBy("tree", "position")).applyInArrow(
        _prove(levels), f"id {id_type}, tree string, leaf string, proof string, version array<string>, folded string")
    roots = tops.join(whole[-1].select("tree", F.col("node").alias("root")), "tree").select(
        F.col("part").alias("tree"), F.col("node").alias("subroot"), "root")
    return proved.join(roots, "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "version",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
