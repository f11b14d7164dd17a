"""Repairing the structure of conversations with the fewest edits.

A conversation should be an optional system turn and then pairs of a user's and an assistant's turn. Its turns may be
kept, given another role or deleted, and turns without text may be inserted. Costs are summed up backwards: for every
role that may have been written last, the least cost of the turns still to come. Only the costs at about the square root
of a conversation's length of checkpoints are stored. Going forward, a task computes those between two checkpoints anew
and takes, of the edits that keep the least cost, the first in ASCII order.

Both passes stream over turns in order and hold one block of them at a time, so the length of a conversation is no limit.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.positions import numbered

BLANKS = " \t\n\x0b\f\r"
NEVER = 1 << 60
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# States are the roles written last: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
GIVEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
ROWS_OUT = 4096


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[GIVEN[state]]) for state, cost in enumerate(costs)]
    return costs


END = _with_inserts([0, NEVER, NEVER, 0])


def _options(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn, in ASCII order."""
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if initial in KEPT[state]:
            yield "K", extra, KEPT[state][initial]
        yield "R", REROLE + extra, GIVEN[state]


def costs_before(after: list[int], initial: str, fault: str) -> list[int]:
    """Least costs from before a turn to the end, one for each state, given those from after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _options(state, initial, fault)) for state in range(4)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def _block(row: dict) -> int:
    return row["position"] // math.ceil(math.sqrt(row["group_rows"]))


CHECKPOINTS = pa.schema([("key", pa.string()), ("block", pa.int64()), ("costs", pa.list_(pa.int64())), ("illegal", pa.int64())])


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def checkpoints() -> Iterator[dict]:
        for _, turns in itertools.groupby(_rows(batches), lambda row: row["key"]):
            costs, following = END, None
            for (key, block), some in itertools.groupby(turns, lambda row: (row["key"], _block(row))):
                out = {"key": key, "block": block, "costs": costs, "illegal": 0}
                for row in some:
                    out["illegal"] += following is not None and row["initial"] + following not in LEGAL
                    costs, following = costs_before(costs, row["initial"], row["fault"]), row["initial"]
                yield out
    yield from _batches(checkpoints(), CHECKPOINTS)


def _walk(turns: list[dict], state: int, last: bool) -> tuple[list[tuple], int]:
    """(edit, cost, role, text) for a block of turns, from the state before it, and the state after it."""
    costs = [turns[0]["costs"]]
    for row in reversed(turns):
        costs.append(costs_before(costs[-1], row["initial"], row["fault"]))
    costs.reverse()
    edits = []

    for at, row in enumerate(turns):
        while True:
            tight = {edit: (cost, to) for edit, cost, to in _options(state, row["initial"], row["fault"])
                     if cost + costs[at + 1][to] == costs[at][state]}
            if "D" not in tight and INSERT + costs[at][GIVEN[state]] == costs[at][state]:
                state = GIVEN[state]
                edits.append(("I", INSERT, ROLES[state], ""))
                continue
            edit = min(tight)
            cost, state = tight[edit]
            edits.append((edit, cost, ROLES[state] if edit == "R" else row["role"], row["text"]))
            break
    while last and END[state]:
        state = GIVEN[state]
        edits.append(("I", INSERT, ROLES[state], ""))
    return edits, state


def _forward(schema: pa.Schema):
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def steps() -> Iterator[dict]:
            for _, turns in itertools.groupby(_rows(batches), lambda row: row["key"]):
                state, step = START, 0
                for _, some in itertools.groupby(turns, _block):
                    some = list(some)
                    edits, state = _walk(some, state, some[-1]["position"] + 1 == some[-1]["group_rows"])
                    for edit, cost, role, text in edits:
                        yield {"conversation": some[0]["conversation"], "step": step, "edit": edit, "cost": cost, "role": role, "text": text}
                        step += 1
        yield from _batches(steps(), schema)
    return forward


def _digests(schema: pa.Schema):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for name, steps in itertools.groupby(_rows(batches), lambda row: row["conversation"]):
                text, audit, cost, between = hashlib.sha256(), [], 0, ""
                for row in steps:
                    audit.append(row["edit"])
                    cost += row["cost"]
                    if row["edit"] != "D":
                        text.update(f"{between}{row['role']}:{row['text']}".encode())
                        between = "\n"
                yield {"conversation": name, "cost": cost, "audit": "".join(audit), "repaired_sha256": text.hexdigest()}
        yield from _batches(conversations(), schema)
    return digests


def _faults(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Numbered turns, and the first fault and role initial of each by (key, position)."""
    key = F.coalesce(F.concat(F.lit("="), F.col(conv_col).cast("string")), F.lit(""))
    rows = numbered(turns.select(key.alias("key"), F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                                 F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")),
                    "key", ["turn", "role", "text"])
    written = F.rtrim("text", F.lit(BLANKS))
    slim = rows.select("key", "position", "group_rows", "turn", "role", F.sha2(F.col("text").cast("binary"), 256).alias("same"),
                       (written == "").alias("blank"), (~F.right(written, F.lit(1)).isin(".", "!", "?")).alias("truncated")).checkpoint()
    firsts = slim.where("not blank").groupBy("key", "role", "same").agg(F.min("position").alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate")
             .when(F.col("truncated"), "truncated").otherwise(""))
    return rows, slim.join(firsts, ["key", "role", "same"], "left").select(
        "key", "position", "group_rows", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).checkpoint()


def _repaired(rows: DataFrame, faults: DataFrame, checkpoints: DataFrame) -> DataFrame:
    block = F.floor(F.col("position") / F.ceil(F.sqrt("group_rows")))
    turns = (rows.select("key", "conversation", "position", "group_rows", "role", "text").join(faults.drop("group_rows", "turn"), ["key", "position"])
             .withColumn("block", block).join(checkpoints.select("key", "block", "costs"), ["key", "block"]))
    sample = turns.limit(0).select("conversation", F.lit(0).cast("long").alias("step"), F.lit("").alias("edit"), F.lit(0).cast("long").alias("cost"),
                                   "role", "text")
    return turns.repartition("key").sortWithinPartitions("key", "position").mapInArrow(_forward(sample.toArrow().schema), sample.schema)


def _checkpoints(faults: DataFrame) -> DataFrame:
    backward = faults.repartition("key").sortWithinPartitions("key", F.desc("position"))
    return backward.mapInArrow(_backward, "key string, block long, costs array<long>, illegal long").checkpoint()


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(conversation, step, edit, cost, role, text): what becomes of every turn, in order of steps from 0.

    edit is K for a turn kept, R for one given the role it has here, D for one deleted and I for one inserted. Turns go by
    number, nulls first, then by role and text. Blank turns and those whose role and text occurred before are deleted. A
    turn whose last character is not one of ``.!?`` is truncated: it may stay at a cost. Null roles and texts are empty. Turns without
    a conversation are one of their own. An empty table gives an empty result, and other columns play no part.
    """
    rows, faults = _faults(turns, conv_col, turn_col, role_col, text_col)
    return _repaired(rows, faults, _checkpoints(faults))


def conversation_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Faults of every conversation and the edits that repair it, one row each.

    Returns (conv_col, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256). gaps counts the numbers
    that are missing between the first turn and the last, illegal the neighbours whose roles may not follow each other. audit
    joins the edits of ``repaired_turns``, and repaired_sha256 is the digest of the repaired ``role:text`` lines.
    """
    rows, faults = _faults(turns, conv_col, turn_col, role_col, text_col)
    checkpoints = _checkpoints(faults)
    repaired = _repaired(rows, faults, checkpoints)
    sample = repaired.limit(0).select("conversation", "cost", F.lit("").alias("audit"), F.lit("").alias("repaired_sha256"))
    digests = repaired.mapInArrow(_digests(sample.toArrow().schema), sample.schema)
    found = faults.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    illegal = checkpoints.groupBy("key").agg(F.sum("illegal").alias("illegal"))
    key = F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit(""))
    return digests.withColumn("key", key).join(found, "key").join(illegal, "key").select(
        F.col("conversation").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
