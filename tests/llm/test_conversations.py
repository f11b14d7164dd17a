"""Conversation repair against trying all edits. All turns are made up for the tests."""

import functools
import hashlib
import random
import re

from carepulse.llm.conversations import conversation_report, repaired_turns

BLANK = " \t\n\x0b\f\r"


def faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        kind = "blank" if not text.strip(BLANK) else "duplicate" if (role, text) in seen else \
            "truncated" if text.rstrip(BLANK)[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(kind)
    return out


def cheapest(rows, most_inserts=3):
    """(cost, audit, lines) by trying every list of edits with a few inserts."""
    kinds = faults(rows)

    @functools.cache
    def tails(at, inserts):
        found = [(0, "", ())] if at == len(rows) else []
        if inserts:
            found += [(5 + c, "I" + a, ((r, ""), *t)) for r in ("user", "assistant") for c, a, t in tails(at, inserts - 1)]
        if at < len(rows):
            _, role, text = rows[at]
            for c, a, t in tails(at + 1, inserts):
                found.append((2 + c, "D" + a, t))
                if kinds[at] not in ("blank", "duplicate"):
                    extra = 5 * (kinds[at] == "truncated")
                    found.append((extra + c, "K" + a, ((role, text), *t)))
                    found += [(1 + extra + c, "R" + a, ((r, text), *t)) for r in ("user", "assistant")]
        return found

    return min(x for x in tails(0, most_inserts) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in x[2])))


def expected(rows):
    turns = [t for t, _, _ in rows if t is not None]
    kinds, initials = faults(rows), [r[:1] for _, r, _ in rows]
    cost, audit, lines = cheapest(rows)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[kinds.count(k) for k in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())


def test_matches_trying_all_edits(spark):
    rng, rows, wanted = random.Random(6), [], {}
    texts = ["One.", "Two!", "cut", " \t", "Is é?\n", "Four. "]
    for conv in range(100):
        own = {rng.choice([None, *range(9)]): (rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts))
               for _ in range(rng.randint(1, 4))}
        own = sorted(((t, r, x) for t, (r, x) in own.items()), key=lambda row: (row[0] is not None, row[0] or 0))
        if conv % 4 == 0:
            own.append(own[-1])
        wanted[conv] = expected(own)
        rows += [(conv, *row, "x", 1) for row in own]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, position int")
    assert {r[0]: tuple(r[1:]) for r in conversation_report(table).collect()} == wanted


def test_long_conversation_crosses_checkpoints(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Text {i}.") for i in range(3000) if i != 1501]
    steps = repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("step").collect()
    assert sum(r.cost for r in steps) == 2 and [r.step for r in steps] == list(range(2999))
    assert "".join(r.edit for r in steps) == "K" * 1500 + "D" + "K" * 1498
    kept = [r.role for r in steps if r.edit != "D"]
    assert kept == ["user", "assistant"] * (len(kept) // 2)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "A."), (None, 2, "assistant", "B."), (2, None, None, None), (3, 1, "user", "Long " * 100_000 + ".")]
    got = {r.conv_id: (r.cost, r.audit) for r in conversation_report(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: (0, "KK"), 2: (2, "D"), 3: (2, "D")}
    assert conversation_report(spark.createDataFrame([], schema)).count() == 0
