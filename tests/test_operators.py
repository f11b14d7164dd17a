"""Generic operators against brute-force Python on random small inputs with nulls, ties and hot keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.operators.ops import having_all, latest_per_key, top_n_per_key
from carepulse.operators.ranking import competition_rank
from carepulse.operators.sequences import running_totals, segment_positions, with_neighbor

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from([1, 1, 1, 2, 3, None])
values = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
rows = st.lists(st.tuples(keys, values, values), min_size=0, max_size=40)


def _frame(spark, data):
    return spark.createDataFrame([(i, k, a, b) for i, (k, a, b) in enumerate(data)], "id long, k long, a long, b long")


def _sort_key(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(data=rows)
def test_latest_per_key(spark, data):
    df = _frame(spark, data)
    got = {r["k"]: (r["id"], r["b"]) for r in latest_per_key(
        df, "k", [F.col("a").isNotNull(), F.col("a"), F.col("id")], ["id", "b"]).collect()}
    expected = {}
    for i, (k, a, b) in enumerate(data):
        best = expected.get(k)
        if best is None or (_sort_key(a), i) > best[0]:
            expected[k] = ((_sort_key(a), i), (i, b))
    assert got == {k: v for k, (_, v) in expected.items()}


@SETTINGS
@given(data=rows, n=st.integers(min_value=1, max_value=3))
def test_top_n_per_key_keeps_ties_together(spark, data, n):
    df = _frame(spark, data).where("a IS NOT NULL")
    got = sorted(r["id"] for r in top_n_per_key(df, "k", [F.col("a").desc()], n).collect())
    expected = []
    by_key = {}
    for i, (k, a, _) in enumerate(data):
        if a is not None:
            by_key.setdefault(k, []).append((a, i))
    for members in by_key.values():
        top = sorted({a for a, _ in members}, reverse=True)[:n]
        expected += [i for a, i in members if a in top]
    assert got == sorted(expected)


@SETTINGS
@given(data=rows)
def test_having_all(spark, data):
    df = _frame(spark, data)
    got = sorted(r["k"] for r in having_all(df, "k", [F.col("a") == 1, F.col("b") >= 3]).collect())
    expected = sorted({k for k, _, _ in data if k is not None
                       and any(a == 1 for kk, a, _ in data if kk == k)
                       and any(b is not None and b >= 3 for kk, _, b in data if kk == k)})
    assert got == expected


@SETTINGS
@given(data=rows)
def test_competition_rank(spark, data):
    df = _frame(spark, data)
    got = {r["id"]: r["r"] for r in competition_rank(df, ["k"], [("a", True, False), ("b", False, True)], "r")
           .collect()}

    def order(a, b):
        # a descending with nulls last, then b ascending with nulls first
        return (0 if a is not None else 1, -(a or 0), 0 if b is None else 1, b or 0)

    for i, (k, a, b) in enumerate(data):
        ahead = sum(1 for kk, aa, bb in data if kk == k and order(aa, bb) < order(a, b))
        assert got[i] == 1 + ahead


events = st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(min_value=0, max_value=5),
                            st.integers(min_value=0, max_value=3), st.booleans()), min_size=1, max_size=40)


def _seq_frame(spark, data):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, k, base + dt.timedelta(days=d, hours=h * 6), s) for i, (k, d, h, s) in enumerate(data)],
        "id long, k long, t timestamp_ntz, s boolean")


@SETTINGS
@given(data=events)
def test_sequences_match_sorted_scans(spark, data):
    df = _seq_frame(spark, data)
    order = sorted(range(len(data)), key=lambda i: (data[i][0], data[i][1], data[i][2], i))
    nxt, prev, run, seg = {}, {}, {}, {}
    last_of, total, start = {}, {}, {}
    for pos, i in enumerate(order):
        k = data[i][0]
        if k in last_of:
            nxt[last_of[k]] = i
            prev[i] = last_of[k]
        last_of[k] = i
        total[k] = total.get(k, 0) + int(data[i][3])
        run[i] = total[k]
        if data[i][3] or k not in start:
            start[k] = (i, 0)
        start[k] = (start[k][0], start[k][1] + 1)
        seg[i] = start[k]
    got_next = {r["id"]: r["next_id"] for r in with_neighbor(df, "k", "t", "id", ["id"]).collect()}
    assert got_next == {i: nxt.get(i) for i in range(len(data))}
    got_prev = {r["id"]: r["previous_id"] for r in with_neighbor(df, "k", "t", "id", ["id"], "previous").collect()}
    assert got_prev == {i: prev.get(i) for i in range(len(data))}
    got_run = {r["id"]: r["c"] for r in running_totals(df, "k", "t", "id", {"c": F.col("s").cast("int")}).collect()}
    assert got_run == run
    firsts = {k: min((i for i in range(len(data)) if data[i][0] == k),
                     key=lambda i: (data[i][1], data[i][2], i)) for k in {d[0] for d in data}}
    starts = df.withColumn("s", F.col("s") | F.col("id").isin(list(firsts.values())))
    got_seg = {r["id"]: (r["seg"], r["pos"]) for r in segment_positions(starts, "k", "t", "id", "s", "seg", "pos")
               .collect()}
    assert got_seg == seg


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(min_value=1, max_value=12), st.sampled_from("abcdefg")),
                      min_size=1, max_size=25))
def test_connected_components(spark, edges):
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owner = {}
    for node, key in edges:
        find(node)
        if key in owner:
            a, b = find(node), find(owner[key])
            parent[max(a, b)] = min(a, b)
        else:
            owner[key] = node
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    assert got == {n: min(c) for c in comps.values() for n in c}
