"""Comparison of a Spark report with its DuckDB reference SQL over the same Parquet files."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("department", "doctor", "patient", "room", "appointment", "admission", "treatment", "prescription",
          "lab_test", "lab_result", "invoice", "invoice_line", "medication", "appointment_change")


def duckdb_rows(location: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(df, location: str, sql: str, ordered: bool = False):
    """Assert that a Spark DataFrame and the SQL give the same columns and rows (as multisets)."""
    cols, expected = duckdb_rows(location, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalise(got), normalise(expected)
    if g != e:
        missing = list((Counter(e) - Counter(g)).elements())[:5]
        extra = list((Counter(g) - Counter(e)).elements())[:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(g)
