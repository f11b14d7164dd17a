"""Small hand-built extract tables for edge-case tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from carepulse.sources.schema import SCHEMAS
from carepulse.sources.tables import Tables


def D(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def TS(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def M(s: str) -> Decimal:
    return Decimal(s)


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def tables(spark, **rows) -> Tables:
    """A Tables object with the given rows per table and every other table empty."""
    unknown = set(rows) - set(SCHEMAS)
    assert not unknown, unknown
    return Tables(spark, frames={name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})
