"""Shared pieces of the report plans: the default report date and the doctor and patient name lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.exprs import name_blank_missing, name_skip_missing, name_strict
from carepulse.sources.tables import Tables

# Reports that look back from "today" take ``as_of``; by default the day the extract was taken.
REPORT_DATE = dt.date(2025, 11, 15)

NAME_FORMS = {
    "blank": name_blank_missing,
    "skip": name_skip_missing,
    "strict": name_strict,
}


def people(t: Tables, table: str, name_col: str, form: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Key, display name and extra columns of the doctor or patient table."""
    key = f"{table}_id"
    df = t.table(table)
    return df.select(F.col(key), NAME_FORMS[form]().alias(name_col), *extra)


def registered(df: DataFrame, t: Tables, key: str = "patient_id") -> DataFrame:
    """Rows whose patient exists in the patient table (a semi join; no patient column is added)."""
    return df.join(t.table("patient").select(F.col("patient_id").alias(key)), key, "left_semi")


def zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).alias(c)
