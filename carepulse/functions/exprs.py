"""Column expressions shared by the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation. The subtle
parts are the three ways of joining a name (they differ on a missing part), completed years of age, the
month labels and means that are rounded exactly once.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value: "dt.date | str") -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: "dt.date | str") -> Column:
    return F.lit(as_date(value))


def midnight(value: "dt.date | str") -> Column:
    """Midnight of a day as a time-zone-free timestamp literal (comparable with the extract's timestamps)."""
    return F.lit(as_date(value)).cast(T.TimestampNTZType())


def midnight_after(value: "dt.date | str", days: int = 1) -> Column:
    """Midnight ``days`` days after ``value``: the exclusive upper bound of 'up to and including value'."""
    return midnight(as_date(value) + dt.timedelta(days=days))


def add_months(value: "dt.date | str", months: int) -> dt.date:
    """Calendar month shift, clamped to the end of the month (31 May minus 3 months is 28/29 February)."""
    d = as_date(value)
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


# --- names ---------------------------------------------------------------------------------------------

def name_blank_missing(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name with one space; a missing part reads as empty text ('Ann ' for no last name)."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def name_skip_missing(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name joined by one space, missing parts skipped; empty when both are missing."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def name_strict(first: str = "first_name", last: str = "last_name") -> Column:
    """First and last name with one space; null when either part is missing."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


# --- dates ---------------------------------------------------------------------------------------------

def age_years(dob: Column | str, as_of: "dt.date | str") -> Column:
    """Completed years from ``dob`` to ``as_of``.

    A birthday counts once its month and day are reached, so a 29 February birthday is reached on 1 March in
    other years. Null when ``dob`` is null; negative for birth dates after ``as_of``.
    """
    d = F.col(dob) if isinstance(dob, str) else dob
    ref = as_date(as_of)
    not_yet = (F.month(d) > ref.month) | ((F.month(d) == ref.month) & (F.dayofmonth(d) > ref.day))
    return (F.lit(ref.year) - F.year(d) - F.when(not_yet, 1).otherwise(0)).cast(T.IntegerType())


def month_name_padded(d: Column | str) -> Column:
    """Lower-case English month name right-padded to 9 characters ('may      ', 'september')."""
    c = F.col(d) if isinstance(d, str) else d
    return F.rpad(F.lower(F.date_format(c, "MMMM")), 9, " ")


def month_year_label(t: Column | str) -> Column:
    """'MM-yyyy' text of a date or timestamp (two-digit month, four-digit year)."""
    c = F.col(t) if isinstance(t, str) else t
    return F.date_format(c, "MM-yyyy")


def day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days between the dates of two dates or timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(a), F.to_date(b))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Exact elapsed seconds (six decimals) from ``start`` to ``end``, independent of the session time zone.

    Subtracting two zone-free timestamps gives a day-time interval, which casts exactly to seconds.
    ``timestamp_diff`` is avoided: on zone-free columns it shifts by an hour across daylight-saving changes
    of the session zone.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    return (b - a).cast(T.DecimalType(38, 6))


# --- exact arithmetic ----------------------------------------------------------------------------------

def exact_mean(values: Column | str, scale: int) -> Column:
    """Aggregate: exact decimal mean of the non-null values, rounded once, halves away from zero.

    ``avg`` on decimals keeps only a few extra digits and rounding that again can move a value across a
    half-cent. Dividing whole units with integer arithmetic avoids it however many values there are. Values have at
    most six decimals. Null when there is no non-null value.
    """
    v = F.col(values) if isinstance(values, str) else values
    n = F.count(v)
    whole = T.DecimalType(38, 0)
    total = F.sum(v)
    units = (F.abs(total).cast(T.DecimalType(32, 6)) * F.lit(2_000_000)).cast(whole)
    parts = (F.greatest(n, F.lit(1)) * F.lit(10 ** (6 - scale))).cast(T.DecimalType(28, 0))
    mean = F.call_function("div", units + parts, parts * F.lit(2)) * F.signum(total).cast("long")
    return F.when(n > 0, mean.cast(T.DecimalType(20, 0)) * F.lit(decimal.Decimal(1).scaleb(-scale))).cast(T.DecimalType(38, scale))


def money(c: Column) -> Column:
    return c.cast(T.DecimalType(38, 2))
