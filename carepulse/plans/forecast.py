"""Forecast of appointments per department and day, to plan staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import date_lit, midnight
from carepulse.sources.tables import Tables

Source = str | Tables


def appointment_forecast(spark: SparkSession, source: Source, start: dt.date = dt.date(2025, 10, 18), days: int = 28,
                         weeks: int = 12) -> DataFrame:
    """Expected appointments of every department for ``days`` days from ``start``.

    A day is expected to be like the same weekday over the last ``weeks`` weeks. Only bookings entered before
    ``start`` are used.
    """
    t = Tables.of(spark, source)
    visits = (t.table("appointment", "doctor_id", "appt_datetime", "created_at")
              .where((F.col("created_at") < midnight(start)) & (F.col("appt_datetime") < midnight(start))
                     & (F.col("appt_datetime") >= midnight(start - dt.timedelta(weeks=weeks))))
              .groupBy("doctor_id", F.weekday("appt_datetime").alias("_weekday")).agg(F.count(F.lit(1)).alias("_n")))
    usual = (visits.join(t.doctor.select("doctor_id", "dept_id"), "doctor_id").groupBy("dept_id", "_weekday")
             .agg((F.sum("_n") / weeks).alias("_usual")))
    ahead = F.sequence(date_lit(start), date_lit(start + dt.timedelta(days=days - 1)))
    return (t.department.select("dept_id", F.explode(ahead).alias("visit_date"))
            .withColumn("_weekday", F.weekday("visit_date")).join(usual, ["dept_id", "_weekday"], "left")
            .select("dept_id", "visit_date", F.coalesce("_usual", F.lit(0.0)).alias("forecast")))
