"""Alerts for samples whose result is overdue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans.common import REPORT_DATE
from carepulse.sources.schema import schema_of
from carepulse.streaming.feeds import locations, read_feed
from carepulse.streaming.upserts import current_rows, upsert

KEY = ["lab_result_id"]
ABOUT = ["patient_id", "lab_test_id", "ordered_by", "sample_taken"]
SAMPLES = T.StructType([f for f in schema_of("lab_result").fields if f.name in (*KEY, *ABOUT, "result_date")])


def _samples(feed: DataFrame) -> DataFrame:
    """Each sample once, with its result's time as soon as any delivery has it."""
    released = F.max(F.struct(F.col("result_date").isNotNull().alias("_there"), "result_date", *ABOUT)).alias("_last")
    return feed.where("sample_taken is not null").groupBy(*KEY).agg(released).select(*KEY, *[f"_last.{c}" for c in (*ABOUT, "result_date")])


def overdue_results(spark: SparkSession, source: str, as_of: dt.date = REPORT_DATE, hours: int = 48, output: str | None = None,
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Samples without a released result after ``hours``; withdrawn_at is set once the result has come.

    Results are read as a stream in order of the feed. A sample is kept under its id while its result is pending or came too
    late, so a result that is delivered later withdraws the alert, or takes the sample off the table if it was in time.
    Repeated rows change nothing. Pending samples are overdue if the time is up at the start of the day ``as_of``; asking
    again for a later day needs no new data. Rows without a sampling time are ignored. Pass the same ``output`` and
    ``checkpoint`` again to go on where the stream stopped.
    """
    output, checkpoint = locations(spark, "overdue_results", source, output, checkpoint)
    due = F.col("sample_taken") + F.make_dt_interval(hours=F.lit(hours))
    (_samples(read_feed(spark, source, "lab_result", max_files_per_trigger)).writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint).foreachBatch(lambda batch, epoch: upsert(batch.select(*SAMPLES.names), output, epoch, KEY))
     .trigger(availableNow=True).start().awaitTermination())
    pending = F.col("result_date").isNull() & (due <= F.lit(as_of).cast("timestamp_ntz"))
    return current_rows(spark, output, SAMPLES, KEY).where((F.col("result_date") > due) | pending).select(
        *KEY, "patient_id", "lab_test_id", "ordered_by", due.alias("overdue_since"), F.col("result_date").alias("withdrawn_at"))


OVERDUE_RESULTS_SQL = """
SELECT DISTINCT lab_result_id, patient_id, lab_test_id, ordered_by, sample_taken + INTERVAL 48 HOUR AS overdue_since,
       result_date AS withdrawn_at
FROM lab_result
WHERE result_date > sample_taken + INTERVAL 48 HOUR
   OR (result_date IS NULL AND sample_taken + INTERVAL 48 HOUR <= TIMESTAMP '2025-11-15')
"""
