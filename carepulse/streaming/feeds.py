"""Structured Streaming jobs over the appointment and lab result feeds.

Both read a table's files as a stream in arrival order, keep their state in a checkpoint folder (so a
restart resumes where it stopped, without losing or double-counting rows). The small table of daily counts is
written anew after every micro-batch, as a folder marked complete when written; ``read_output`` returns the newest
one. Latest results are upserted: a batch writes only the patients and tests it changes. A batch that runs again
after a failure, or stopped half-way, can never leave a mixed table, and nothing is ever overwritten.

State grows with the number of distinct keys (appointment ids, or patient and test pairs), not with time;
for very large feeds use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local disk of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carepulse.runtime import is_file, job_dir, latest_complete, mark_complete, new_output_dir
from carepulse.sources.schema import schema_of
from carepulse.streaming.upserts import current_rows, upsert


def read_feed(spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one table: ``location/<table>.parquet`` (a file or a folder of part files)."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{location.rstrip('/')}/{table}.parquet"
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)
    return reader.parquet(path)


def _run_to_table(result: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    spark = result.sparkSession

    def write(batch: DataFrame, epoch: int) -> None:
        folder = new_output_dir(output, f"{BATCH_LABEL}-{epoch:012d}")
        batch.write.parquet(folder)
        mark_complete(spark, folder)

    return _start(result.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


BATCH_LABEL = "batch"


def read_output(spark: SparkSession, output: str, schema) -> DataFrame:
    """The newest complete result a stream published under ``output`` (empty before the first batch)."""
    folder = latest_complete(spark, output, BATCH_LABEL)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _read_result(spark: SparkSession, output: str, result: DataFrame) -> DataFrame:
    return read_output(spark, output, result.schema).select(*result.columns)


def locations(spark: SparkSession, job: str, source: str, output: str | None,
               checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: the caller's (to resume a running feed), or a fresh run folder.

    Without explicit folders every call is a new run over the whole feed, kept under the shared folder.
    """
    if output is None and checkpoint is None:
        run = new_output_dir(job_dir(spark, job, source), "run")
        return f"{run}/table", f"{run}/checkpoint"
    if output is None or checkpoint is None:
        raise ValueError("pass both output and checkpoint to resume a stream, or neither for a fresh run")
    return output, checkpoint


def appointment_daily_counts(feed: DataFrame) -> DataFrame:
    """Distinct bookings per visit day and status from a (streaming or batch) appointment feed.

    Re-delivered copies are dropped by appointment id across all batches (no watermark: a copy may arrive
    any time later), and late rows of any age simply update their day's count.
    """
    return (feed.dropDuplicates(["appointment_id"])
            .groupBy(F.to_date("appt_datetime").alias("appt_date"), "status")
            .agg(F.count(F.lit(1)).alias("bookings")))


def appointment_feed_daily_counts(spark: SparkSession, source: str, output: str | None = None,
                                  checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                                  available_now: bool = True) -> DataFrame:
    """Maintain bookings per visit day and status from the appointment feed; returns the written table.

    Pass the same ``output`` and ``checkpoint`` again to resume after a stop or when new files arrive.
    """
    output, checkpoint = locations(spark, "appointment_feed_daily_counts", source, output, checkpoint)
    feed = read_feed(spark, source, "appointment", max_files_per_trigger)
    result = appointment_daily_counts(feed)
    query = _run_to_table(result, output, checkpoint, available_now)
    if not available_now:
        return query
    return _read_result(spark, output, result)


# The final table equals this batch count over the whole feed.
APPOINTMENT_FEED_DAILY_COUNTS_SQL = """
SELECT CAST(appt_datetime AS DATE) AS appt_date, status, count(DISTINCT appointment_id)::BIGINT AS bookings
FROM appointment GROUP BY 1, 2
"""


LATEST_KEYS = ["patient_id", "lab_test_id"]


def latest_results(feed: DataFrame) -> DataFrame:
    """Latest released result per (patient, test): latest result time, ties to the larger result id.

    A max over a struct led by (result_date, lab_result_id) is order-insensitive, so late rows win only
    when they are later by that rule, and re-delivered copies change nothing.
    """
    released = feed.where(F.col("patient_id").isNotNull() & F.col("lab_test_id").isNotNull()
                          & F.col("result_date").isNotNull())
    best = F.max(F.struct("result_date", "lab_result_id", "result_value", "units")).alias("_best")
    return (released.groupBy("patient_id", "lab_test_id").agg(best)
            .select("patient_id", "lab_test_id", "_best.lab_result_id", "_best.result_value", "_best.units",
                    "_best.result_date"))


def lab_result_latest_stream(spark: SparkSession, source: str, output: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> DataFrame:
    """Maintain each patient's latest result per test from the lab result feed; returns the written table.

    Pass the same ``output`` and ``checkpoint`` again to resume after a stop or when new files arrive.
    """
    output, checkpoint = locations(spark, "lab_result_latest_stream", source, output, checkpoint)
    feed = read_feed(spark, source, "lab_result", max_files_per_trigger)
    result = latest_results(feed)
    query = _start(result.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: upsert(batch, output, epoch, LATEST_KEYS)), checkpoint, available_now)
    if not available_now:
        return query
    return current_rows(spark, output, result.schema, LATEST_KEYS)


# The final table equals this batch pick over the whole feed.
LAB_RESULT_LATEST_STREAM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY patient_id, lab_test_id
                                        ORDER BY result_date DESC, lab_result_id DESC) AS rn
           FROM lab_result WHERE patient_id IS NOT NULL AND lab_test_id IS NOT NULL AND result_date IS NOT NULL)
SELECT patient_id, lab_test_id, lab_result_id, result_value, units, result_date FROM r WHERE rn = 1
"""
