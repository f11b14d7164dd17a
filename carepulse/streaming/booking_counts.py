"""Bookings per doctor and day, kept current from nightly deliveries of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.runtime import shared_dir
from carepulse.streaming.feeds import locations, read_feed
from carepulse.streaming.history import first_deliveries
from carepulse.streaming.upserts import current_rows, upsert

BOOKING, DAY = ["appointment_id"], ["doctor_id", "visit_date"]
LATEST = T.StructType([T.StructField("appointment_id", T.LongType()), T.StructField("changed_at", T.TimestampNTZType()),
                       T.StructField("change_id", T.LongType()), T.StructField("doctor_id", T.LongType()),
                       T.StructField("visit_date", T.DateType()), T.StructField("bookings", T.LongType()),
                       T.StructField("cancelled", T.LongType())])
COUNTS = T.StructType([f for f in LATEST.fields if f.name in (*DAY, "bookings", "cancelled")])


def _latest(changes: DataFrame) -> DataFrame:
    """What each change makes of its booking: a booking counts 1, a deleted one 0."""
    stands = F.when(F.col("change_type").eqNullSafe("delete"), 0).otherwise(1)
    cancelled = stands * F.col("status").eqNullSafe("Cancelled").cast("int")
    return (changes.where("appointment_id is not null and changed_at is not null")
            .withColumns({"visit_date": F.to_date("appt_datetime"), "bookings": stands.cast("long"), "cancelled": cancelled.cast("long")})
            .select(*LATEST.names))


def booking_counts_live(spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Standing bookings, and those cancelled, per doctor and visit day; returns the written counts.

    Changes are read as a stream in order of delivery. A booking stands as its latest change left it, whichever delivery
    brought it. When that changes, the booking is taken off the day it counted for and added to its new one, so a delivery
    costs as much as the bookings it changes. Late and repeated changes of any age are right: they change nothing if a later
    one is known. Bookings without doctor or time count under null; changes without a booking or time are ignored. Pass the
    same ``output`` and ``checkpoint`` again to go on where the stream stopped.
    """
    shared_dir(spark)
    output, checkpoint = locations(spark, "booking_counts_live", source, output, checkpoint)
    bookings, counts = f"{output}/bookings", f"{output}/counts"

    def merge(batch: DataFrame, epoch: int) -> None:
        new = _latest(batch).checkpoint()
        old = current_rows(spark, bookings, LATEST, BOOKING, before=epoch, touched=new).join(new.select(*BOOKING), BOOKING, "left_semi")
        newest = F.row_number().over(Window.partitionBy(*BOOKING).orderBy(F.desc("changed_at"), F.desc("change_id"), "_is_new"))
        ranked = (old.withColumn("_is_new", F.lit(False)).unionByName(new.withColumn("_is_new", F.lit(True)))
                  .withColumn("_rank", newest).checkpoint())
        upsert(ranked.where("_rank = 1 and _is_new").select(*LATEST.names), bookings, epoch, BOOKING)

        sign = (F.col("_rank") == 1).cast("int") - (~F.col("_is_new")).cast("int")
        moved = (ranked.groupBy(*DAY).agg(F.sum(sign * F.col("bookings")).alias("bookings"), F.sum(sign * F.col("cancelled")).alias("cancelled"))
                 .where("bookings <> 0 or cancelled <> 0").checkpoint())
        days = moved.toDF("_doctor", "_date", "_bookings", "_cancelled")
        same = F.col("doctor_id").eqNullSafe(F.col("_doctor")) & F.col("visit_date").eqNullSafe(F.col("_date"))
        before = current_rows(spark, counts, COUNTS, DAY, before=epoch, touched=moved).join(days, same, "left_semi")
        upsert(before.unionByName(moved).groupBy(*DAY).agg(F.sum("bookings").alias("bookings"), F.sum("cancelled").alias("cancelled")),
               counts, epoch, DAY)

    feed = first_deliveries(read_feed(spark, source, "appointment_change", max_files_per_trigger))
    (feed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True)
     .start().awaitTermination())
    return current_rows(spark, counts, COUNTS, DAY).where("bookings > 0")


# After every delivery the counts equal this count over all deliveries so far.
BOOKING_COUNTS_LIVE_SQL = """
WITH once AS (SELECT * FROM appointment_change
              QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY delivery_no NULLS LAST) = 1),
latest AS (SELECT * FROM once WHERE appointment_id IS NOT NULL AND changed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT doctor_id, CAST(appt_datetime AS DATE) AS visit_date, count(*)::BIGINT AS bookings,
       count(*) FILTER (status = 'Cancelled')::BIGINT AS cancelled
FROM latest WHERE change_type IS DISTINCT FROM 'delete' GROUP BY 1, 2
"""
