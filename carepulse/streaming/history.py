"""The history of every booking, kept from nightly deliveries of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.runtime import new_output_dir
from carepulse.sources.schema import schema_of
from carepulse.streaming.feeds import locations, read_feed
from carepulse.streaming.upserts import current_rows, upsert

KEY = ["appointment_id"]
STORED = T.StructType([f for f in schema_of("appointment_change").fields if f.name != "delivery_no"]
                      + [T.StructField("valid_to", T.TimestampNTZType())])


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each change as it was first delivered; one without a delivery number counts as last."""
    rest = [f for f in STORED.names if f not in ("change_id", "valid_to")]
    first = F.min(F.struct(F.col("delivery_no").isNull().alias("_late"), "delivery_no", *rest)).alias("_first")
    return feed.groupBy("change_id").agg(first).select("change_id", *[f"_first.{c}" for c in rest])


def appointment_history(spark: SparkSession, source: str, output: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Every version of each booking with the period it was valid; returns the written history.

    Changes are read as a stream in order of delivery. One delivered again is skipped, however late it comes. A late
    change is put in its place by working out its booking's versions anew. Changes without a booking or time are
    set aside: they stay in ``<output>/delivered``, marked as not usable. Pass the same ``output`` and ``checkpoint`` again to go on where the stream stopped.
    """
    output, checkpoint = locations(spark, "appointment_history", source, output, checkpoint)
    table = f"{output}/history"

    def merge(batch: DataFrame, epoch: int) -> None:
        folder = new_output_dir(f"{output}/delivered", f"batch-{epoch:012d}")
        usable = F.col("appointment_id").isNotNull() & F.col("changed_at").isNotNull()
        batch.withColumn("usable", usable).write.partitionBy("usable").parquet(folder)
        new = spark.read.schema(T.StructType([*STORED.fields[:-1], T.StructField("usable", T.BooleanType())])).parquet(
            folder).where("usable").drop("usable")
        old = (current_rows(spark, table, STORED, KEY, before=epoch, touched=new).join(new.select(*KEY), KEY, "left_semi")
               .join(new.select("change_id"), "change_id", "left_anti"))
        in_order = Window.partitionBy(*KEY).orderBy("changed_at", "change_id")
        versions = old.drop("valid_to").unionByName(new).withColumn("valid_to", F.lead("changed_at").over(in_order))
        upsert(versions.select(*STORED.names), table, epoch, KEY)

    feed = first_deliveries(read_feed(spark, source, "appointment_change", max_files_per_trigger))
    (feed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True)
     .start().awaitTermination())
    return (current_rows(spark, table, STORED, KEY).where("not change_type <=> 'delete'")
            .select("change_id", "appointment_id", "patient_id", "doctor_id", "appt_datetime", "status",
                    F.col("changed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


APPOINTMENT_HISTORY_SQL = """
WITH once AS (SELECT * FROM appointment_change
              QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY delivery_no NULLS LAST) = 1),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY appointment_id ORDER BY changed_at, change_id) AS valid_to
      FROM once WHERE appointment_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT change_id, appointment_id, patient_id, doctor_id, appt_datetime, status, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v WHERE change_type IS DISTINCT FROM 'delete'
"""
