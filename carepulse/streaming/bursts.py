"""Runs of changes to one doctor's bookings in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.runtime import shared_dir
from carepulse.streaming.feeds import locations, read_feed
from carepulse.streaming.history import first_deliveries
from carepulse.streaming.upserts import current_rows, upsert

DAY = ["doctor_id", "day"]
CHANGES = T.StructType([T.StructField("doctor_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("change_id", T.LongType()),
                        T.StructField("changed_at", T.TimestampNTZType()), T.StructField("appointment_id", T.LongType())])
RUNS = T.StructType([*CHANGES.fields[:2], T.StructField("started_at", T.TimestampNTZType()), T.StructField("ended_at", T.TimestampNTZType()),
                     T.StructField("changes", T.LongType()), T.StructField("appointments", T.ArrayType(T.LongType()))])


def _in_runs(rows: DataFrame, keys: list[str], start: str, end: str, minutes: int) -> DataFrame:
    """``rows`` with ``_run``, which goes up where one starts more than ``minutes`` after all before it ended."""
    order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col(start) > reached + F.make_dt_interval(mins=F.lit(minutes)), F.lit(False))
    return rows.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def change_bursts(spark: SparkSession, source: str, minutes: int = 30, output: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs of two or more changes of a doctor's bookings, each at most ``minutes`` after the one before.

    Changes are read as a stream in order of delivery and kept by doctor and day. A delivery works out anew the runs of just
    those days that it has changes for, so a late change of any age lengthens a run or joins two. Runs that go on past
    midnight are put together when the table is read. Changes delivered again count once; those without a doctor or time are
    ignored. Pass the same ``output`` and ``checkpoint`` again to go on where the stream stopped.
    """
    shared_dir(spark)
    output, checkpoint = locations(spark, "change_bursts", source, output, checkpoint)
    stored, runs = f"{output}/changes", f"{output}/runs"

    def merge(batch: DataFrame, epoch: int) -> None:
        new = (batch.where("doctor_id is not null and changed_at is not null").withColumn("day", F.to_date("changed_at"))
               .select(*CHANGES.names).checkpoint())
        old = (current_rows(spark, stored, CHANGES, DAY, before=epoch, touched=new).join(new.select(*DAY).distinct(), DAY, "left_semi")
               .join(new.select("change_id"), "change_id", "left_anti").select(*CHANGES.names))
        days = old.unionByName(new).checkpoint()
        upsert(days, stored, epoch, DAY)
        found = _in_runs(days, DAY, "changed_at", "changed_at", minutes)
        upsert(found.groupBy(*DAY, "_run").agg(
            F.min("changed_at").alias("started_at"), F.max("changed_at").alias("ended_at"), F.count(F.lit(1)).alias("changes"),
            F.collect_set("appointment_id").alias("appointments")).select(*RUNS.names), runs, epoch, DAY)

    feed = first_deliveries(read_feed(spark, source, "appointment_change", max_files_per_trigger))
    (feed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True)
     .start().awaitTermination())
    whole = _in_runs(current_rows(spark, runs, RUNS, DAY), ["doctor_id"], "started_at", "ended_at", minutes).groupBy("doctor_id", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("changes").alias("changes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("appointments")))).cast("long").alias("appointments"))
    return whole.where("changes > 1").drop("_run")


CHANGE_BURSTS_SQL = """
WITH once AS (SELECT * FROM appointment_change
              QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY delivery_no NULLS LAST) = 1),
s AS (SELECT doctor_id, changed_at, appointment_id,
             changed_at > lag(changed_at) OVER (PARTITION BY doctor_id ORDER BY changed_at) + INTERVAL 30 MINUTE AS apart
      FROM once WHERE doctor_id IS NOT NULL AND changed_at IS NOT NULL),
r AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY doctor_id ORDER BY changed_at RANGE UNBOUNDED PRECEDING) AS run FROM s)
SELECT doctor_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*)::BIGINT AS changes,
       count(DISTINCT appointment_id)::BIGINT AS appointments
FROM r GROUP BY doctor_id, run HAVING count(*) > 1
"""
