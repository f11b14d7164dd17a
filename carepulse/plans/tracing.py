"""Tracing a hospital germ through shared rooms.

While a room is never empty, everyone in it overlaps with someone else there. So once a carrier is in such an
unbroken spell of occupancy, all who are in the room then or come later in the spell become carriers on the
spot. Spells are found once. Carriers then spread from stays to spells and back by taking the earliest moment per
spell and per patient, which never makes pairs of stays. Each round follows only those whose moment has changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import midnight
from carepulse.operators.sequences import running_max_before, segment_positions
from carepulse.plans.common import REPORT_DATE
from carepulse.runtime import shared_dir
from carepulse.sources.tables import Tables

Source = str | Tables
UNIDENTIFIED = 1


def room_spells(stays: DataFrame) -> DataFrame:
    """Stays with the ``spell`` of unbroken occupancy of their room that they belong to."""
    seen = running_max_before(stays, "room_id", "_from", "admission_id", "_to", "_taken_to")
    starts = F.coalesce(F.col("_from") >= F.col("_taken_to"), F.lit(True))
    return segment_positions(seen.withColumn("_starts", starts), "room_id", "_from", "admission_id", "_starts",
                             segment_col="spell").select("patient_id", "spell", "_from", "_to", "admit_reason")


def carrier_tracing(spark: SparkSession, source: Source, reason: str = "Sepsis",
                    as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Patients who may carry a germ, since when, and whether they brought it in themselves.

    Sources are patients admitted for ``reason``. Stays that don't end after they begin play no part, nor does the
    placeholder for unidentified patients.
    """
    shared_dir(spark)
    stays = (Tables.of(spark, source).admission.dropna(subset=["patient_id", "room_id", "admit_date"])
             .select("admission_id", "patient_id", "room_id", F.col("admit_date").alias("_from"),
                     F.coalesce("discharge_date", midnight(as_of)).alias("_to"), "admit_reason")
             .where((F.col("_to") > F.col("_from")) & (F.col("patient_id") != UNIDENTIFIED)))
    stays = room_spells(stays).checkpoint()
    sources = stays.where(F.col("admit_reason") == reason).groupBy("patient_id").agg(F.min("_from").alias("since"))
    fresh = carriers = sources.checkpoint()
    while not fresh.isEmpty():
        spells = (stays.join(fresh, "patient_id").where("_to > since").groupBy("spell")
                  .agg(F.min(F.greatest("_from", "since")).alias("_at")))
        reached = (stays.join(spells, "spell").where("_to > _at").groupBy("patient_id")
                   .agg(F.min(F.greatest("_from", "_at")).alias("since")))
        known = carriers.withColumnRenamed("since", "_known")
        fresh = (reached.join(known, "patient_id", "left").where("_known is null or since < _known")
                 .select("patient_id", "since").checkpoint())
        carriers = carriers.unionByName(fresh).groupBy("patient_id").agg(F.min("since").alias("since")).checkpoint()
    return carriers.join(sources.toDF("patient_id", "_own"), "patient_id", "left").select(
        "patient_id", F.col("since").alias("carrier_since"), F.coalesce(F.col("since") == F.col("_own"), F.lit(False)).alias("is_source"))


CARRIER_TRACING_SQL = """
WITH RECURSIVE s AS (
  SELECT admission_id, patient_id, room_id, admit_date AS a, coalesce(discharge_date, TIMESTAMP '2025-11-15') AS z, admit_reason
  FROM admission WHERE patient_id <> 1 AND room_id IS NOT NULL
    AND coalesce(discharge_date, TIMESTAMP '2025-11-15') > admit_date),
meet AS (SELECT x.patient_id AS p, y.patient_id AS q, greatest(x.a, y.a) AS a, least(x.z, y.z) AS z
         FROM s x JOIN s y ON x.room_id = y.room_id AND x.patient_id <> y.patient_id AND x.a < y.z AND y.a < x.z),
c AS (SELECT patient_id, min(a) AS since FROM s WHERE admit_reason = 'Sepsis' GROUP BY 1
      UNION SELECT q, greatest(a, since) FROM c JOIN meet ON p = patient_id AND since < z)
SELECT patient_id, min(since) AS carrier_since,
       coalesce(min(since) = (SELECT min(a) FROM s WHERE s.patient_id = c.patient_id AND admit_reason = 'Sepsis'), false) AS is_source
FROM c GROUP BY patient_id
"""
