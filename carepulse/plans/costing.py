"""What each inpatient stay cost."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import day_diff, elapsed_seconds, midnight, money
from carepulse.plans.common import REPORT_DATE
from carepulse.sources.tables import Tables

Source = str | Tables


def _latest_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each sample, the stay open at its time that began last.

    Rows come sorted by patient, day and time, stays before samples. A stay is forgotten once a later one outlasts
    it, so those kept end ever earlier and the last one still open is the answer.
    """
    group, open_stays = None, []
    for batch in batches:
        found, costs = [], []
        for patient, day, end, stay, cost in zip(batch._patient, batch._day, batch._end, batch._stay, batch._cost):
            if (patient, day) != group:
                group, open_stays = (patient, day), []
            is_stay = stay >= 0
            while open_stays and (open_stays[-1][0] <= end if is_stay else open_stays[-1][0] < end):
                open_stays.pop()
            if is_stay:
                open_stays.append((end, stay))
            elif open_stays:
                found.append(open_stays[-1][1])
                costs.append(cost)
        yield pd.DataFrame({"admission_id": found, "_cost": costs})


def _lab_costs(t: Tables, stays: DataFrame) -> DataFrame:
    """(admission_id, lab_cost): every sample counts for the latest-begun stay it was taken in.

    Patients are split by day, so one with very many stays and samples is shared out.
    """
    prices = t.lab_test.where("cost is not null").select("lab_test_id", "cost")
    samples = (t.table("lab_result", "patient_id", "lab_test_id", "sample_taken").dropna(subset=["patient_id", "sample_taken"])
               .join(prices, "lab_test_id")
               .select(F.col("patient_id").alias("_patient"), F.to_date("sample_taken").alias("_day"),
                       F.col("sample_taken").alias("_from"), F.col("sample_taken").alias("_end"), F.lit(-1).cast("long").alias("_stay"),
                       "cost"))
    days = samples.select("_patient", "_day").distinct()
    open_on = (stays.where("patient_id is not null and _end >= admit_date")
               .select(F.col("patient_id").alias("_patient"), F.explode(F.sequence(F.to_date("admit_date"), F.to_date("_end"))).alias("_day"),
                       F.col("admit_date").alias("_from"), "_end", F.col("admission_id").alias("_stay"), F.lit(0).alias("cost"))
               .join(days, ["_patient", "_day"], "left_semi"))
    micros = (elapsed_seconds(midnight("1970-01-01"), "_end") * 1_000_000).cast("long")
    rows = (open_on.unionByName(samples).repartition("_patient", "_day")
            .sortWithinPartitions("_patient", "_day", "_from", F.col("_stay") < 0, "_stay")
            .select("_patient", F.unix_date("_day").alias("_day"), micros.alias("_end"), "_stay",
                    (F.col("cost") * 100).cast("long").alias("_cost")))
    return (rows.mapInPandas(_latest_open, "admission_id long, _cost long").groupBy("admission_id")
            .agg((F.sum("_cost").cast("decimal(36,0)") / 100).alias("lab_cost")))


def stay_costing(spark: SparkSession, source: Source, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Room, treatment and lab cost of every stay; open stays are costed up to ``as_of``.

    What has no known price counts as 0, and no treatment or sample counts for two stays.
    """
    t = Tables.of(spark, source)
    stays = t.admission.where("admit_date is not null").select(
        "admission_id", "patient_id", "room_id", "admit_date", F.coalesce("discharge_date", midnight(as_of)).alias("_end"))
    treated = (t.treatment.where("admission_id is not null").groupBy("admission_id").agg(F.sum("unit_cost").alias("treatment_cost")))
    costs = {"room_cost": F.col("nights") * F.col("daily_charge"), "treatment_cost": F.col("treatment_cost"),
             "lab_cost": F.col("lab_cost")}
    costs = {name: money(F.coalesce(cost, F.lit(0))) for name, cost in costs.items()}
    return (stays.withColumn("nights", F.greatest(day_diff("_end", "admit_date"), F.lit(0)))
            .join(t.room.select("room_id", "daily_charge"), "room_id", "left").join(treated, "admission_id", "left")
            .join(_lab_costs(t, stays), "admission_id", "left")
            .select("admission_id", "patient_id", "nights", *[cost.alias(name) for name, cost in costs.items()])
            .withColumn("total_cost", money(F.col("room_cost") + F.col("treatment_cost") + F.col("lab_cost"))))


STAY_COSTING_SQL = """
WITH s AS (SELECT *, coalesce(discharge_date, TIMESTAMP '2025-11-15') AS z FROM admission WHERE admit_date IS NOT NULL),
hits AS (SELECT s.admission_id, cost, row_number() OVER (PARTITION BY lab_result_id ORDER BY admit_date DESC, s.admission_id DESC) AS k
         FROM (SELECT DISTINCT * FROM lab_result) l JOIN lab_test USING (lab_test_id)
         JOIN s ON s.patient_id = l.patient_id AND sample_taken BETWEEN admit_date AND z),
lab AS (SELECT admission_id, sum(cost) AS c FROM hits WHERE k = 1 GROUP BY 1),
tr AS (SELECT admission_id, sum(unit_cost) AS c FROM treatment GROUP BY 1),
c AS (SELECT admission_id, patient_id, greatest(z::DATE - admit_date::DATE, 0)::INTEGER AS nights,
             coalesce(greatest(z::DATE - admit_date::DATE, 0) * daily_charge, 0) AS room_cost,
             coalesce(tr.c, 0) AS treatment_cost, coalesce(lab.c, 0) AS lab_cost
      FROM s LEFT JOIN room USING (room_id) LEFT JOIN tr USING (admission_id) LEFT JOIN lab USING (admission_id))
SELECT *, room_cost + treatment_cost + lab_cost AS total_cost FROM c
"""
