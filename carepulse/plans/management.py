"""Reports for hospital management: visits with all subtotals, and how long patients stay out of hospital."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.plans.common import REPORT_DATE
from carepulse.sources.tables import Tables

Source = str | Tables
UNKNOWN_PATIENT = 1


def visits_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Appointments and different patients by department, month and insurance, with every subtotal.

    by_dept, by_month and by_insurance tell which traits a row is split by. Null is a value like any other: a doctor or patient
    who is not registered has no department or insurance. Appointments are read once and reduced to one row for each patient,
    department and month. Of a patient's rows, the first of all, of each department and of each month are marked, so numbers of
    different patients are sums of marks, and subtotals are made from one row for each combination of traits. A patient has
    one insurance, so the numbers add up over insurances.
    """
    t = Tables.of(spark, source)
    month = F.trunc("appt_datetime", "month")
    people = (t.table("appointment", "appt_datetime", "patient_id", "doctor_id").where("appt_datetime is not null and patient_id is not null")
              .join(t.doctor.select("doctor_id", "dept_id"), "doctor_id", "left")
              .groupBy("patient_id", "dept_id", month.alias("month")).agg(F.count(F.lit(1)).alias("appointments"))
              .join(t.patient.select("patient_id", F.col("primary_insurance").alias("insurance")), "patient_id", "left"))

    def first(of: list[str], order: list[str]) -> Column:
        return F.row_number().over(Window.partitionBy("patient_id", "insurance", *of).orderBy(*order)) == 1

    # By department and by month or not; three of the four windows share one order.
    marks = {(True, True): first(["dept_id", "month"], ["appointments"]), (True, False): first(["dept_id"], ["month", "appointments"]),
             (False, False): first([], ["dept_id", "month", "appointments"]), (False, True): first(["month"], ["dept_id"])}
    for (d, m), mark in marks.items():
        people = people.withColumn(f"_{d}_{m}", mark)
    cells = people.groupBy("dept_id", "month", "insurance").agg(
        F.sum("appointments").alias("appointments"), *[F.count_if(f"_{d}_{m}").alias(f"_{d}_{m}") for d, m in marks])
    kinds = F.array(*[F.struct(F.lit(d).alias("by_dept"), F.lit(m).alias("by_month"), F.lit(i).alias("by_insurance"), F.col(f"_{d}_{m}").alias("patients"))
                      for d, m in marks for i in (True, False)])
    traits = [F.when(F.col(f"_kind.{by}"), F.col(c)).alias(c)
              for by, c in (("by_dept", "dept_id"), ("by_month", "month"), ("by_insurance", "insurance"))]
    return (cells.withColumn("_kind", F.explode(kinds)).select("_kind.*", *traits, "appointments")
            .groupBy("by_dept", "by_month", "by_insurance", "dept_id", "month", "insurance")
            .agg(F.sum("appointments").alias("appointments"), F.sum("patients").alias("patients")))


VISITS_CUBE_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, patient_id, doctor_id, appt_datetime FROM appointment
           WHERE appt_datetime IS NOT NULL AND patient_id IS NOT NULL),
v AS (SELECT a.patient_id, dept_id, CAST(date_trunc('month', appt_datetime) AS DATE) AS month, primary_insurance AS insurance
      FROM a LEFT JOIN doctor USING (doctor_id) LEFT JOIN patient p ON a.patient_id = p.patient_id)
SELECT GROUPING(dept_id) = 0 AS by_dept, GROUPING(month) = 0 AS by_month, GROUPING(insurance) = 0 AS by_insurance,
       dept_id, month, insurance, count(*)::BIGINT AS appointments, count(DISTINCT patient_id)::BIGINT AS patients
FROM v GROUP BY CUBE (dept_id, month, insurance)
"""


def readmission_curve(spark: SparkSession, source: Source, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Share of patients not yet readmitted by days since their first discharge, as a Kaplan-Meier estimate.

    Patients who were not readmitted by the start of the day ``as_of`` count as at risk for as long as they were observed.
    Discharges before their admission don't count, nor does the placeholder for unidentified arrivals. One row for each
    number of days at which someone was readmitted; the running product sees one row a day, not one a patient.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    stays = (Tables.of(spark, source).admission.select("patient_id", "admit_date", "discharge_date")
             .where(F.col("patient_id").isNotNull() & (F.col("patient_id") != UNKNOWN_PATIENT) & (F.col("admit_date") < end)))
    left = (stays.where((F.col("discharge_date") >= F.col("admit_date")) & (F.col("discharge_date") < end))
            .groupBy("patient_id").agg(F.min("discharge_date").alias("left_at")))
    back = stays.join(left, "patient_id").groupBy("patient_id", "left_at").agg(
        F.min(F.when(F.col("admit_date") > F.col("left_at"), F.col("admit_date"))).alias("back_at"))
    days = (back.select(F.datediff(F.coalesce("back_at", end), "left_at").alias("days"), F.col("back_at").isNotNull().alias("back"))
            .groupBy("days").agg(F.count(F.lit(1)).alias("patients"), F.count_if("back").alias("readmitted")))
    at_risk = F.sum("patients").over(Window.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("readmitted") / F.col("at_risk")).over(Window.orderBy("days"))
    return (days.withColumn("at_risk", at_risk).where("readmitted > 0").withColumn("share_not_readmitted", staying)
            .select("days", "at_risk", "readmitted", "share_not_readmitted"))


READMISSION_CURVE_SQL = """
WITH s AS (SELECT patient_id, admit_date, discharge_date FROM admission
           WHERE patient_id <> 1 AND admit_date < TIMESTAMP '2025-11-15'),
f AS (SELECT patient_id, min(discharge_date) AS left_at FROM s
      WHERE discharge_date >= admit_date AND discharge_date < TIMESTAMP '2025-11-15' GROUP BY 1),
b AS (SELECT f.patient_id, left_at, min(admit_date) AS back_at FROM f LEFT JOIN s ON s.patient_id = f.patient_id AND admit_date > left_at GROUP BY 1, 2),
d AS (SELECT date_diff('day', CAST(left_at AS DATE), CAST(coalesce(back_at, TIMESTAMP '2025-11-15') AS DATE))::INT AS days, back_at FROM b),
r AS (SELECT days, count(back_at)::BIGINT AS readmitted, (SELECT count(*) FROM d x WHERE x.days >= d.days)::BIGINT AS at_risk FROM d GROUP BY 1)
SELECT days, at_risk, readmitted, product(1 - readmitted / at_risk) OVER (ORDER BY days) AS share_not_readmitted
FROM r WHERE readmitted > 0
"""
