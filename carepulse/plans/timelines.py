"""Reports on what happened to each patient over time: all events in order, and the supply with each drug."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import elapsed_seconds
from carepulse.operators.sequences import running_totals, with_neighbor
from carepulse.sources.tables import Tables

Source = str | Tables


def _events(t: Tables) -> DataFrame:
    def of(rows: DataFrame, event: str, key: str, time: str, patient: Column | str = "patient_id") -> DataFrame:
        return rows.select(F.col(patient) if isinstance(patient, str) else patient,
                           F.col(time).cast("timestamp_ntz").alias("event_time"), F.lit(event).alias("event_type"),
                           F.col(key).alias("source_id")).dropna(subset=["patient_id", "event_time"])

    stay_of = t.admission.select("admission_id", F.col("patient_id").alias("_stay_patient"))
    visit_of = t.table("appointment", "patient_id").select("appointment_id", F.col("patient_id").alias("_visit_patient"))
    treatments = (t.treatment.select("treatment_id", "admission_id", "appointment_id", "performed_on")
                  .where("performed_on is not null").join(stay_of, "admission_id", "left")
                  .join(visit_of, "appointment_id", "left"))
    return reduce(DataFrame.unionByName, [
        of(t.table("appointment", "patient_id", "appt_datetime"), "appointment", "appointment_id", "appt_datetime"),
        of(t.admission, "admission", "admission_id", "admit_date"),
        of(t.admission, "discharge", "admission_id", "discharge_date"),
        of(treatments, "treatment", "treatment_id", "performed_on",
           F.coalesce("_stay_patient", "_visit_patient").alias("patient_id")),
        of(t.prescription, "prescription", "prescription_id", "start_date"),
        of(t.table("lab_result", "patient_id", "result_date"), "lab result", "lab_result_id", "result_date"),
        of(t.invoice, "invoice", "invoice_id", "invoice_date")])


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Every dated event of each patient in order of time, with the hours since the one before.

    Events at the same time are ordered by type and then id. A treatment belongs to the patient of its stay or,
    without one, of its appointment. Sequences are split by day, so a patient with very many events is shared out.
    """
    events = _events(Tables.of(spark, source)).withColumn("_tie", F.struct("event_type", "source_id"))
    after = with_neighbor(events, "patient_id", "event_time", "_tie", ["event_time"], "previous", keep_day=True)
    numbered = running_totals(after, "patient_id", "event_time", "_tie", {"event_no": F.lit(1).cast("long")})
    hours = elapsed_seconds("previous_event_time", "event_time").cast("double") / 3600
    return numbered.select("patient_id", "event_no", "event_time", "event_type", "source_id",
                           hours.alias("hours_since_previous"))


PATIENT_TIMELINE_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment), e AS (
  SELECT patient_id, appt_datetime AS event_time, 'appointment' AS event_type, appointment_id AS source_id FROM a
  UNION ALL SELECT patient_id, admit_date, 'admission', admission_id FROM admission
  UNION ALL SELECT patient_id, discharge_date, 'discharge', admission_id FROM admission
  UNION ALL SELECT coalesce(s.patient_id, a.patient_id), performed_on, 'treatment', treatment_id
            FROM treatment t LEFT JOIN admission s USING (admission_id)
            LEFT JOIN a ON a.appointment_id = t.appointment_id
  UNION ALL SELECT patient_id, start_date::TIMESTAMP, 'prescription', prescription_id FROM prescription
  UNION ALL SELECT patient_id, result_date, 'lab result', lab_result_id FROM (SELECT DISTINCT * FROM lab_result)
  UNION ALL SELECT patient_id, invoice_date::TIMESTAMP, 'invoice', invoice_id FROM invoice)
SELECT patient_id, row_number() OVER w AS event_no, event_time, event_type, source_id,
       date_diff('microsecond', lag(event_time) OVER w, event_time) / 3.6e9 AS hours_since_previous
FROM e WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY patient_id ORDER BY event_time, event_type, source_id)
"""


def medication_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """How steadily each patient was supplied with each drug: days covered, longest gap and share covered.

    Products of one name, whatever its case, are one drug, and days covered twice count once. Courses that start
    on the same day are merged first, so a patient and drug never have more rows than there are days.
    """
    t = Tables.of(spark, source)
    drugs = t.medication.where("name is not null").select("med_id", F.lower(F.trim("name")).alias("drug"))
    starts = (t.prescription.where("patient_id is not null and start_date <= end_date").join(drugs, "med_id")
              .groupBy("patient_id", "drug", "start_date")
              .agg(F.max("end_date").alias("_end"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("patient_id", "drug").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("_end").over(before), F.date_sub("start_date", 1))
    days = (starts.withColumn("_to", covered_to)
            .withColumn("_gap", F.greatest(F.datediff("start_date", "_to") - 1, F.lit(0)))
            .withColumn("_new", F.greatest(F.datediff("_end", F.greatest("_to", F.date_sub("start_date", 1))), F.lit(0))))
    whole = F.datediff("last_day", "first_day") + 1
    return (days.groupBy("patient_id", "drug").agg(
        F.sum("_n").alias("prescriptions"), F.min("start_date").alias("first_day"), F.max("_end").alias("last_day"),
        F.sum("_new").alias("days_covered"), F.max("_gap").cast("long").alias("longest_gap"))
        .withColumn("covered_share", F.col("days_covered") / whole))


MEDICATION_ADHERENCE_SQL = """
WITH p AS (SELECT patient_id, lower(trim(name)) AS drug, start_date, end_date
           FROM prescription JOIN medication USING (med_id)
           WHERE name IS NOT NULL AND patient_id IS NOT NULL AND start_date <= end_date),
d AS (SELECT DISTINCT patient_id, drug, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM p),
g AS (SELECT patient_id, drug, day, day - lag(day) OVER (PARTITION BY patient_id, drug ORDER BY day) - 1 AS gap FROM d),
c AS (SELECT patient_id, drug, min(day) AS first_day, max(day) AS last_day, count(*) AS days_covered,
             coalesce(max(gap), 0) AS longest_gap FROM g GROUP BY ALL)
SELECT patient_id, drug, n AS prescriptions, first_day, last_day, days_covered, longest_gap,
       days_covered / (last_day - first_day + 1) AS covered_share
FROM c JOIN (SELECT patient_id, drug, count(*) AS n FROM p GROUP BY ALL) USING (patient_id, drug)
"""


def drug_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """For every pair of drugs the patients who took both at once, and on how many days.

    Each patient's days with a drug are first cut into pieces that don't overlap, so a day counts once however many
    prescriptions cover it. Pieces meet those of the same patient within a calendar month, never pairs of prescriptions. The placeholder
    for unidentified arrivals takes nothing.
    """
    t = Tables.of(spark, source)
    drugs = t.medication.where("name is not null").select("med_id", F.lower(F.trim("name")).alias("drug"))
    courses = (t.prescription.where("patient_id <> 1 and start_date <= end_date").join(drugs, "med_id")
               .groupBy("patient_id", "drug", "start_date").agg(F.max("end_date").alias("to")))
    before = Window.partitionBy("patient_id", "drug").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (courses.withColumn("from", F.greatest("start_date", F.date_add(F.max("to").over(before), 1))).where("from <= to")
              .withColumn("month", F.explode(F.sequence(F.trunc("from", "month"), F.trunc("to", "month"), F.expr("interval 1 month"))))
              .select("patient_id", "month", "drug", F.greatest("from", "month").alias("from"), F.least("to", F.last_day("month")).alias("to")))
    other = pieces.toDF("patient_id", "month", "drug_b", "_from", "_to")
    days = F.datediff(F.least("to", "_to"), F.greatest("from", "_from")) + 1
    both = (pieces.withColumnRenamed("drug", "drug_a").join(other, ["patient_id", "month"]).where("drug_a < drug_b").withColumn("days", days)
            .where("days > 0").groupBy("drug_a", "drug_b", "patient_id").agg(F.sum("days").alias("days")))
    return both.groupBy("drug_a", "drug_b").agg(F.count(F.lit(1)).alias("patients"), F.sum("days").alias("patient_days"))


DRUG_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT patient_id, lower(trim(name)) AS drug, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
           FROM prescription JOIN medication USING (med_id)
           WHERE name IS NOT NULL AND patient_id <> 1 AND start_date <= end_date)
SELECT a.drug AS drug_a, b.drug AS drug_b, count(DISTINCT a.patient_id)::BIGINT AS patients, count(*)::BIGINT AS patient_days
FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.day = b.day AND a.drug < b.drug GROUP BY 1, 2
"""
