"""Patient reports: age bands, visit frequency, duplicates, risk labels, first visits and record linkage.

Counts that combine several tables (appointments plus admissions, or a whole activity profile) stack
per-patient partial rows from each table and aggregate once, instead of joining one aggregate per table:
one shuffle on the patient id however many sources take part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import (add_months, age_years, as_date, midnight, midnight_after, money,
                                       month_year_label)
from carepulse.operators.components import component_of_edges, shared_key_edges
from carepulse.plans.common import REPORT_DATE, people, registered
from carepulse.sources.tables import Tables

Source = "str | Tables"


# --- age -----------------------------------------------------------------------------------------------

def age_band(age) -> "F.Column":
    """Age band label, first match; a null age falls in the last band."""
    return (F.when(age <= 20, "0-20 Yr").when(age.between(21, 40), "20-40 Yr")
            .when(age.between(41, 60), "40-60 Yr").otherwise("61+ Yr"))


def patient_age_groups(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Registered patients per age band on ``as_of``."""
    t = Tables.of(spark, source)
    return (t.patient.groupBy(age_band(age_years("dob", as_of)).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("patient_count")).orderBy("age_group"))


def _age_sql(as_of: str = "2025-11-15") -> str:
    d = dt.date.fromisoformat(as_of)
    return (f"({d.year} - year(dob) - CASE WHEN month(dob) > {d.month} OR (month(dob) = {d.month} "
            f"AND day(dob) > {d.day}) THEN 1 ELSE 0 END)")


PATIENT_AGE_GROUPS_SQL = f"""
WITH a AS (SELECT {_age_sql()} AS age FROM patient)
SELECT CASE WHEN age <= 20 THEN '0-20 Yr' WHEN age BETWEEN 21 AND 40 THEN '20-40 Yr'
            WHEN age BETWEEN 41 AND 60 THEN '40-60 Yr' ELSE '61+ Yr' END AS age_group, count(*)::BIGINT AS patient_count
FROM a GROUP BY 1 ORDER BY 1
"""


# --- visits --------------------------------------------------------------------------------------------

def _visits(t: Tables, start, end, end_inclusive: bool) -> DataFrame:
    """Appointments and admissions per patient with a time in [start, end) or [start, end]."""
    def within(c):
        upper = F.col(c) <= end if end_inclusive else F.col(c) < end
        return (F.col(c) >= start) & upper

    appts = (t.table("appointment", "patient_id", "appt_datetime")
             .where(within("appt_datetime") & F.col("patient_id").isNotNull())
             .select("patient_id", F.lit(1).alias("_a"), F.lit(0).alias("_d")))
    stays = (t.admission.where(within("admit_date") & F.col("patient_id").isNotNull())
             .select("patient_id", F.lit(0).alias("_a"), F.lit(1).alias("_d")))
    return (appts.unionByName(stays).groupBy("patient_id")
            .agg(F.sum("_a").cast(T.LongType()).alias("no_of_appointments"),
                 F.sum("_d").cast(T.LongType()).alias("no_of_admissions")))


def _frequent(t: Tables, visits: DataFrame, keep) -> DataFrame:
    total = F.col("no_of_appointments") + F.col("no_of_admissions")
    return (people(t, "patient", "name", "skip").join(visits.where(keep(total)), "patient_id", "inner")
            .select("patient_id", "name", "no_of_appointments", "no_of_admissions", total.alias("total_visit")))


def frequent_visitors_last_year(spark: SparkSession, source: Source, as_of=REPORT_DATE,
                                min_visits: int = 3) -> DataFrame:
    """Patients with at least ``min_visits`` appointments plus admissions in the previous calendar year.

    The window runs from midnight on 1 January of last year through midnight on 1 January of this year,
    both ends included.
    """
    t = Tables.of(spark, source)
    year = as_date(as_of).year
    visits = _visits(t, midnight(dt.date(year - 1, 1, 1)), midnight(dt.date(year, 1, 1)), end_inclusive=True)
    return _frequent(t, visits, lambda total: total >= min_visits)


def _frequent_sql(lo: str, hi: str, cond: str) -> str:
    return f"""
WITH a AS (SELECT patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM appointment) x
           WHERE appt_datetime {lo} GROUP BY 1),
d AS (SELECT patient_id, count(*) AS n FROM admission WHERE admit_date {hi} GROUP BY 1)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS name, coalesce(a.n, 0)::BIGINT AS no_of_appointments,
       coalesce(d.n, 0)::BIGINT AS no_of_admissions, (coalesce(a.n, 0) + coalesce(d.n, 0))::BIGINT AS total_visit
FROM patient p LEFT JOIN a USING (patient_id) LEFT JOIN d USING (patient_id)
WHERE coalesce(a.n, 0) + coalesce(d.n, 0) {cond}
"""


_LAST_YEAR = "BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'"
FREQUENT_VISITORS_LAST_YEAR_SQL = _frequent_sql(_LAST_YEAR, _LAST_YEAR, ">= 3")


def frequent_visitors_trailing(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 12,
                               more_than: int = 3) -> DataFrame:
    """Patients with more than ``more_than`` visits in the ``months`` months up to and including ``as_of``."""
    t = Tables.of(spark, source)
    visits = _visits(t, midnight(add_months(as_of, -months)), midnight_after(as_of), end_inclusive=False)
    return _frequent(t, visits, lambda total: total > more_than)


_TRAILING = ">= TIMESTAMP '2024-11-15 00:00:00' AND {c} < TIMESTAMP '2025-11-16 00:00:00'"
FREQUENT_VISITORS_TRAILING_SQL = _frequent_sql(_TRAILING.format(c="appt_datetime"),
                                               _TRAILING.format(c="admit_date"), "> 3")


def monthly_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Appointments plus admissions per 'MM-yyyy' month, for months present in both tables."""
    t = Tables.of(spark, source)
    appts = (t.table("appointment", "appt_datetime").where(F.col("appt_datetime").isNotNull())
             .groupBy(month_year_label("appt_datetime").alias("month_year")).agg(F.count(F.lit(1)).alias("_a")))
    stays = (t.admission.where(F.col("admit_date").isNotNull())
             .groupBy(month_year_label("admit_date").alias("month_year")).agg(F.count(F.lit(1)).alias("_d")))
    return (appts.join(stays, "month_year", "inner")
            .select("month_year", (F.col("_a") + F.col("_d")).alias("total_patients")).orderBy("month_year"))


MONTHLY_ENCOUNTERS_SQL = """
WITH a AS (SELECT strftime(appt_datetime, '%m-%Y') AS m, count(*) AS n FROM (SELECT DISTINCT * FROM appointment) x
           WHERE appt_datetime IS NOT NULL GROUP BY 1),
d AS (SELECT strftime(admit_date, '%m-%Y') AS m, count(*) AS n FROM admission WHERE admit_date IS NOT NULL GROUP BY 1)
SELECT a.m AS month_year, (a.n + d.n)::BIGINT AS total_patients FROM a JOIN d USING (m)
"""


def distinct_doctors_seen(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Different doctors each registered patient saw in the previous calendar year (half-open).

    Re-delivered appointment copies cannot change a distinct count, so the raw feed is read.
    """
    t = Tables.of(spark, source)
    year = as_date(as_of).year
    appts = t.raw("appointment").where((F.col("appt_datetime") >= midnight(dt.date(year - 1, 1, 1)))
                                       & (F.col("appt_datetime") < midnight(dt.date(year, 1, 1)))
                                       & F.col("patient_id").isNotNull())
    seen = appts.groupBy("patient_id").agg(F.count_distinct("doctor_id").alias("dist_dr"))
    return (people(t, "patient", "patient_name", "strict").join(seen, "patient_id", "inner")
            .select("patient_id", "patient_name", "dist_dr"))


DISTINCT_DOCTORS_SEEN_SQL = """
WITH s AS (SELECT patient_id, count(DISTINCT doctor_id) AS dist_dr FROM appointment
           WHERE appt_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND appt_datetime < TIMESTAMP '2025-01-01 00:00:00'
           GROUP BY 1)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, s.dist_dr::BIGINT AS dist_dr
FROM s JOIN patient p USING (patient_id)
"""


def most_doctors_seen(spark: SparkSession, source: Source, as_of=REPORT_DATE, n: int = 10) -> DataFrame:
    """The ``n`` registered patients who saw the most different doctors in the previous calendar year."""
    return (distinct_doctors_seen(spark, source, as_of)
            .orderBy(F.col("dist_dr").desc(), F.col("patient_id").asc()).limit(n))


MOST_DOCTORS_SEEN_SQL = f"""
SELECT * FROM ({DISTINCT_DOCTORS_SEEN_SQL}) x ORDER BY dist_dr DESC, patient_id LIMIT 10
"""


# --- duplicates and linkage ----------------------------------------------------------------------------

def duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Groups of two or more patient rows with the same name text and birth date, exactly as stored."""
    t = Tables.of(spark, source)
    return (people(t, "patient", "patient_name", "strict", ("dob",))
            .groupBy("patient_name", "dob").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") >= 2))


DUPLICATE_PATIENTS_SQL = """
SELECT first_name || ' ' || last_name AS patient_name, dob, count(*)::BIGINT AS cnt FROM patient
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def normalise_text(c: str) -> "F.Column":
    """Trim, collapse inner white space (any Unicode space) to one space and lower-case; accents kept."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " ")))


def patient_record_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Group registrations of the same person, linking transitively through shared identity attributes.

    Two registrations are linked when they share a birth date and either the same normalised first and last
    name or the same normalised e-mail. Groups are connected components of these links (A-B and B-C put A
    and C together); ``person_id`` is the smallest patient id of the group.
    """
    t = Tables.of(spark, source)
    p = t.patient.where(F.col("dob").isNotNull()).select(
        "patient_id", F.col("dob").cast(T.StringType()).alias("dob"),
        normalise_text("first_name").alias("f"), normalise_text("last_name").alias("l"),
        normalise_text("email").alias("e"))
    by_name = p.where(F.col("f").isNotNull() & F.col("l").isNotNull()).select(
        "patient_id", F.concat_ws("\u0001", F.lit("name"), "dob", "f", "l").alias("key"))
    by_email = p.where(F.col("e").isNotNull()).select(
        "patient_id", F.concat_ws("\u0001", F.lit("email"), "dob", "e").alias("key"))
    links = shared_key_edges(by_name.unionByName(by_email), node="patient_id", key="key")
    comps = component_of_edges(links).withColumnRenamed("node", "patient_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component", "inner")
            .select("patient_id", F.col("component").alias("person_id"), "group_size"))


# --- risk ----------------------------------------------------------------------------------------------

def _risk(t: Tables, as_of, keep_all: bool) -> DataFrame:
    stays = (t.admission.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
             .agg(F.count(F.lit(1)).alias("add_cnt")))
    pats = people(t, "patient", "patient_name", "strict", ("dob",))
    joined = pats.join(stays, "patient_id", "left" if keep_all else "inner")
    age = age_years("dob", as_of)
    cnt = F.coalesce(F.col("add_cnt"), F.lit(0)).cast(T.LongType())
    label = (F.when((F.col("age") >= 65) & (F.col("add_cnt") >= 2), "Very High")
             .when((F.col("age") >= 65) | (F.col("add_cnt") >= 2), "High")
             .when(F.col("age").between(45, 64), "Medium").otherwise("Normal"))
    return (joined.select("patient_id", "patient_name", age.alias("age"), cnt.alias("add_cnt"))
            .withColumn("risk_label", label))


def patient_risk(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Rule-based risk label, from age and number of admissions, for every patient ever admitted."""
    return _risk(Tables.of(spark, source), as_of, keep_all=False)


def patient_risk_all(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """The same risk label for every registered patient, with zero admissions where there are none."""
    return _risk(Tables.of(spark, source), as_of, keep_all=True)


def _risk_sql(join: str) -> str:
    return f"""
WITH s AS (SELECT patient_id, count(*) AS n FROM admission GROUP BY 1),
r AS (SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
             CAST({_age_sql().replace('dob', 'p.dob')} AS INTEGER) AS age, coalesce(s.n, 0)::BIGINT AS add_cnt
      FROM patient p {join} s USING (patient_id))
SELECT *, CASE WHEN age >= 65 AND add_cnt >= 2 THEN 'Very High' WHEN age >= 65 OR add_cnt >= 2 THEN 'High'
               WHEN age BETWEEN 45 AND 64 THEN 'Medium' ELSE 'Normal' END AS risk_label
FROM r
"""


PATIENT_RISK_SQL = _risk_sql("JOIN")
PATIENT_RISK_ALL_SQL = _risk_sql("LEFT JOIN")


# --- first visits --------------------------------------------------------------------------------------

def new_patients_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Patients counted in the month of their first appointment or admission (ids need not be registered)."""
    t = Tables.of(spark, source)
    appts = t.raw("appointment").select("patient_id", F.col("appt_datetime").alias("_at"))
    stays = t.admission.select("patient_id", F.col("admit_date").alias("_at"))
    first = (appts.unionByName(stays).where(F.col("patient_id").isNotNull() & F.col("_at").isNotNull())
             .groupBy("patient_id").agg(F.min("_at").alias("_first")))
    return (first.groupBy(F.trunc(F.to_date("_first"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("new_patients")).orderBy("month_start"))


NEW_PATIENTS_BY_MONTH_SQL = """
WITH e AS (SELECT patient_id, appt_datetime AS t FROM appointment
           UNION ALL SELECT patient_id, admit_date FROM admission),
f AS (SELECT patient_id, min(t) AS t FROM e WHERE patient_id IS NOT NULL AND t IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', t) AS DATE) AS month_start, count(*)::BIGINT AS new_patients FROM f GROUP BY 1
"""


# --- activity profile ----------------------------------------------------------------------------------

def patient_summary(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """One activity and billing profile per registered patient.

    Each source table contributes per-patient partial rows of numbers to one stacked aggregate: a single
    shuffle on the patient id, hash-aggregated, instead of a join per table. Names are attached afterwards
    by one join with the patient table, which also keeps exactly the registered patients.
    """
    t = Tables.of(spark, source)
    zero = F.lit(0).cast(T.LongType())
    one = F.lit(1).cast(T.LongType())
    measures = ["appointments", "admissions", "prescriptions", "lab_results", "invoices"]
    no_money = F.lit(None).cast(T.DecimalType(12, 2))
    no_time = F.lit(None).cast(T.TimestampNTZType())

    def part(df: DataFrame, billed=no_money, due=no_money, visit=no_time, **values) -> DataFrame:
        return df.select("patient_id", *[values.get(m, zero).alias(m) for m in measures],
                         billed.alias("_billed"), due.alias("_due"), visit.alias("_visit"))

    before_end = F.when(F.col("appt_datetime") < midnight_after(as_of), F.col("appt_datetime"))
    stacked = (part(t.table("appointment", "patient_id", "appt_datetime"), appointments=one, visit=before_end)
               .unionByName(part(t.admission, admissions=one, visit=F.col("admit_date")))
               .unionByName(part(t.prescription, prescriptions=one))
               .unionByName(part(t.table("lab_result", "patient_id"), lab_results=one))
               .unionByName(part(t.invoice, invoices=one, billed=F.col("total_amount"),
                                 due=F.col("total_amount") - F.col("paid_amount"))))
    agg = (stacked.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
           .agg(*[F.sum(m).alias(m) for m in measures], F.sum("_billed").alias("_billed"),
                F.sum("_due").alias("_due"), F.max("_visit").alias("last_visit")))
    zero_money = F.lit(0).cast(T.DecimalType(38, 2))
    return (people(t, "patient", "patient_name", "skip").join(agg, "patient_id", "left").select(
        "patient_id", "patient_name", *[F.coalesce(F.col(m), zero).alias(m) for m in measures],
        F.coalesce(money(F.col("_billed")), zero_money).alias("total_billed"),
        F.coalesce(money(F.col("_due")), zero_money).alias("total_due"), "last_visit"))


PATIENT_SUMMARY_SQL = """
WITH ap AS (SELECT patient_id, count(*) AS n,
                   max(appt_datetime) FILTER (WHERE appt_datetime < TIMESTAMP '2025-11-16 00:00:00') AS v
            FROM (SELECT DISTINCT * FROM appointment) x GROUP BY 1),
ad AS (SELECT patient_id, count(*) AS n, max(admit_date) AS v FROM admission GROUP BY 1),
pr AS (SELECT patient_id, count(*) AS n FROM prescription GROUP BY 1),
lr AS (SELECT patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM lab_result) x GROUP BY 1),
iv AS (SELECT patient_id, count(*) AS n, sum(total_amount) AS billed, sum(total_amount - paid_amount) AS due
       FROM invoice GROUP BY 1)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name,
       coalesce(ap.n, 0)::BIGINT AS appointments, coalesce(ad.n, 0)::BIGINT AS admissions,
       coalesce(pr.n, 0)::BIGINT AS prescriptions, coalesce(lr.n, 0)::BIGINT AS lab_results,
       coalesce(iv.n, 0)::BIGINT AS invoices, CAST(coalesce(iv.billed, 0) AS DECIMAL(38, 2)) AS total_billed,
       CAST(coalesce(iv.due, 0) AS DECIMAL(38, 2)) AS total_due,
       CASE WHEN ap.v IS NULL THEN ad.v WHEN ad.v IS NULL THEN ap.v ELSE greatest(ap.v, ad.v) END AS last_visit
FROM patient p LEFT JOIN ap USING (patient_id) LEFT JOIN ad USING (patient_id) LEFT JOIN pr USING (patient_id)
     LEFT JOIN lr USING (patient_id) LEFT JOIN iv USING (patient_id)
"""
