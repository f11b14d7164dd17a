"""Doctor workload and scheduling reports over the appointment book.

Every report counts appointments with re-delivered copies collapsed, aggregates appointments per doctor
before touching the doctor table (a doctor table is small next to the appointment book), and states its null
ordering and tie-breaks so top-k membership never depends on partitioning.

Each ``*_SQL`` constant is the same report written for DuckDB over the raw tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import add_months, as_date, midnight, midnight_after
from carepulse.operators.ops import count_by, latest_per_key, top_n_per_key
from carepulse.operators.ranking import competition_rank
from carepulse.plans.common import REPORT_DATE, people, zero
from carepulse.sources.tables import Tables

Source = "str | Tables"


def _year_bounds(year: int):
    return midnight(dt.date(year, 1, 1)), midnight(dt.date(year + 1, 1, 1))


# --- busiest doctors -----------------------------------------------------------------------------------

def _busiest(t: Tables, appointments: DataFrame, n: int) -> DataFrame:
    counts = count_by(appointments, "doctor_id", "no_of_appointments")
    return (people(t, "doctor", "name", "blank")
            .join(counts, "doctor_id", "left")
            .select("doctor_id", "name", zero("no_of_appointments"))
            .orderBy(F.col("no_of_appointments").desc(), F.col("doctor_id").asc())
            .limit(n))


def busiest_doctors(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The ``n`` doctors with the most appointments of all time; doctors without any count as zero."""
    t = Tables.of(spark, source)
    return _busiest(t, t.table("appointment", "doctor_id"), n)


BUSIEST_DOCTORS_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment),
c AS (SELECT doctor_id, count(*) AS n FROM a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT d.doctor_id, coalesce(d.first_name, '') || ' ' || coalesce(d.last_name, '') AS name,
       coalesce(c.n, 0)::BIGINT AS no_of_appointments
FROM doctor d LEFT JOIN c USING (doctor_id)
ORDER BY no_of_appointments DESC, doctor_id LIMIT 10
"""


def busiest_doctors_recent(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 6,
                           n: int = 10) -> DataFrame:
    """Busiest doctors over the ``months`` months up to and including ``as_of``."""
    t = Tables.of(spark, source)
    since = midnight(add_months(as_of, -months))
    recent = t.table("appointment", "doctor_id", "appt_datetime").where((F.col("appt_datetime") >= since)
                                 & (F.col("appt_datetime") < midnight_after(as_of)))
    return _busiest(t, recent, n)


BUSIEST_DOCTORS_RECENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment
           WHERE appt_datetime >= TIMESTAMP '2025-05-15 00:00:00' AND appt_datetime < TIMESTAMP '2025-11-16 00:00:00'),
c AS (SELECT doctor_id, count(*) AS n FROM a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT d.doctor_id, coalesce(d.first_name, '') || ' ' || coalesce(d.last_name, '') AS name,
       coalesce(c.n, 0)::BIGINT AS no_of_appointments
FROM doctor d LEFT JOIN c USING (doctor_id)
ORDER BY no_of_appointments DESC, doctor_id LIMIT 10
"""


# --- upcoming appointments -----------------------------------------------------------------------------

_APPT_COLS = ["patient_id", "appointment_id", "appt_datetime", "reason", "status"]


def appointments_30_days_ahead(spark: SparkSession, source: Source, as_of=REPORT_DATE,
                               days: int = 30) -> DataFrame:
    """Every appointment at least ``days`` days after ``as_of``, in time order."""
    t = Tables.of(spark, source)
    return (t.table("appointment", *_APPT_COLS).where(F.col("appt_datetime") >= midnight_after(as_of, days))
            .select(*_APPT_COLS)
            .orderBy("appt_datetime", "appointment_id"))


APPOINTMENTS_30_DAYS_AHEAD_SQL = """
SELECT DISTINCT patient_id, appointment_id, appt_datetime, reason, status FROM appointment
WHERE appt_datetime >= TIMESTAMP '2025-12-15 00:00:00'
ORDER BY appt_datetime, appointment_id
"""


def latest_upcoming_appointment(spark: SparkSession, source: Source, as_of=REPORT_DATE,
                                days: int = 30) -> DataFrame:
    """Each patient's latest appointment in the ``days`` days starting on ``as_of``."""
    t = Tables.of(spark, source)
    window = t.table("appointment", *_APPT_COLS).where(F.col("patient_id").isNotNull()
                                 & (F.col("appt_datetime") >= midnight(as_of))
                                 & (F.col("appt_datetime") < midnight_after(as_of, days)))
    picked = latest_per_key(window, "patient_id", [F.col("appt_datetime"), F.col("appointment_id")],
                            ["appointment_id", "appt_datetime", "reason", "status"])
    return picked.select(*_APPT_COLS)


LATEST_UPCOMING_APPOINTMENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment
           WHERE patient_id IS NOT NULL AND appt_datetime >= TIMESTAMP '2025-11-15 00:00:00'
             AND appt_datetime < TIMESTAMP '2025-12-15 00:00:00'),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY appt_datetime DESC, appointment_id DESC) AS rn
      FROM a)
SELECT patient_id, appointment_id, appt_datetime, reason, status FROM r WHERE rn = 1
"""


# --- cancellations and no-shows ------------------------------------------------------------------------

def doctor_cancellation_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Completed and cancelled appointments per doctor, and cancelled per completed (status matched exactly)."""
    t = Tables.of(spark, source)
    appts = t.table("appointment", "doctor_id", "status").where(F.col("doctor_id").isNotNull())
    per_doctor = (appts.groupBy("doctor_id").agg(
        F.count_if(F.col("status") == "Completed").alias("completed_appointments"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled_appointments")))
    out = people(t, "doctor", "doctor_name", "skip").join(per_doctor, "doctor_id", "left")
    completed = F.coalesce(F.col("completed_appointments"), F.lit(0))
    cancelled = F.coalesce(F.col("cancelled_appointments"), F.lit(0))
    ratio = F.when(completed > 0, cancelled.cast(T.DoubleType()) / completed)
    return out.select("doctor_id", "doctor_name", completed.alias("completed_appointments"),
                      cancelled.alias("cancelled_appointments"), ratio.alias("cancellation_ratio"))


DOCTOR_CANCELLATION_RATIO_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment),
c AS (SELECT doctor_id, count(*) FILTER (WHERE status = 'Completed') AS done,
             count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
      FROM a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT d.doctor_id, concat_ws(' ', d.first_name, d.last_name) AS doctor_name,
       coalesce(c.done, 0)::BIGINT AS completed_appointments,
       coalesce(c.cancelled, 0)::BIGINT AS cancelled_appointments,
       CAST(coalesce(c.cancelled, 0) AS DOUBLE) / NULLIF(coalesce(c.done, 0), 0) AS cancellation_ratio
FROM doctor d LEFT JOIN c USING (doctor_id)
"""


def doctor_satisfaction_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Doctors ranked by cancellation ratio (lowest first, none last), then by completed appointments."""
    ratios = doctor_cancellation_ratio(spark, source)
    return competition_rank(ratios, [], [("cancellation_ratio", False, False),
                                         ("completed_appointments", True, False)], "satisfaction_rank")


DOCTOR_SATISFACTION_RANK_SQL = f"""
WITH r AS ({DOCTOR_CANCELLATION_RATIO_SQL})
SELECT *, (rank() OVER (ORDER BY cancellation_ratio ASC NULLS LAST, completed_appointments DESC))::INTEGER
       AS satisfaction_rank
FROM r
"""


def _booked(t: Tables) -> DataFrame:
    return t.table("appointment", "doctor_id", "status", "appt_datetime")


def _no_show(t: Tables, appointments: DataFrame) -> DataFrame:
    per_doctor = appointments.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count_if(F.col("status") == "No-Show").alias("no_show"),
        F.count(F.lit(1)).alias("total_app"))
    return (people(t, "doctor", "doctor_name", "strict").join(per_doctor, "doctor_id", "inner")
            .select("doctor_id", "doctor_name", "no_show", "total_app",
                    (F.col("no_show").cast(T.DoubleType()) / F.col("total_app")).alias("no_show_rate")))


def no_show_rates(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 6) -> DataFrame:
    """No-show rate per doctor since ``months`` months before ``as_of``, later bookings included."""
    t = Tables.of(spark, source)
    since = midnight(add_months(as_of, -months))
    return _no_show(t, _booked(t).where(F.col("appt_datetime") >= since))


NO_SHOW_RATES_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment WHERE appt_datetime >= TIMESTAMP '2025-05-15 00:00:00'),
c AS (SELECT doctor_id, count(*) FILTER (WHERE status = 'No-Show') AS no_show, count(*) AS total_app
      FROM a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, c.no_show::BIGINT AS no_show,
       c.total_app::BIGINT AS total_app, CAST(c.no_show AS DOUBLE) / c.total_app AS no_show_rate
FROM doctor d JOIN c USING (doctor_id)
"""


def no_show_rates_past(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 6) -> DataFrame:
    """No-show rate per doctor over the ``months`` months up to and including ``as_of``."""
    t = Tables.of(spark, source)
    since = midnight(add_months(as_of, -months))
    past = _booked(t).where((F.col("appt_datetime") >= since) & (F.col("appt_datetime") < midnight_after(as_of)))
    return _no_show(t, past)


NO_SHOW_RATES_PAST_SQL = NO_SHOW_RATES_SQL.replace(
    "WHERE appt_datetime >= TIMESTAMP '2025-05-15 00:00:00'",
    "WHERE appt_datetime >= TIMESTAMP '2025-05-15 00:00:00' AND appt_datetime < TIMESTAMP '2025-11-16 00:00:00'")


# --- rank within department ----------------------------------------------------------------------------

def doctor_rank_in_department(spark: SparkSession, source: Source) -> DataFrame:
    """All-time appointment count per doctor and its rank within the doctor's department."""
    t = Tables.of(spark, source)
    counts = count_by(t.table("appointment", "doctor_id"), "doctor_id", "total_app")
    docs = people(t, "doctor", "doctor_name", "skip", ("dept_id",)).join(counts, "doctor_id", "inner")
    return competition_rank(docs, ["dept_id"], [("total_app", True, False)], "dc_rank").select(
        "doctor_id", "doctor_name", "dept_id", "total_app", "dc_rank")


DOCTOR_RANK_IN_DEPARTMENT_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment),
c AS (SELECT doctor_id, count(*) AS total_app FROM a WHERE doctor_id IS NOT NULL GROUP BY doctor_id)
SELECT d.doctor_id, concat_ws(' ', d.first_name, d.last_name) AS doctor_name, d.dept_id,
       c.total_app::BIGINT AS total_app,
       (rank() OVER (PARTITION BY d.dept_id ORDER BY c.total_app DESC))::INTEGER AS dc_rank
FROM doctor d JOIN c USING (doctor_id)
"""


# --- gaps between appointments -------------------------------------------------------------------------

def doctor_schedule_gaps(spark: SparkSession, source: Source, over_days: int = 7) -> DataFrame:
    """Consecutive appointments of a doctor more than ``over_days`` calendar days apart.

    Only appointment dates matter, so the per-doctor sequence is first reduced to distinct (doctor, date)
    pairs: a doctor's window then holds at most one row per day, however busy the doctor is.
    """
    t = Tables.of(spark, source)
    days = (t.raw("appointment").where(F.col("doctor_id").isNotNull() & F.col("appt_datetime").isNotNull())
            .select("doctor_id", F.to_date("appt_datetime").alias("appt_date")).distinct())
    w = Window.partitionBy("doctor_id").orderBy("appt_date")
    pairs = days.select("doctor_id", "appt_date", F.lead("appt_date").over(w).alias("next_appt_date"))
    gaps = (pairs.withColumn("gaps_between", F.datediff("next_appt_date", "appt_date"))
            .where(F.col("gaps_between") > over_days))
    return (people(t, "doctor", "doctor_name", "strict").join(gaps, "doctor_id", "inner")
            .select("doctor_id", "doctor_name", F.col("appt_date").alias("appt_datetime"), "next_appt_date",
                    F.col("gaps_between").cast(T.IntegerType()).alias("gaps_between")))


DOCTOR_SCHEDULE_GAPS_SQL = """
WITH a AS (SELECT DISTINCT doctor_id, appt_datetime, appointment_id FROM appointment
           WHERE doctor_id IS NOT NULL AND appt_datetime IS NOT NULL),
s AS (SELECT doctor_id, appt_datetime,
             lead(appt_datetime) OVER (PARTITION BY doctor_id ORDER BY appt_datetime, appointment_id) AS nxt FROM a),
g AS (SELECT doctor_id, CAST(appt_datetime AS DATE) AS d1, CAST(nxt AS DATE) AS d2 FROM s WHERE nxt IS NOT NULL)
SELECT g.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, g.d1 AS appt_datetime, g.d2 AS next_appt_date,
       CAST(g.d2 - g.d1 AS INTEGER) AS gaps_between
FROM g JOIN doctor d USING (doctor_id) WHERE g.d2 - g.d1 > 7
"""


def mean_schedule_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Mean calendar days between consecutive appointments per doctor, one decimal.

    Consecutive gaps telescope to (last date - first date) / (n - 1), so no window is needed.
    """
    t = Tables.of(spark, source)
    per_doctor = (t.table("appointment", "doctor_id", "appt_datetime")
                  .where(F.col("doctor_id").isNotNull() & F.col("appt_datetime").isNotNull())
                  .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("appt_datetime").alias("_first"),
                                            F.max("appt_datetime").alias("_last")))
    span = F.datediff(F.to_date("_last"), F.to_date("_first")).cast(T.DecimalType(20, 0))
    mean = F.when(F.col("_n") >= 2, F.round(span / (F.col("_n") - 1).cast(T.DecimalType(20, 0)), 1))
    return (people(t, "doctor", "doctor_name", "strict").join(per_doctor, "doctor_id", "left")
            .select("doctor_id", "doctor_name", mean.cast(T.DecimalType(38, 1)).alias("avg_gaps_between")))


MEAN_SCHEDULE_GAP_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment WHERE doctor_id IS NOT NULL AND appt_datetime IS NOT NULL),
c AS (SELECT doctor_id, count(*) AS n,
             CAST(max(appt_datetime) AS DATE) - CAST(min(appt_datetime) AS DATE) AS span FROM a GROUP BY doctor_id)
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name,
       CASE WHEN c.n >= 2 THEN CAST(((20 * c.span + (c.n - 1)) // (2 * (c.n - 1))) / 10.0 AS DECIMAL(38, 1)) END
       AS avg_gaps_between
FROM doctor d LEFT JOIN c USING (doctor_id)
"""


# --- department week -----------------------------------------------------------------------------------

def department_daily_week(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Appointments per department for each of the seven days ending ``as_of`` (d0 oldest, d6 ``as_of``).

    Every department with any appointment ever is listed, zeros included, so appointments are counted per
    doctor first (one pass, seven filtered counts) and only then mapped to departments.
    """
    t = Tables.of(spark, source)
    ref = as_date(as_of)
    day = F.to_date("appt_datetime")
    slots = [F.count_if(day == F.lit(ref - dt.timedelta(days=6 - i))).alias(f"d{i}") for i in range(7)]
    per_doctor = (t.table("appointment", "doctor_id", "appt_datetime").where(F.col("doctor_id").isNotNull())
                  .groupBy("doctor_id").agg(*slots))
    depts = t.department.select("dept_id", "name")
    per_dept = (per_doctor.join(t.doctor.select("doctor_id", "dept_id"), "doctor_id", "inner")
                .join(depts.select("dept_id"), "dept_id", "left_semi")
                .groupBy("dept_id").agg(*[F.sum(f"d{i}").alias(f"d{i}") for i in range(7)]))
    total = sum((F.col(f"d{i}") for i in range(7)), F.lit(0))
    return (depts.join(per_dept, "dept_id", "inner")
            .select("dept_id", "name", *[F.col(f"d{i}").cast(T.LongType()).alias(f"d{i}") for i in range(7)],
                    total.cast(T.LongType()).alias("total_appt"))
            .orderBy("dept_id"))


DEPARTMENT_DAILY_WEEK_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment),
j AS (SELECT dp.dept_id, dp.name, CAST(a.appt_datetime AS DATE) AS d
      FROM a JOIN doctor doc ON a.doctor_id = doc.doctor_id JOIN department dp ON doc.dept_id = dp.dept_id)
SELECT dept_id, name,
  count(*) FILTER (WHERE d = DATE '2025-11-09')::BIGINT AS d0,
  count(*) FILTER (WHERE d = DATE '2025-11-10')::BIGINT AS d1,
  count(*) FILTER (WHERE d = DATE '2025-11-11')::BIGINT AS d2,
  count(*) FILTER (WHERE d = DATE '2025-11-12')::BIGINT AS d3,
  count(*) FILTER (WHERE d = DATE '2025-11-13')::BIGINT AS d4,
  count(*) FILTER (WHERE d = DATE '2025-11-14')::BIGINT AS d5,
  count(*) FILTER (WHERE d = DATE '2025-11-15')::BIGINT AS d6,
  count(*) FILTER (WHERE d BETWEEN DATE '2025-11-09' AND DATE '2025-11-15')::BIGINT AS total_appt
FROM j GROUP BY dept_id, name ORDER BY dept_id
"""


# --- recent patients -----------------------------------------------------------------------------------

def doctor_recent_patients(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Patient ids of each doctor's ``n`` latest appointments, newest first, as comma-separated text.

    Undated appointments count as newest. The per-doctor top-n is a ranked window that Spark limits on
    both sides of the shuffle, so a very busy doctor sends only ``n`` rows per task.
    """
    t = Tables.of(spark, source)
    appts = t.raw("appointment").where(F.col("doctor_id").isNotNull())
    order = [F.col("appt_datetime").desc_nulls_first(), F.col("appointment_id").desc()]
    top = (top_n_per_key(appts, "doctor_id", order, n)
           .select("doctor_id", "appointment_id", "appt_datetime", "patient_id").distinct())
    sort_key = F.struct(F.col("appt_datetime").isNull().alias("undated"), F.col("appt_datetime").alias("at"),
                        F.col("appointment_id").alias("id"), F.col("patient_id").alias("patient_id"))
    listed = top.groupBy("doctor_id").agg(F.sort_array(F.collect_list(sort_key), asc=False).alias("_a"))
    ids = F.transform(F.col("_a"), lambda x: x["patient_id"].cast(T.StringType()))
    text = F.when(F.size(F.filter(ids, lambda x: x.isNotNull())) > 0, F.array_join(ids, ","))
    return (people(t, "doctor", "doctor_name", "strict").join(listed, "doctor_id", "left")
            .select("doctor_id", "doctor_name", text.alias("recent_appointments")))


DOCTOR_RECENT_PATIENTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment WHERE doctor_id IS NOT NULL),
r AS (SELECT doctor_id, patient_id, appt_datetime, appointment_id,
             row_number() OVER (PARTITION BY doctor_id
                                ORDER BY appt_datetime DESC NULLS FIRST, appointment_id DESC) AS rn
      FROM a),
l AS (SELECT doctor_id, string_agg(CAST(patient_id AS VARCHAR), ',' ORDER BY rn) AS recent_appointments
      FROM r WHERE rn <= 5 GROUP BY doctor_id)
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, l.recent_appointments
FROM doctor d LEFT JOIN l USING (doctor_id)
"""


# --- doctors and years ---------------------------------------------------------------------------------

def zero_appointment_doctor_years(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Doctor-years with zero appointments, grouped as the source report does: always empty.

    Groups come from a doctor-to-appointment left join by (doctor, year of the appointment); a group whose
    year is set holds at least one appointment, so no group has year ``year`` and a count of zero.
    See ``inactive_doctors`` for the useful question.
    """
    t = Tables.of(spark, source)
    appts = t.table("appointment", "doctor_id", "appt_datetime").select(
        "doctor_id", "appointment_id", F.year("appt_datetime").alias("year"))
    per_year = appts.groupBy("doctor_id", "year").agg(F.count("appointment_id").alias("no_of_appt"))
    groups = people(t, "doctor", "doctor_name", "strict").join(per_year, "doctor_id", "left").withColumn(
        "no_of_appt", F.coalesce("no_of_appt", F.lit(0).cast(T.LongType())))
    return groups.where((F.col("year") == year) & (F.col("no_of_appt") == 0)).select(
        "doctor_id", "doctor_name", F.col("year").cast(T.IntegerType()).alias("year"), "no_of_appt")


ZERO_APPOINTMENT_DOCTOR_YEARS_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment),
g AS (SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name,
             CAST(year(a.appt_datetime) AS INTEGER) AS year,
             count(a.appointment_id) AS no_of_appt
      FROM doctor d LEFT JOIN a ON a.doctor_id = d.doctor_id GROUP BY 1, 2, 3)
SELECT doctor_id, doctor_name, year, no_of_appt::BIGINT AS no_of_appt FROM g WHERE year = 2024 AND no_of_appt = 0
"""


def inactive_doctors(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Doctors with no appointment in ``year`` (including doctors with none at all)."""
    t = Tables.of(spark, source)
    start, end = _year_bounds(year)
    active = t.raw("appointment").where((F.col("appt_datetime") >= start) & (F.col("appt_datetime") < end)
                                 & F.col("doctor_id").isNotNull()).select("doctor_id").distinct()
    return people(t, "doctor", "doctor_name", "strict").join(active, "doctor_id", "left_anti")


INACTIVE_DOCTORS_SQL = """
SELECT d.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name FROM doctor d
WHERE NOT EXISTS (SELECT 1 FROM appointment a WHERE a.doctor_id = d.doctor_id
                  AND a.appt_datetime >= TIMESTAMP '2024-01-01 00:00:00'
                  AND a.appt_datetime < TIMESTAMP '2025-01-01 00:00:00')
"""


# --- time of day and months ----------------------------------------------------------------------------

def time_slot_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Appointments per time-of-day slot; undated appointments fall in the evening slot."""
    t = Tables.of(spark, source)
    h = F.hour("appt_datetime")
    slot = (F.when(h.between(0, 6), "12AM-6AM").when(h.between(7, 12), "7AM-12PM")
            .when(h.between(13, 18), "1PM-6PM").otherwise("7PM-12AM"))
    return (t.table("appointment", "appt_datetime").groupBy(slot.alias("daily_hour"))
            .agg(F.count(F.lit(1)).alias("patient_cnt"))
            .orderBy(F.col("patient_cnt").desc(), "daily_hour"))


TIME_SLOT_USAGE_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment)
SELECT CASE WHEN hour(appt_datetime) BETWEEN 0 AND 6 THEN '12AM-6AM'
            WHEN hour(appt_datetime) BETWEEN 7 AND 12 THEN '7AM-12PM'
            WHEN hour(appt_datetime) BETWEEN 13 AND 18 THEN '1PM-6PM' ELSE '7PM-12AM' END AS daily_hour,
       count(*)::BIGINT AS patient_cnt
FROM a GROUP BY 1
"""


def monthly_distinct_patients_approx(spark: SparkSession, source: Source, lg_k: int = 16) -> DataFrame:
    """Appointments (exact) and different patients (HyperLogLog sketch) per month.

    ``hll_sketch_agg`` keeps a compact, mergeable sketch per month and task, so only small sketches are
    shuffled instead of every (month, patient) pair. With ``lg_k`` = 16 the relative standard error is about
    0.4%, so a 2% error bound holds at about five standard errors for any number of patients.
    """
    t = Tables.of(spark, source)
    dated = t.table("appointment", "patient_id", "appt_datetime").where(
        F.col("appt_datetime").isNotNull() & F.col("patient_id").isNotNull())
    sketch = F.hll_sketch_agg("patient_id", lg_k)
    return (dated.groupBy(F.trunc(F.to_date("appt_datetime"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.hll_sketch_estimate(sketch).cast(T.DoubleType()).alias("distinct_patients"))
            .orderBy("month_start"))


# --- scorecard -----------------------------------------------------------------------------------------

def doctor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """One workload and outcome profile per doctor: appointments by outcome, patients, stays, orders.

    Every source contributes per-doctor partial rows of numbers to a single stacked, hash-aggregated
    shuffle on the doctor id rather than one join per table; names are attached by one final join.
    """
    t = Tables.of(spark, source)
    measures = ["appointments", "completed", "cancelled", "no_shows", "admissions", "prescriptions", "lab_orders"]
    zero = F.lit(0).cast(T.LongType())
    one = F.lit(1).cast(T.LongType())

    def part(df: DataFrame, doctor: str, patient=F.lit(None).cast(T.LongType()), **values) -> DataFrame:
        return df.select(F.col(doctor).alias("doctor_id"), patient.alias("_patient"),
                         *[values.get(m, zero).alias(m) for m in measures])

    status = F.col("status")
    stacked = (part(t.table("appointment", "doctor_id", "patient_id", "status"), "doctor_id",
                    patient=F.col("patient_id"), appointments=one,
                    completed=(status == "Completed").cast(T.LongType()),
                    cancelled=(status == "Cancelled").cast(T.LongType()),
                    no_shows=(status == "No-Show").cast(T.LongType()))
               .unionByName(part(t.admission, "doctor_id", admissions=one))
               .unionByName(part(t.prescription, "doctor_id", prescriptions=one))
               .unionByName(part(t.table("lab_result", "ordered_by"), "ordered_by", lab_orders=one)))
    agg = (stacked.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
           .agg(*[F.sum(m).alias(m) for m in measures], F.count_distinct("_patient").alias("distinct_patients")))
    return (people(t, "doctor", "doctor_name", "skip").join(agg, "doctor_id", "left").select(
        "doctor_id", "doctor_name", *[F.coalesce(F.col(m), zero).alias(m) for m in measures[:4]],
        F.coalesce(F.col("distinct_patients"), zero).alias("distinct_patients"),
        *[F.coalesce(F.col(m), zero).alias(m) for m in measures[4:]]))


DOCTOR_SCORECARD_SQL = """
WITH ap AS (SELECT doctor_id, count(*) AS n, count(*) FILTER (WHERE status = 'Completed') AS done,
                   count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
                   count(*) FILTER (WHERE status = 'No-Show') AS no_shows, count(DISTINCT patient_id) AS patients
            FROM (SELECT DISTINCT * FROM appointment) x GROUP BY 1),
ad AS (SELECT doctor_id, count(*) AS n FROM admission GROUP BY 1),
pr AS (SELECT doctor_id, count(*) AS n FROM prescription GROUP BY 1),
lo AS (SELECT ordered_by AS doctor_id, count(*) AS n FROM (SELECT DISTINCT * FROM lab_result) x GROUP BY 1)
SELECT d.doctor_id, concat_ws(' ', d.first_name, d.last_name) AS doctor_name, coalesce(ap.n, 0)::BIGINT AS appointments,
       coalesce(ap.done, 0)::BIGINT AS completed, coalesce(ap.cancelled, 0)::BIGINT AS cancelled,
       coalesce(ap.no_shows, 0)::BIGINT AS no_shows, coalesce(ap.patients, 0)::BIGINT AS distinct_patients,
       coalesce(ad.n, 0)::BIGINT AS admissions, coalesce(pr.n, 0)::BIGINT AS prescriptions,
       coalesce(lo.n, 0)::BIGINT AS lab_orders
FROM doctor d LEFT JOIN ap USING (doctor_id) LEFT JOIN ad USING (doctor_id) LEFT JOIN pr USING (doctor_id)
     LEFT JOIN lo USING (doctor_id)
"""


# --- hour of week --------------------------------------------------------------------------------------

def doctor_utilisation_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Appointments per doctor by weekday (1 = Monday ... 7 = Sunday) and hour, for rota planning.

    Dated appointments of doctors in the doctor table, copies once, any status; completed and no_shows count
    the statuses 'Completed' and 'No-Show' exactly. One row per doctor, weekday and hour with appointments.
    """
    t = Tables.of(spark, source)
    appts = t.table("appointment", "doctor_id", "appt_datetime", "status").where(
        F.col("doctor_id").isNotNull() & F.col("appt_datetime").isNotNull())
    weekday = ((F.dayofweek("appt_datetime") + 5) % 7 + 1).cast(T.IntegerType())
    per_slot = (appts.groupBy("doctor_id", weekday.alias("weekday"),
                              F.hour("appt_datetime").cast(T.IntegerType()).alias("hour"))
                .agg(F.count(F.lit(1)).alias("appointments"),
                     F.count_if(F.col("status") == "Completed").alias("completed"),
                     F.count_if(F.col("status") == "No-Show").alias("no_shows")))
    return per_slot.join(t.doctor.select("doctor_id"), "doctor_id", "left_semi")


DOCTOR_UTILISATION_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment WHERE doctor_id IS NOT NULL AND appt_datetime IS NOT NULL)
SELECT doctor_id, CAST(isodow(appt_datetime) AS INTEGER) AS weekday, CAST(hour(appt_datetime) AS INTEGER) AS hour,
       count(*)::BIGINT AS appointments, count(*) FILTER (WHERE status = 'Completed')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'No-Show')::BIGINT AS no_shows
FROM a WHERE doctor_id IN (SELECT doctor_id FROM doctor) GROUP BY 1, 2, 3
"""
