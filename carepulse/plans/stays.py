"""Inpatient reports: length of stay, current inpatients, readmissions, episodes, rooms and the bed census.

Sequence reports (readmissions, episodes) use the day-split operators of ``carepulse.operators.sequences``,
so a patient with a very long admission history does not fill one task. The census counts arrivals and
departures per ward and day and accumulates them, instead of expanding every stay into every day it spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import (add_months, as_date, date_lit, day_diff, elapsed_seconds, midnight,
                                       midnight_after)
from carepulse.operators.sequences import segment_positions, with_neighbor
from carepulse.plans.common import REPORT_DATE, people
from carepulse.sources.tables import Tables

Source = "str | Tables"
_ADMISSION_COLS = ["admission_id", "patient_id", "admit_date", "discharge_date", "doctor_id", "room_id",
                   "admit_reason", "status"]
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


# --- length of stay ------------------------------------------------------------------------------------

def length_of_stay_by_department(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Mean stay in fractional days per department of the admitting doctor; open stays end at ``as_of``.

    Exact elapsed seconds are summed as decimals per doctor first (no overflow, no rounding), then per
    department, and divided once.
    """
    t = Tables.of(spark, source)
    end = F.coalesce(F.col("discharge_date"), midnight(as_of))
    stay = elapsed_seconds(F.col("admit_date"), end)
    per_doctor = (t.admission.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id")
                  .agg(F.sum(stay).alias("_seconds"), F.count(stay).alias("_n")))
    per_dept = (per_doctor.join(t.doctor.select("doctor_id", "dept_id"), "doctor_id", "inner")
                .groupBy("dept_id").agg(F.sum("_seconds").alias("_seconds"), F.sum("_n").alias("_n")))
    avg = F.when(F.col("_n") > 0,
                 F.col("_seconds").cast(T.DoubleType()) / (F.col("_n") * F.lit(_SECONDS_PER_DAY)))
    return (t.department.select("dept_id", "name").join(per_dept, "dept_id", "inner")
            .select("dept_id", "name", avg.alias("avg_stay")).orderBy("dept_id"))


LENGTH_OF_STAY_BY_DEPARTMENT_SQL = """
WITH s AS (SELECT dp.dept_id, dp.name,
                  epoch_us(coalesce(a.discharge_date, TIMESTAMP '2025-11-15 00:00:00')) - epoch_us(a.admit_date) AS us
           FROM admission a JOIN doctor d ON d.doctor_id = a.doctor_id JOIN department dp ON dp.dept_id = d.dept_id)
SELECT dept_id, name, CAST(sum(us) AS DOUBLE) / count(us) / 86400000000.0 AS avg_stay FROM s GROUP BY 1, 2
"""


def length_of_stay_quantiles(spark: SparkSession, source: Source, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of closed stays per ward, in hours.

    ``percentile_approx`` keeps a mergeable quantile summary per ward and task, so no ward's stays are
    ever gathered in one place; a rank error of 1/``accuracy`` is far inside the allowed 2%.
    """
    t = Tables.of(spark, source)
    closed = t.admission.where(F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull()
                               & (F.col("discharge_date") >= F.col("admit_date")))
    hours = elapsed_seconds("admit_date", "discharge_date").cast(T.DoubleType()) / _SECONDS_PER_HOUR
    with_ward = closed.select("room_id", hours.alias("_h")).join(t.room.select("room_id", "ward"), "room_id", "left")
    q = F.percentile_approx("_h", [0.5, 0.9], accuracy)
    return (with_ward.groupBy("ward").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("ward", "stays", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"))
            .orderBy("ward"))


# --- current inpatients --------------------------------------------------------------------------------

def recent_inpatients(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 3) -> DataFrame:
    """Stays with status 'Admitted' begun ``months`` months before ``as_of`` or later, with days so far."""
    t = Tables.of(spark, source)
    since = midnight(add_months(as_of, -months))
    stays = t.admission.where((F.col("status") == "Admitted") & (F.col("admit_date") >= since))
    return stays.select(*_ADMISSION_COLS, day_diff(F.lit(as_date(as_of)), "admit_date").alias("days_admitted"))


RECENT_INPATIENTS_SQL = """
SELECT *, CAST(DATE '2025-11-15' - CAST(admit_date AS DATE) AS INTEGER) AS days_admitted FROM admission
WHERE status = 'Admitted' AND admit_date >= TIMESTAMP '2025-08-15 00:00:00'
"""


def open_stays(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 3) -> DataFrame:
    """Stays without a discharge, admitted in the ``months`` months up to ``as_of``, with room and ward."""
    t = Tables.of(spark, source)
    stays = t.admission.where(F.col("discharge_date").isNull()
                              & (F.col("admit_date") >= midnight(add_months(as_of, -months)))
                              & (F.col("admit_date") < midnight_after(as_of)))
    rooms = t.room.select("room_id", "room_number", "ward")
    return (stays.join(rooms, "room_id", "left")
            .select(*_ADMISSION_COLS, "room_number", "ward",
                    day_diff(F.lit(as_date(as_of)), "admit_date").alias("days_admitted")))


OPEN_STAYS_SQL = """
SELECT a.*, r.room_number, r.ward, CAST(DATE '2025-11-15' - CAST(a.admit_date AS DATE) AS INTEGER) AS days_admitted
FROM admission a LEFT JOIN room r ON r.room_id = a.room_id
WHERE a.discharge_date IS NULL AND a.admit_date >= TIMESTAMP '2025-08-15 00:00:00'
  AND a.admit_date < TIMESTAMP '2025-11-16 00:00:00'
"""


# --- readmissions --------------------------------------------------------------------------------------

def _readmission_rows(t: Tables, stays: DataFrame, keep) -> DataFrame:
    seq = with_neighbor(stays, "patient_id", "admit_date", "admission_id", ["admit_date"], "next", "next_")
    gap = F.datediff(F.to_date("next_admit_date"), F.to_date("discharge_date"))
    rows = (seq.where(F.col("next_exists") & F.col("discharge_date").isNotNull())
            .withColumn("_gap", gap).where(keep(F.col("_gap"))))
    return (rows.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("patient_id", "patient_name", F.to_date("admit_date").alias("admit_date"),
                    F.to_date("discharge_date").alias("discharge_date"),
                    F.to_date("next_admit_date").alias("next_admit_date"),
                    F.col("_gap").cast(T.IntegerType()).alias("gaps_between_next_admit")))


def readmissions_30_days(spark: SparkSession, source: Source, under_days: int = 30) -> DataFrame:
    """Closed stays whose next closed stay of the same patient starts under ``under_days`` days later.

    Open stays are removed before the next stay is found, so an ongoing readmission is not seen; negative
    gaps (overlapping stays) pass.
    """
    t = Tables.of(spark, source)
    closed = t.admission.dropna(subset=["patient_id", "admit_date", "discharge_date"])
    return _readmission_rows(t, closed, lambda g: g < under_days)


READMISSIONS_30_DAYS_SQL = """
WITH s AS (SELECT patient_id, admit_date, discharge_date,
                  lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date NULLS LAST, admission_id) AS nxt
           FROM admission WHERE discharge_date IS NOT NULL)
SELECT s.patient_id, p.first_name || ' ' || p.last_name AS patient_name, CAST(s.admit_date AS DATE) AS admit_date,
       CAST(s.discharge_date AS DATE) AS discharge_date, CAST(s.nxt AS DATE) AS next_admit_date,
       CAST(CAST(s.nxt AS DATE) - CAST(s.discharge_date AS DATE) AS INTEGER) AS gaps_between_next_admit
FROM s JOIN patient p USING (patient_id)
WHERE s.nxt IS NOT NULL AND CAST(s.nxt AS DATE) - CAST(s.discharge_date AS DATE) < 30
"""


def readmissions_inclusive(spark: SparkSession, source: Source, max_days: int = 30) -> DataFrame:
    """Stays followed by the patient's next stay, open or closed, 0 to ``max_days`` days after discharge."""
    t = Tables.of(spark, source)
    stays = t.admission.dropna(subset=["patient_id", "admit_date"])
    return _readmission_rows(t, stays, lambda g: g.between(0, max_days))


READMISSIONS_INCLUSIVE_SQL = """
WITH s AS (SELECT patient_id, admit_date, discharge_date,
                  lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id) AS nxt
           FROM admission WHERE admit_date IS NOT NULL)
SELECT s.patient_id, p.first_name || ' ' || p.last_name AS patient_name, CAST(s.admit_date AS DATE) AS admit_date,
       CAST(s.discharge_date AS DATE) AS discharge_date, CAST(s.nxt AS DATE) AS next_admit_date,
       CAST(CAST(s.nxt AS DATE) - CAST(s.discharge_date AS DATE) AS INTEGER) AS gaps_between_next_admit
FROM s JOIN patient p USING (patient_id)
WHERE s.nxt IS NOT NULL AND s.discharge_date IS NOT NULL
  AND CAST(s.nxt AS DATE) - CAST(s.discharge_date AS DATE) BETWEEN 0 AND 30
"""


def care_episodes(spark: SparkSession, source: Source, within_days: int = 30) -> DataFrame:
    """Chain each patient's stays into care episodes.

    A stay continues the episode of the stay before it when that stay was discharged and the new stay starts
    at most ``within_days`` calendar days after the discharge date (overlaps included); otherwise it opens
    a new episode. ``episode_id`` is the first stay's admission id, ``stay_seq`` the position in the episode.
    """
    t = Tables.of(spark, source)
    stays = t.admission.where(F.col("patient_id").isNotNull() & F.col("admit_date").isNotNull()).select(
        "admission_id", "patient_id", "admit_date", "discharge_date")
    seq = with_neighbor(stays, "patient_id", "admit_date", "admission_id", ["discharge_date"], "previous", "prev_",
                        keep_day=True)
    continues = (F.col("prev_exists") & F.col("prev_discharge_date").isNotNull()
                 & (F.datediff(F.to_date("admit_date"), F.to_date("prev_discharge_date")) <= within_days))
    flagged = seq.withColumn("_starts", ~continues)
    out = segment_positions(flagged, "patient_id", "admit_date", "admission_id", "_starts",
                            segment_col="episode_id", position_col="stay_seq")
    return out.select("admission_id", "patient_id", "episode_id", "stay_seq")


CARE_EPISODES_SQL = """
WITH s AS (SELECT admission_id, patient_id, admit_date,
                  lag(discharge_date) OVER w AS prev_dis, row_number() OVER w AS rn
           FROM admission WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL
           WINDOW w AS (PARTITION BY patient_id ORDER BY admit_date, admission_id)),
f AS (SELECT *, CASE WHEN rn > 1 AND prev_dis IS NOT NULL
                      AND CAST(admit_date AS DATE) - CAST(prev_dis AS DATE) <= 30 THEN 0 ELSE 1 END AS starts FROM s),
g AS (SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM f)
SELECT admission_id, patient_id,
       first_value(admission_id) OVER (PARTITION BY patient_id, ep ORDER BY admit_date, admission_id) AS episode_id,
       CAST(row_number() OVER (PARTITION BY patient_id, ep ORDER BY admit_date, admission_id) AS INTEGER) AS stay_seq
FROM g
"""


# --- rooms ---------------------------------------------------------------------------------------------

def _admitted_per_room(t: Tables) -> DataFrame:
    return (t.admission.where((F.col("status") == "Admitted") & F.col("room_id").isNotNull())
            .groupBy("room_id").agg(F.count(F.lit(1)).alias("admitted_bed")))


def room_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Stays with status 'Admitted' per room, for rooms with at least one (no date test, no cap)."""
    t = Tables.of(spark, source)
    return (t.room.select("ward", "room_id").join(_admitted_per_room(t), "room_id", "inner")
            .select("ward", "room_id", "admitted_bed"))


ROOM_OCCUPANCY_SQL = """
SELECT r.ward, r.room_id, count(*)::BIGINT AS admitted_bed FROM room r JOIN admission a ON a.room_id = r.room_id
WHERE a.status = 'Admitted' GROUP BY 1, 2
"""


def occupancy_total(spark: SparkSession, source: Source) -> DataFrame:
    """Rooms with at least one admitted stay, and admitted stays in rooms, in one row."""
    occupied = room_occupancy(spark, source)
    return occupied.agg(F.count(F.lit(1)).alias("occupied_rooms"),
                        F.coalesce(F.sum("admitted_bed"), F.lit(0)).cast(T.LongType()).alias("occupied_beds"))


OCCUPANCY_TOTAL_SQL = f"""
SELECT count(*)::BIGINT AS occupied_rooms, coalesce(sum(admitted_bed), 0)::BIGINT AS occupied_beds
FROM ({ROOM_OCCUPANCY_SQL}) o
"""


def icu_free_beds_total(spark: SparkSession, source: Source, ward: str = "ICU") -> DataFrame:
    """Spare beds summed over partly occupied rooms of one ward; empty rooms are left out.

    Only rooms holding at least one admitted stay take part, and only positive spare counts are added;
    the single row is null when no room qualifies.
    """
    t = Tables.of(spark, source)
    rooms = t.room.where(F.col("ward") == F.lit(ward)).select("room_id", "bed_count")
    spare = (rooms.join(_admitted_per_room(t), "room_id", "inner")
             .select((F.col("bed_count") - F.col("admitted_bed")).alias("_spare")))
    return spare.where(F.col("_spare") > 0).agg(F.sum("_spare").cast(T.LongType()).alias("beds_available"))


ICU_FREE_BEDS_TOTAL_SQL = """
WITH o AS (SELECT r.room_id, r.bed_count - count(*) AS spare FROM room r JOIN admission a ON a.room_id = r.room_id
           WHERE r.ward = 'ICU' AND a.status = 'Admitted' GROUP BY r.room_id, r.bed_count)
SELECT sum(spare)::BIGINT AS beds_available FROM o WHERE spare > 0
"""


def free_beds_by_room(spark: SparkSession, source: Source, ward: str = "ICU") -> DataFrame:
    """Spare beds in every room of one ward, empty rooms included, overfull rooms floored at zero."""
    t = Tables.of(spark, source)
    rooms = t.room.where(F.col("ward") == F.lit(ward)).select("ward", "room_id", "bed_count")
    admitted = F.coalesce(F.col("admitted_bed"), F.lit(0)).cast(T.LongType())
    return (rooms.join(_admitted_per_room(t), "room_id", "left")
            .select("ward", "room_id", "bed_count", admitted.alias("admitted_bed"),
                    F.when(F.col("bed_count").isNotNull(), F.greatest(F.col("bed_count") - admitted, F.lit(0)))
                    .cast(T.LongType()).alias("bed_available")))


FREE_BEDS_BY_ROOM_SQL = """
WITH o AS (SELECT room_id, count(*) AS n FROM admission WHERE status = 'Admitted' GROUP BY 1)
SELECT r.ward, r.room_id, r.bed_count, coalesce(o.n, 0)::BIGINT AS admitted_bed,
       CASE WHEN r.bed_count IS NULL THEN NULL
            ELSE greatest(r.bed_count - coalesce(o.n, 0), 0) END::BIGINT AS bed_available
FROM room r LEFT JOIN o USING (room_id) WHERE r.ward = 'ICU'
"""


def room_idle_time(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Latest discharge per room among 'Discharged' stays, and the days since as text ('12 days')."""
    t = Tables.of(spark, source)
    last = (t.admission.where(F.col("status") == "Discharged").groupBy("room_id")
            .agg(F.max("discharge_date").alias("last_discharge")))
    days = day_diff(F.lit(as_date(as_of)), "last_discharge")
    return last.select("room_id", "last_discharge",
                       F.concat(days.cast(T.StringType()), F.lit(" days")).alias("room_empty"))


ROOM_IDLE_TIME_SQL = """
WITH l AS (SELECT room_id, max(discharge_date) AS last_discharge FROM admission WHERE status = 'Discharged' GROUP BY 1)
SELECT room_id, last_discharge,
       CAST(DATE '2025-11-15' - CAST(last_discharge AS DATE) AS VARCHAR) || ' days' AS room_empty FROM l
"""


# --- census --------------------------------------------------------------------------------------------

def daily_ward_census(spark: SparkSession, source: Source, start=dt.date(2025, 1, 1),
                      end=REPORT_DATE) -> DataFrame:
    """Inpatients present at midnight per ward and day from ``start`` through ``end``, with the ward's beds.

    A stay is present on day D when it was admitted at or before D 00:00 and not yet discharged at D 00:00.
    Each stay becomes at most two events (+1 on its first census day, -1 after its last), events are summed
    per ward and day, and a running sum over each ward's calendar gives the census. The work grows with
    the number of stays and wards x days, not with the total length of all stays.
    """
    t = Tables.of(spark, source)
    first_day, last_day = as_date(start), as_date(end)
    admit, dis = F.col("admit_date"), F.col("discharge_date")
    admit_day = F.to_date(admit)
    first = F.when(admit == admit_day.cast(T.TimestampNTZType()), admit_day).otherwise(F.date_add(admit_day, 1))
    dis_day = F.to_date(dis)
    last = F.when(dis.isNull(), F.lit(last_day)).when(dis == dis_day.cast(T.TimestampNTZType()),
                                                      F.date_sub(dis_day, 1)).otherwise(dis_day)
    stays = (t.admission.where(admit.isNotNull())
             .select("room_id", F.greatest(first, F.lit(first_day)).alias("_from"),
                     F.least(last, F.lit(last_day)).alias("_to"))
             .where(F.col("_from") <= F.col("_to"))
             .join(t.room.select("room_id", "ward"), "room_id", "left"))
    events = (stays.select("ward", F.col("_from").alias("census_date"), F.lit(1).alias("_d"))
              .unionByName(stays.where(F.col("_to") < F.lit(last_day))
                           .select("ward", F.date_add("_to", 1).alias("census_date"), F.lit(-1).alias("_d")))
              .groupBy("ward", "census_date").agg(F.sum("_d").alias("_d")))
    calendar = (events.select("ward").distinct()
                .select("ward", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("census_date")))
    w = Window.partitionBy("ward").orderBy("census_date").rowsBetween(Window.unboundedPreceding, 0)
    calendar = calendar.select(F.col("ward").alias("_ward"), F.col("census_date").alias("_date"))
    on = F.col("_ward").eqNullSafe(F.col("ward")) & (F.col("_date") == F.col("census_date"))
    census = (calendar.join(events, on, "left")
              .select(F.col("_ward").alias("ward"), F.col("_date").alias("census_date"), F.col("_d"))
              .select("ward", "census_date", F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(w).alias("inpatients"))
              .where(F.col("inpatients") > 0))
    beds = t.room.where(F.col("ward").isNotNull()).groupBy("ward").agg(F.sum("bed_count").alias("beds"))
    return (census.join(beds, "ward", "left")
            .select("census_date", "ward", F.col("inpatients").cast(T.LongType()).alias("inpatients"),
                    F.col("beds").cast(T.LongType()).alias("beds"))
            .orderBy("census_date", "ward"))


DAILY_WARD_CENSUS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS census_date
              FROM generate_series(DATE '2025-01-01', DATE '2025-11-15', INTERVAL 1 DAY) g(d)),
s AS (SELECT a.admit_date, a.discharge_date, r.ward FROM admission a LEFT JOIN room r ON r.room_id = a.room_id
      WHERE a.admit_date IS NOT NULL),
c AS (SELECT days.census_date, s.ward, count(*) AS inpatients FROM days JOIN s
        ON s.admit_date <= CAST(days.census_date AS TIMESTAMP)
       AND (s.discharge_date IS NULL OR s.discharge_date > CAST(days.census_date AS TIMESTAMP))
      GROUP BY 1, 2),
b AS (SELECT ward, sum(bed_count) AS beds FROM room WHERE ward IS NOT NULL GROUP BY 1)
SELECT c.census_date, c.ward, c.inpatients::BIGINT AS inpatients, b.beds::BIGINT AS beds FROM c LEFT JOIN b USING (ward)
"""


def bed_occupancy_rate(spark: SparkSession, source: Source, start=dt.date(2025, 1, 1),
                       end=REPORT_DATE) -> DataFrame:
    """Share of a ward's beds occupied at midnight, per ward and day, from the ward census.

    Every ward has a row for every day, also without inpatients. occupancy_rate = inpatients / beds; null when the
    ward's bed count is unknown or zero. Stays without a known ward are left out, since they have no beds to fill.
    """
    days = F.explode(F.sequence(date_lit(start), date_lit(end))).alias("census_date")
    wards = (Tables.of(spark, source).room.where(F.col("ward").isNotNull()).groupBy("ward")
             .agg(F.sum("bed_count").cast(T.LongType()).alias("beds")).select("ward", "beds", days))
    present = daily_ward_census(spark, source, start, end).select("ward", "census_date", "inpatients")
    census = wards.join(present, ["ward", "census_date"], "left").withColumn(
        "inpatients", F.coalesce("inpatients", F.lit(0).cast(T.LongType())))
    rate = F.when(F.col("beds") > 0, F.col("inpatients").cast(T.DoubleType()) / F.col("beds"))
    return census.select("census_date", "ward", "inpatients", "beds", rate.alias("occupancy_rate"))


BED_OCCUPANCY_RATE_SQL = f"""
SELECT census_date, ward, coalesce(inpatients, 0) AS inpatients, w.beds,
       CASE WHEN w.beds > 0 THEN CAST(coalesce(inpatients, 0) AS DOUBLE) / w.beds END AS occupancy_rate
FROM (SELECT ward, sum(bed_count)::BIGINT AS beds FROM room WHERE ward IS NOT NULL GROUP BY 1) w
CROSS JOIN (SELECT CAST(d AS DATE) AS census_date
            FROM generate_series(DATE '2025-01-01', DATE '2025-11-15', INTERVAL 1 DAY) g(d)) days
LEFT JOIN ({DAILY_WARD_CENSUS_SQL}) c USING (ward, census_date)
"""
