"""Jobs whose result is checked by a law, a brute-force computation or held-out accuracy."""

import datetime as dt
import math
import os
import random

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import tables
from oracle import compare

from carepulse.operators.sequences import running_totals, segment_positions, with_neighbor
from carepulse.plans import models, patients, scheduling, stays
from carepulse.sources.ingest import INGEST_CLINICAL_EXTRACT_SQL, ingest_clinical_extract, ingested_tables, latest_run
from carepulse.sources.schema import schema_of
from carepulse.sources.tables import Tables
from carepulse.streaming import feeds


# --- ingestion -----------------------------------------------------------------------------------------

def test_ingest_counts_law_and_rerun(spark, odd, scratch_dir):
    first = ingest_clinical_extract(spark, odd, scratch_dir)
    compare(first, odd, INGEST_CLINICAL_EXTRACT_SQL)
    first_run = latest_run(spark, scratch_dir)
    again = sorted(tuple(r) for r in ingest_clinical_extract(spark, odd, scratch_dir).collect())
    assert again == sorted(tuple(r) for r in first.collect())
    assert latest_run(spark, scratch_dir) != first_run
    loaded_tables = ingested_tables(spark, scratch_dir)
    for name, read, loaded, quarantined in again:
        distinct = duckdb.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/{name}.parquet')").fetchone()[0]
        assert read == loaded + quarantined + (read - distinct)
        assert loaded_tables.raw(name).count() == loaded


def test_reports_on_ingested_tables_match_raw_extract(spark, odd, scratch_dir):
    ingest_clinical_extract(spark, odd, scratch_dir)
    clean = ingested_tables(spark, scratch_dir)
    assert "Aggregate" not in clean.table("appointment", "doctor_id")._jdf.queryExecution().optimizedPlan().toString()
    for report in (scheduling.busiest_doctors, scheduling.doctor_scorecard, patients.patient_summary,
                   stays.readmissions_30_days):
        assert sorted(map(tuple, report(spark, clean).collect())) == sorted(map(tuple, report(spark, odd).collect()))


def test_stopped_run_is_never_read(spark, odd, scratch_dir):
    ingest_clinical_extract(spark, odd, scratch_dir)
    done = latest_run(spark, scratch_dir)
    # A run folder without its completion marker stands for a run that stopped half-way.
    spark.range(1).write.parquet(f"{scratch_dir}/run-99991231T000000000000-deadbeef/tables/department.parquet")
    assert latest_run(spark, scratch_dir) == done


def test_ingest_quarantines_null_and_repeated_keys(spark, scratch_dir):
    source = os.path.join(scratch_dir, "extract")
    out = os.path.join(scratch_dir, "out")
    # Made-up department rows: a copy, a key shared by two different rows, and a null key.
    dept = [(1, "A", "G", None), (1, "A", "G", None), (2, "B", "1", None), (2, "C", "1", None), (None, "D", "2", None),
            (3, "E", "3", None)]
    spark.createDataFrame(dept, schema_of("department")).coalesce(1).write.parquet(f"{source}/department.parquet")
    for name in ("doctor", "patient", "room", "appointment", "admission", "treatment", "prescription", "lab_test",
                 "lab_result", "invoice", "invoice_line"):
        spark.createDataFrame([], schema_of(name)).write.parquet(f"{source}/{name}.parquet")
    report = {r[0]: tuple(r[1:]) for r in ingest_clinical_extract(spark, source, out).collect()}
    assert report["department"] == (6, 2, 3)
    assert sorted(r[0] for r in ingested_tables(spark, out).raw("department").collect()) == [1, 3]
    assert report["doctor"] == (0, 0, 0)


# --- streams -------------------------------------------------------------------------------------------

def _write_parts(spark, df, folder, parts):
    """Split a table into ``parts`` files written in order, as a feed would deliver them."""
    ordered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_appointment_stream_survives_restart_and_copies(spark, sf001, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    raw = Tables(spark, sf001).raw("appointment")
    first_half = raw.where(F.col("appointment_id") % 2 == 0)
    _write_parts(spark, first_half, f"{feed_dir}/appointment.parquet", 3)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    feeds.appointment_feed_daily_counts(spark, feed_dir, out, ck, max_files_per_trigger=1)
    # Later files repeat rows already seen and deliver the rest, in several batches after a restart.
    _write_parts(spark, raw, f"{feed_dir}/appointment.parquet", 4)
    result = feeds.appointment_feed_daily_counts(spark, feed_dir, out, ck, max_files_per_trigger=1)
    compare(result, sf001, feeds.APPOINTMENT_FEED_DAILY_COUNTS_SQL)


def test_lab_stream_keeps_latest_across_batches(spark, odd, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    raw = Tables(spark, odd).raw("lab_result")
    _write_parts(spark, raw, f"{feed_dir}/lab_result.parquet", 5)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    feeds.lab_result_latest_stream(spark, feed_dir, out, ck, max_files_per_trigger=2)
    _write_parts(spark, raw.where(F.col("lab_result_id") % 3 == 0), f"{feed_dir}/lab_result.parquet", 2)
    result = feeds.lab_result_latest_stream(spark, feed_dir, out, ck, max_files_per_trigger=1)
    compare(result, odd, feeds.LAB_RESULT_LATEST_STREAM_SQL)


# --- linkage -------------------------------------------------------------------------------------------

def _norm(s):
    return None if s is None else " ".join(s.split()).lower()


def _brute_force_groups(people):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for pid, first, last, dob, email in people:
        if dob is None:
            continue
        keys = []
        if first is not None and last is not None:
            keys.append(("n", dob, _norm(first), _norm(last)))
        if email is not None:
            keys.append(("e", dob, _norm(email)))
        for k in keys:
            if k in owner:
                parent[find(pid)] = find(owner[k])
            else:
                owner[k] = pid
                find(pid)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {p: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g}


def test_linkage_matches_union_find(spark, odd):
    people = duckdb.execute(
        f"SELECT patient_id, first_name, last_name, dob, email FROM '{odd}/patient.parquet'").fetchall()
    got = {r[0]: (r[1], r[2]) for r in patients.patient_record_linkage(spark, odd).collect()}
    assert got == _brute_force_groups(people)


def test_linkage_chains_through_email_and_name(spark):
    dob = dt.date(1980, 5, 1)
    # Made-up registrations: 1-2 share a name (case and spaces differ), 2-3 share an e-mail, 4 has no birth date.
    pats = [{"patient_id": 1, "first_name": "Ann", "last_name": "Lee", "dob": dob, "email": "a@x"},
            {"patient_id": 2, "first_name": " ann ", "last_name": "LEE", "dob": dob, "email": "b@x"},
            {"patient_id": 3, "first_name": "Jo", "last_name": "Kim", "dob": dob, "email": "B@X "},
            {"patient_id": 4, "first_name": "Ann", "last_name": "Lee", "dob": None, "email": "a@x"}]
    got = sorted(tuple(r) for r in patients.patient_record_linkage(spark, tables(spark, patient=pats)).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


# --- approximate answers -------------------------------------------------------------------------------

def test_distinct_patients_per_month_within_two_percent(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in scheduling.monthly_distinct_patients_approx(spark, sf001).collect()}
    exact = duckdb.execute(
        f"SELECT CAST(date_trunc('month', appt_datetime) AS DATE), count(*), count(DISTINCT patient_id) FROM "
        f"(SELECT DISTINCT * FROM '{sf001}/appointment.parquet') "
        f"WHERE appt_datetime IS NOT NULL AND patient_id IS NOT NULL "
        f"GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for month, n, d in exact:
        assert got[month][0] == n
        assert abs(got[month][1] - d) <= 0.02 * d


def test_stay_quantiles_within_two_percent(spark, odd):
    got = {r[0]: tuple(r[1:]) for r in stays.length_of_stay_quantiles(spark, odd).collect()}
    lengths = duckdb.execute(
        f"SELECT r.ward, (epoch_us(a.discharge_date) - epoch_us(a.admit_date)) / 3600000000.0 "
        f"FROM '{odd}/admission.parquet' a "
        f"LEFT JOIN '{odd}/room.parquet' r ON r.room_id = a.room_id "
        f"WHERE a.admit_date IS NOT NULL AND a.discharge_date IS NOT NULL "
        f"AND a.discharge_date >= a.admit_date").fetchall()
    by_ward = {}
    for ward, h in lengths:
        by_ward.setdefault(ward, []).append(h)
    assert set(got) == set(by_ward)
    for ward, values in by_ward.items():
        values.sort()
        n, med, p90 = got[ward]
        assert n == len(values)
        for q, approx in ((0.5, med), (0.9, p90)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(approx - exact) <= 0.02 * abs(exact) + 1e-9


# --- sequence operators on a hot key -------------------------------------------------------------------

def test_day_split_sequences_match_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 50)
        day = rng.randint(0, 40)
        rows.append((i, key, dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=rng.randint(0, 3) * 30),
                     rng.random() < 0.2))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, s boolean")
    w = Window.partitionBy("k").orderBy("t", "id")
    expected_next = {r[0]: r[1] for r in df.select("id", F.lead("id").over(w)).collect()}
    got_next = {r[0]: r[1] for r in with_neighbor(df, "k", "t", "id", ["id"], "next").select("id", "next_id").collect()}
    assert got_next == expected_next
    expected_sum = {r[0]: r[1] for r in df.select("id", F.sum(F.col("s").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).collect()}
    got_sum = {r[0]: r[1] for r in running_totals(df, "k", "t", "id", {"c": F.col("s").cast("int")}).collect()
               for r in [(r["id"], r["c"])]}
    assert got_sum == expected_sum
    starts = df.withColumn("s", F.col("s") | (F.row_number().over(w) == 1))
    seg = {r[0]: (r[1], r[2]) for r in segment_positions(starts, "k", "t", "id", "s", "seg", "pos")
           .select("id", "seg", "pos").collect()}
    ordered = sorted(starts.collect(), key=lambda r: (r["k"], r["t"], r["id"]))
    current, pos = None, 0
    for r in ordered:
        if r["s"]:
            current, pos = r["id"], 0
        pos += 1
        assert seg[r["id"]] == (current, pos)


# --- models --------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_no_show_model_ranks_held_out_appointments(spark, sf01):
    scores = models.no_show_model(spark, sf01)
    labels = Tables(spark, sf01).appointment.select(
        "appointment_id", (F.col("status") == "No-Show").cast("double").alias("label"))
    scored = scores.join(labels, "appointment_id")
    assert scores.count() == scored.count()
    assert scored.where("no_show_probability < 0 OR no_show_probability > 1").count() == 0
    assert scored.where("label = 1").count() >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="no_show_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.60


def test_readmission_model_beats_chance_on_later_stays(spark, sf01):
    scored = models.readmission_risk_model(spark, sf01)
    held_out = (scored.where(~F.col("in_training") & F.col("readmitted_30d").isNotNull())
                .withColumn("label", F.col("readmitted_30d").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="readmission_probability", labelCol="label").evaluate(held_out)
    assert auc > 0.55
    discharged = Tables(spark, sf01).admission.where(
        "discharge_date IS NOT NULL AND patient_id IS NOT NULL AND admit_date IS NOT NULL")
    assert scored.count() == discharged.count()


# --- invariants ----------------------------------------------------------------------------------------

def test_count_laws(spark, sf001):
    t = Tables(spark, sf001)
    assert patients.patient_age_groups(spark, t).agg(F.sum("patient_count")).first()[0] == t.patient.count()
    assert scheduling.time_slot_usage(spark, t).agg(F.sum("patient_cnt")).first()[0] == t.appointment.count()
    firsts = t.raw("appointment").select("patient_id", "appt_datetime").where("appt_datetime IS NOT NULL").select(
        "patient_id").unionByName(t.admission.where("admit_date IS NOT NULL").select("patient_id"))
    assert (patients.new_patients_by_month(spark, t).agg(F.sum("new_patients")).first()[0]
            == firsts.where("patient_id IS NOT NULL").distinct().count())
    assert scheduling.zero_appointment_doctor_years(spark, t).count() == 0


def test_results_do_not_depend_on_time_zone_or_partitions(spark, sf001):
    before = sorted(tuple(r) for r in stays.length_of_stay_by_department(spark, sf001).collect())
    zone, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(tuple(r) for r in stays.length_of_stay_by_department(spark, sf001).collect())
        episodes = stays.care_episodes(spark, sf001)
        compare(episodes, sf001, stays.CARE_EPISODES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after
