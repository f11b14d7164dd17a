"""Booking history, person records, forecasts and research outputs, on small rows made up for the tests."""

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from builders import TS, D, frame, tables
from carepulse.plans.forecast import appointment_forecast
from carepulse.plans.master import patient_master
from carepulse.plans.research import SECRET_SETTING, research_stays, treatment_combinations
from carepulse.sources.tables import Tables
from carepulse.streaming.history import appointment_history
from carepulse.streaming.upserts import BATCHES_PER_WHOLE, current_rows, upsert


def test_late_and_repeated_changes_after_a_restart(spark, scratch_dir):
    feed, out, ck = (os.path.join(scratch_dir, x) for x in ("feed", "out", "ck"))

    def deliver(night, *changes):
        rows = [{"change_id": c, "delivery_no": night, "change_type": kind, "appointment_id": a, "changed_at": at}
                for c, kind, a, at in changes]
        frame(spark, "appointment_change", rows).coalesce(1).write.mode("append").parquet(f"{feed}/appointment_change.parquet")
        return {r.change_id: (r.valid_to, r.is_current) for r in appointment_history(spark, feed, out, ck).collect()}

    one, two, three = TS("2025-01-01 08:00"), TS("2025-01-02 08:00"), TS("2025-01-03 08:00")
    first = deliver(1, (1, "insert", 7, one), (3, "delete", 7, three), (4, "insert", 8, one), (5, "insert", None, one))
    assert first == {1: (three, False), 4: (None, True)}
    late = deliver(2, (2, "update", 7, two), (4, "insert", 8, one))
    assert late == {1: (two, False), 2: (three, False), 4: (None, True)}


def test_upsert_writes_only_its_keys(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, v string")

    schema = rows((1, "a")).schema
    assert current_rows(spark, scratch_dir, schema, ["k"]).count() == 0
    upsert(rows((1, "a"), (2, "b")), scratch_dir, 0, ["k"])
    upsert(rows((2, "c")), scratch_dir, 1, ["k"])
    second = [f for f in os.listdir(scratch_dir) if f.startswith("changes-000000000001-")]
    assert spark.read.parquet(f"{scratch_dir}/{second[0]}").count() == 1
    upsert(rows((3, "d")), scratch_dir, BATCHES_PER_WHOLE - 1, ["k"])
    assert any(f.startswith("whole-") for f in os.listdir(scratch_dir))
    assert sorted(map(tuple, current_rows(spark, scratch_dir, schema, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_person_record_takes_last_known_details(spark, scratch_dir):
    born = D("1980-02-03")
    t = tables(spark, patient=[
        {"patient_id": 2, "first_name": "Ann", "last_name": "Lee", "dob": born, "email": "a@x.org", "phone": "1"},
        {"patient_id": 5, "first_name": " ann", "last_name": "LEE", "dob": born, "email": "b@x.org"},
        {"patient_id": 9, "first_name": "Ann", "last_name": "Roe", "dob": born, "email": "B@x.org"},
        {"patient_id": 4, "first_name": "Bo"}],
        appointment=[{"appointment_id": 1, "patient_id": 9}, {"appointment_id": 1, "patient_id": 9},
                     {"appointment_id": 2, "patient_id": 2}, {"appointment_id": 3, "patient_id": 77}])
    people = {r.person_id: r for r in patient_master(spark, t, scratch_dir).collect()}
    assert set(people) == {2, 4}
    ann = people[2]
    assert (ann.registrations, ann.last_name, ann.phone, ann.appointments, ann.admissions) == (3, "Roe", "1", 2, 0)


def test_combinations_match_counting_every_set(spark):
    stays = {i: {c for j, c in enumerate("ABCDE") if (i * 7 + j * 3) % (j + 2) == 0} for i in range(40)}
    t = tables(spark, treatment=[{"treatment_id": i * 10 + n, "admission_id": i, "treatment_code": c}
                                 for i, codes in stays.items() for n, c in enumerate([*codes, *codes])])
    held = [codes for codes in stays.values() if codes]
    expected = {}
    for size in range(2, 6):
        for codes in itertools.combinations("ABCDE", size):
            n = sum(set(codes) <= s for s in held)
            if n >= 5:
                expected[",".join(codes)] = n
    assert expected
    assert {r.codes: r.stays for r in treatment_combinations(spark, t).collect()} == expected
    assert treatment_combinations(spark, tables(spark)).count() == 0


def test_research_stays_hide_rare_patients(spark):
    patients = [{"patient_id": i, "dob": D(f"198{i}-05-05"), "gender": " female"} for i in range(5)]
    t = tables(spark, patient=[*patients, {"patient_id": 8, "dob": D("1950-01-01"), "gender": "M"}],
               admission=[{"admission_id": i, "patient_id": i % 10, "admit_date": TS("2025-01-01 10:00") + dt.timedelta(days=i)}
                          for i in (0, 1, 2, 3, 4, 8, 10)])
    spark.conf.set(SECRET_SETTING, "made up for this test")
    try:
        rows, again = research_stays(spark, t).collect(), research_stays(spark, t).collect()
    finally:
        spark.conf.unset(SECRET_SETTING)
    assert len(rows) == 6 and len({r.pseudonym for r in rows}) == 5
    assert {(r.birth_decade, r.gender) for r in rows} == {(1980, "F")}
    assert sorted(r.days_since_first for r in rows) == [0, 0, 0, 0, 0, 10]
    assert {r.pseudonym for r in rows} == {r.pseudonym for r in again}
    assert {r.pseudonym for r in rows}.isdisjoint(r.pseudonym for r in research_stays(spark, t).collect())


def test_forecast_beats_repeating_the_last_weeks(spark, sf001):
    t = Tables(spark, sf001)
    forecast = appointment_forecast(spark, t)
    assert forecast.count() == t.department.count() * 28
    visits = (t.table("appointment", "doctor_id", "appt_datetime").join(t.doctor, "doctor_id")
              .groupBy("dept_id", F.to_date("appt_datetime").alias("day")).count())
    actual, before = visits.toDF("dept_id", "visit_date", "n"), visits.select("dept_id", F.date_add("day", 28).alias("visit_date"), F.col("count").alias("old"))
    joined = forecast.join(actual, ["dept_id", "visit_date"], "left").join(before, ["dept_id", "visit_date"], "left").fillna(0)
    ours, naive = joined.agg(F.avg((F.col("forecast") - F.col("n")) ** 2), F.avg((F.col("old") - F.col("n")) ** 2)).first()
    assert ours <= 0.8 * naive
