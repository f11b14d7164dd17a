"""Reports on stays, drugs, results and no-shows on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest
from builders import D, M, TS, tables

from carepulse.plans import clinical, costing, research, scheduling, stays, timelines, tracing


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_no_show_rates_count_later_bookings_unless_asked(spark):
    booked = [(1, 1, "2025-05-15 00:00", "No-Show"), (2, 1, "2025-05-14 23:59", "No-Show"), (3, 1, "2025-06-01", "Completed"),
              (4, 1, "2025-11-15 23:00", "No-Show"), (5, 1, "2025-12-24", "Scheduled"), (6, 2, "2025-12-01", "Scheduled"), (7, None, "2025-06-01", "No-Show")]
    care = tables(spark, doctor=[{"doctor_id": i, "first_name": "D", "last_name": str(i)} for i in (1, 2, 3)],
                  appointment=[{"appointment_id": a, "doctor_id": d, "appt_datetime": TS(at), "status": s} for a, d, at, s in booked + booked[:1]])
    about = ("doctor_id", "doctor_name", "no_show", "total_app", "no_show_rate")
    assert rows(scheduling.no_show_rates(spark, care), *about) == [(1, "D 1", 2, 4, 0.5), (2, "D 2", 0, 1, 0.0)]
    assert rows(scheduling.no_show_rates_past(spark, care), *about) == [(1, "D 1", 2, 3, pytest.approx(2 / 3))]


def test_mean_prescriptions_leaves_out_patients_without_any(spark):
    care = tables(spark, patient=[{"patient_id": i} for i in (1, 2, 3)],
                  prescription=[{"prescription_id": i, "patient_id": p} for i, p in enumerate((1, 1, 1, 1, 2, 9, 9, None))])
    assert rows(clinical.mean_prescriptions_per_patient(spark, care)) == [(2.5,)]


def test_occupancy_total_counts_admitted_stays_in_known_rooms(spark):
    care = tables(spark, room=[{"room_id": i} for i in (1, 2, 3)],
                  admission=[{"admission_id": i, "room_id": r, "status": s} for i, (r, s) in enumerate(
                      [(1, "Admitted"), (1, "Admitted"), (2, "Admitted"), (2, "Discharged"), (3, "ADMITTED"), (9, "Admitted"), (None, "Admitted")])])
    assert rows(stays.occupancy_total(spark, care)) == [(2, 3)]


def test_stay_costing_counts_a_sample_for_the_latest_begun_stay(spark):
    def stay(number, room, admitted, left):
        return {"admission_id": number, "patient_id": 5, "room_id": room, "admit_date": TS(admitted), "discharge_date": left and TS(left)}

    care = tables(
        spark, admission=[stay(1, 1, "2025-11-01 10:00", "2025-11-10 09:00"), stay(2, 2, "2025-11-03 10:00", "2025-11-04 10:00"),
                          stay(3, 1, "2025-11-13 08:00", None), stay(4, 1, "2025-11-09", "2025-11-08")],
        room=[{"room_id": 1, "daily_charge": M("10.50")}, {"room_id": 2}],
        treatment=[{"treatment_id": i, "admission_id": a, "unit_cost": c and M(c)} for i, (a, c) in enumerate([(1, "1.00"), (1, "2.25"), (2, None), (None, "9.00")])],
        lab_test=[{"lab_test_id": 1, "cost": M("3.00")}, {"lab_test_id": 2}],
        lab_result=[{"lab_result_id": i, "patient_id": p, "lab_test_id": t, "sample_taken": TS(at)} for i, p, t, at in [
            (1, 5, 1, "2025-11-03 10:00"), (2, 5, 1, "2025-11-04 10:00"), (3, 5, 1, "2025-11-04 10:01"), (4, 5, 2, "2025-11-05"),
            (5, 6, 1, "2025-11-05"), (6, 5, 1, "2025-11-11"), (6, 5, 1, "2025-11-11"), (7, 5, 1, "2025-11-14"), (7, 5, 1, "2025-11-14")]])
    money = lambda *x: tuple(map(M, x))
    assert rows(costing.stay_costing(spark, care), "admission_id", "nights", "room_cost", "treatment_cost", "lab_cost", "total_cost") == [
        (1, 9, *money("94.50", "3.25", "3.00", "100.75")), (2, 1, *money("0.00", "0.00", "6.00", "6.00")),
        (3, 2, *money("21.00", "0.00", "3.00", "24.00")), (4, 0, *money("0.00", "0.00", "0.00", "0.00"))]


def test_medication_adherence_counts_covered_days_once(spark):
    courses = [(1, "2025-01-01", "2025-01-10"), (2, "2025-01-05", "2025-01-12"), (1, "2025-01-16", "2025-01-20"), (1, "2025-01-17", "2025-01-18"),
               (3, "2025-01-01", "2025-01-01"), (1, "2025-02-02", "2025-02-01"), (1, None, "2025-02-01")]
    care = tables(spark, medication=[{"med_id": 1, "name": "Ibu"}, {"med_id": 2, "name": "IBU "}, {"med_id": 3}],
                  prescription=[{"prescription_id": i, "patient_id": 4, "med_id": m, "start_date": a and D(a), "end_date": D(b)}
                                for i, (m, a, b) in enumerate(courses)])
    assert rows(timelines.medication_adherence(spark, care), "drug", "prescriptions", "first_day", "last_day", "days_covered", "longest_gap", "covered_share") == [
        ("ibu", 4, D("2025-01-01"), D("2025-01-20"), 17, 3, pytest.approx(0.85))]


def test_patient_timeline_orders_events_and_measures_gaps(spark):
    care = tables(spark, appointment=[{"appointment_id": 8, "patient_id": 4, "appt_datetime": TS("2025-01-02 12:00")}] * 2,
                  admission=[{"admission_id": 3, "patient_id": 4, "admit_date": TS("2025-01-01 06:00"), "discharge_date": TS("2025-01-03 00:00")}])
    got = timelines.patient_timeline(spark, care).orderBy("event_no").collect()
    assert [(r.event_no, r.source_id, r.event_time, r.hours_since_previous) for r in got] == [
        (1, 3, TS("2025-01-01 06:00"), None), (2, 8, TS("2025-01-02 12:00"), 30.0), (3, 3, TS("2025-01-03"), 12.0)]


def test_carriers_pass_it_on_only_after_they_have_it(spark):
    def stay(number, patient, room, admitted, left, reason=None):
        return {"admission_id": number, "patient_id": patient, "room_id": room, "admit_date": TS(admitted), "discharge_date": TS(left), "admit_reason": reason}

    care = tables(spark, admission=[
        stay(1, 10, 1, "2025-01-05", "2025-01-10", "Sepsis"), stay(2, 11, 1, "2025-01-08", "2025-01-20"), stay(3, 12, 2, "2025-01-01", "2025-01-04"),
        stay(4, 11, 3, "2025-02-01", "2025-02-05"), stay(5, 13, 3, "2025-02-03", "2025-02-04"), stay(6, 14, 2, "2025-02-01", "2025-02-05"),
        stay(7, 11, 2, "2025-01-02", "2025-01-03")])
    got = {r.patient_id: (r.carrier_since, r.is_source) for r in tracing.carrier_tracing(spark, care, as_of=dt.date(2025, 11, 15)).collect()}
    assert got == {10: (TS("2025-01-05"), True), 11: (TS("2025-01-08"), False), 13: (TS("2025-02-03"), False)}


def test_lab_result_flags_at_the_edges_of_their_ranges(spark):
    results = [(1, "4"), (1, "3.9"), (1, "6 H"), (1, " 6.01 "), (1, "<0.1"), (1, ""), (2, "5"), (2, "4.99"), (3, "5"), (3, "5.01"), (4, "1"), (9, "1")]
    care = tables(spark, lab_test=[{"lab_test_id": i, "test_code": f"T{i}", "normal_range": r} for i, r in ((1, "4-6"), (2, "<5"), (3, ">5"), (4, "none"))],
                  lab_result=[{"lab_result_id": i, "lab_test_id": t, "result_value": v} for i, (t, v) in enumerate(results)])
    got = {r.lab_result_id: (r.value, r.flag) for r in research.lab_result_flags(spark, care).collect()}
    assert got == {0: (4.0, "Normal"), 1: (3.9, "Low"), 2: (6.0, "Normal"), 3: (6.01, "High"), 4: (None, None), 5: (None, None), 6: (5.0, "High"),
                   7: (4.99, "Normal"), 8: (5.0, "Low"), 9: (5.01, "Normal"), 10: (1.0, None)}
