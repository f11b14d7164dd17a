"""Reports on a few made-up rows, with results worked out by hand."""

import pytest
from builders import D, M, TS, tables

from carepulse.plans import billing, clinical, patients, scheduling, stays

ANN, BOB = ({"patient_id": 1, "first_name": "Ann", "last_name": "Lee"}, {"patient_id": 2, "first_name": "Bob"})
DOCTORS = [{"doctor_id": i, "first_name": f"D{i}", "last_name": "X"} for i in (1, 2, 3, 4)]


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


# --- billing -------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def bills(spark):
    def bill(number, patient, date, total, paid):
        return {"invoice_id": number, "patient_id": patient, "invoice_date": date and D(date),
                "total_amount": total and M(total), "paid_amount": paid and M(paid), "status": "Unpaid"}

    def line(number, invoice, item, quantity, price):
        return {"invoice_line_id": number, "invoice_id": invoice, "item_desc": item, "quantity": quantity,
                "unit_price": price and M(price)}

    return tables(
        spark, patient=[ANN, BOB, {"patient_id": 3, "first_name": "Cy", "last_name": "Orr"}],
        invoice=[bill(1, 1, "2023-12-31", "7.00", "7.00"), bill(2, 1, "2024-01-01", "10.00", "4.00"),
                 bill(3, 1, "2024-12-31", "20.01", "20.01"), bill(4, 1, "2025-01-01", "5.00", "9.00"),
                 bill(5, 1, None, "100.00", None), bill(6, 2, "2025-12-31", "3.00", "1.00"),
                 bill(7, 2, "2026-01-01", None, "0.00"), bill(8, 9, "2025-02-01", "50.00", "0.00")],
        invoice_line=[line(12, 2, "Scan", 2, "1.50"), line(11, 2, "Scan", -1, "1.50"), line(13, 2, None, None, "4.00"),
                      line(14, 6, "Bed", 1, "0.75"), line(15, 6, "scan", 1, None)])


def test_billing_year_over_year(spark, bills):
    got = billing.billing_year_over_year(spark, bills).orderBy("patient_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, "Ann Lee", M("30.01"), M("5.00")), (2, None, M("0.00"), M("3.00")), (3, "Cy Orr", M("0.00"), M("0.00"))]


def test_top_mean_invoice(spark, bills):
    # 142.01 / 5 = 28.402; an invoice without an amount counts as an invoice but not in the mean.
    assert values(billing.top_mean_invoice(spark, bills), "patient_id", "avg_inv_amount", "no_invoice") == [
        (1, M("28.40"), 5), (2, M("3.00"), 2)]
    assert values(billing.top_mean_invoice(spark, bills, min_invoices=3), "patient_id") == [(1,)]


def test_outstanding_balances(spark, bills):
    # Ann owes 6.00 on one bill and overpaid 4.00 on another; a bill with an unknown amount adds nothing.
    got = dict(values(billing.outstanding_balances(spark, bills), "patient_id", "total_due"))
    assert got == {1: M("2.00"), 2: M("2.00")}


def test_invoice_header_and_lines(spark, bills):
    assert values(billing.invoice_summary(spark, bills, 2), "invoice_id", "patient_name", "remain_amount") == [
        (2, "Ann Lee", M("6.00"))]
    assert values(billing.invoice_summary(spark, bills, 5), "remain_amount") == [(None,)]
    assert values(billing.invoice_summary(spark, bills, 8), "invoice_id") == []
    assert values(billing.invoice_lines(spark, bills, 2), "invoice_line_id", "remain_amount", "line_amount") == [
        (11, M("6.00"), M("-1.50")), (12, M("6.00"), M("3.00")), (13, M("6.00"), None)]
    assert values(billing.invoice_lines(spark, bills, 1), "invoice_id", "invoice_line_id") == [(1, None)]


def test_top_line_values(spark, bills):
    # Bed and Scan tie at 0.75; item texts that differ in case are different items; unknown values come last.
    assert values(billing.top_line_values(spark, bills), "item_desc", "avg_value") == [
        ("Bed", M("0.75")), ("Scan", M("0.75")), ("scan", None), (None, None)]
    assert values(billing.top_line_values(spark, bills, n=1), "item_desc") == [("Bed",)]


# --- treatments, prescriptions and labs ----------------------------------------------------------------

@pytest.fixture(scope="module")
def care(spark):
    def treated(number, stay, what, cost):
        return {"treatment_id": number, "admission_id": stay, "description": what, "unit_cost": cost and M(cost)}

    def result(number, patient, test, value, date):
        return {"lab_result_id": number, "patient_id": patient, "lab_test_id": test, "result_value": value,
                "result_date": date and TS(date)}

    feed = [result(1, 1, 7, "5", "2025-03-01 10:00"), result(2, 1, 7, "6", "2025-03-01 10:00"),
            result(3, 1, 8, "7", None), result(4, 2, 7, "8", None), result(5, 99, 7, "9", "2025-03-02"),
            result(6, None, 5, "1", "2025-03-02")]
    return tables(
        spark, patient=[ANN, BOB], lab_result=feed + feed[:1],
        lab_test=[{"lab_test_id": i, "test_code": f"T{i}"} for i in (7, 8, 9)],
        admission=[{"admission_id": i, "patient_id": p} for i, p in ((1, 1), (2, 1), (3, 1), (4, 2), (5, 99))],
        treatment=[treated(1, 1, "Cast", "5.00"), treated(2, 1, "Cast", "5.00"), treated(3, 2, "cast", "10.00"),
                   treated(4, 3, "Drip", None), treated(5, 4, "Drip", "12.00"), treated(6, 5, "Cast", "99.00"),
                   treated(7, None, None, "500.00")],
        medication=[{"med_id": 3, "name": "Ibu"}, {"med_id": 4}, {"med_id": 9, "name": "Ibu"}, {"med_id": 10, "name": "Zinc"}],
        prescription=[{"prescription_id": i, "patient_id": 1, "med_id": m} for i, m in enumerate((4, 4, 3, 3, 9, 77, 77, 77, None))])


def test_costliest_admission_per_patient(spark, care):
    got = clinical.costliest_admission_per_patient(spark, care)
    assert values(got, "patient_id", "admission_id", "total_treatment_cost") == [(2, 4, M("12.00")), (1, 1, M("10.00"))]


def test_treatments_by_frequency(spark, care):
    counts = [tuple(r) for r in clinical.treatment_frequency(spark, care).collect()]
    assert {r[0]: r[1] for r in counts if r[0]} == {"Cast": 3, "Drip": 2, "cast": 1}
    assert [tuple(r) for r in clinical.top_treatments(spark, care, n=2).collect()] == [("Cast", 3), ("Drip", 2)]


def test_top_medications(spark, care):
    got = clinical.top_medications(spark, care)
    assert values(got, "med_id", "name", "no_of_order") == [(3, "Ibu", 2), (4, None, 2), (9, "Ibu", 1)]
    assert values(clinical.top_medications(spark, care, n=1), "med_id") == [(3,)]


def test_lab_test_volumes(spark, care):
    # The result delivered twice counts once; test 5 is not in the catalogue and test 9 has no results.
    assert values(clinical.high_volume_lab_tests(spark, care, 4), "lab_test_id", "no_of_lab_tests") == [(7, 4)]
    assert values(clinical.tests_above(spark, care, 4), "lab_test_id") == []
    assert values(clinical.tests_above(spark, care, 0), "test_code", "no_of_lab_tests") == [("T7", 4), ("T8", 1)]


def test_lab_results_of_patients(spark, care):
    every = clinical.patient_lab_results(spark, care)
    assert values(every, "patient_id", "result_value", "result_date") == [
        (1, "5", D("2025-03-01")), (1, "6", D("2025-03-01")), (1, "7", None), (2, "8", None)]
    assert sorted(values(clinical.latest_lab_result(spark, care), "patient_id", "result_value")) == [(1, "6"), (2, "8")]


# --- doctors and scheduling ----------------------------------------------------------------------------

def booked(number, doctor, patient, time, status="Completed"):
    return {"appointment_id": number, "doctor_id": doctor, "patient_id": patient, "appt_datetime": time and TS(time),
            "status": status}


@pytest.fixture(scope="module")
def diary(spark):
    rows = [booked(1, 1, 1, "2025-05-14 23:59:59"), booked(2, 1, 1, "2025-05-15 00:00", "No-Show"),
            booked(3, 1, 2, "2025-11-15 23:59:59"), booked(4, 1, 2, "2025-11-16 00:00", "No-Show"),
            booked(5, 2, 1, "2025-12-14 23:59:59", "Cancelled"), booked(6, 2, 1, "2025-12-15 00:00", "Scheduled"),
            booked(7, 2, 1, "2025-12-16 00:00", "Scheduled"), booked(8, 2, 2, "2025-06-01 09:00", "no-show"),
            booked(9, None, 2, None), booked(10, 2, None, "2025-11-20 09:00"), booked(11, 3, 1, "2024-02-01 09:00")]
    return tables(spark, doctor=DOCTORS, patient=[ANN, BOB], appointment=rows + rows[1:2])


def test_busiest_doctors_recent(spark, diary):
    got = [(r[0], r[-1]) for r in scheduling.busiest_doctors_recent(spark, diary, n=2).collect()]
    assert got == [(1, 2), (2, 1)]


def test_coming_appointments(spark, diary):
    assert values(scheduling.appointments_30_days_ahead(spark, diary), "appointment_id") == [(6,), (7,)]
    got = dict(values(scheduling.latest_upcoming_appointment(spark, diary), "patient_id", "appointment_id"))
    assert got == {1: 5, 2: 4}


def test_no_show_rates_past(spark, diary):
    got = values(scheduling.no_show_rates_past(spark, diary), "doctor_id", "no_show", "total_app", "no_show_rate")
    assert sorted(got) == [(1, 1, 2, 0.5), (2, 0, 1, 0.0)]


def test_doctor_satisfaction_rank(spark):
    seen = {1: (2, 1), 2: (4, 2), 3: (4, 2), 4: (0, 3)}
    rows, number = [], 0
    for doctor, (completed, cancelled) in seen.items():
        for status in ["Completed"] * completed + ["Cancelled"] * cancelled:
            number += 1
            rows.append(booked(number, doctor, 1, "2025-01-01", status))
    got = scheduling.doctor_satisfaction_rank(spark, tables(spark, doctor=DOCTORS, appointment=rows))
    assert dict(values(got, "doctor_id", "satisfaction_rank")) == {2: 1, 3: 1, 1: 3, 4: 4}


# --- profiles ------------------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def profiled(spark):
    return tables(
        spark, doctor=DOCTORS[:2], patient=[ANN, BOB],
        appointment=[booked(1, 1, 1, "2025-11-15 23:00"), booked(1, 1, 1, "2025-11-15 23:00"),
                     booked(2, 1, 1, "2025-11-16 00:00", "No-Show"), booked(3, 1, None, None, "Cancelled"),
                     booked(4, 1, 7, "2025-01-01", "cancelled")],
        admission=[{"admission_id": 1, "doctor_id": 1, "patient_id": 1, "admit_date": TS("2025-11-14 08:00")}],
        prescription=[{"prescription_id": i, "doctor_id": 1, "patient_id": 1} for i in (1, 2)],
        lab_result=[{"lab_result_id": i, "ordered_by": 1, "patient_id": p} for i, p in ((1, 1), (2, 7), (3, None))],
        invoice=[{"invoice_id": 1, "patient_id": 1, "total_amount": M("9.50"), "paid_amount": M("2.00")},
                 {"invoice_id": 2, "patient_id": 1, "total_amount": M("1.00")}])


def test_doctor_scorecard(spark, profiled):
    got = scheduling.doctor_scorecard(spark, profiled).orderBy("doctor_id")
    assert [tuple(r) for r in got.collect()] == [(1, "D1 X", 4, 1, 1, 1, 2, 1, 2, 3), (2, "D2 X", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_patient_summary(spark, profiled):
    got = patients.patient_summary(spark, profiled).orderBy("patient_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, "Ann Lee", 2, 1, 2, 1, 2, M("10.50"), M("7.50"), TS("2025-11-15 23:00")),
        (2, "Bob", 0, 0, 0, 0, 0, M("0.00"), M("0.00"), None)]


# --- stays and rooms -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def ward(spark):
    def stay(number, room, begin, end, status):
        return {"admission_id": number, "patient_id": 1, "room_id": room, "admit_date": begin and TS(begin),
                "discharge_date": end and TS(end), "status": status}

    return tables(
        spark, room=[{"room_id": 1, "ward": "ICU", "room_number": "A1"}, {"room_id": 2, "ward": "General"}],
        admission=[stay(1, 1, "2025-08-15 00:00", None, "Admitted"), stay(2, 1, "2025-08-14 23:59", None, "Admitted"),
                   stay(3, 1, "2025-11-15 23:59", None, None), stay(4, 2, "2025-11-01 12:00", "2025-11-03 23:00", "Discharged"),
                   stay(5, 2, "2025-10-01 12:00", "2025-10-09 01:00", "Discharged"), stay(6, 9, "2025-11-10 12:00", None, "Admitted"),
                   stay(7, 2, "2025-11-05 12:00", "2025-11-14 12:00", "discharged")])


def test_current_inpatients(spark, ward):
    assert sorted(values(stays.recent_inpatients(spark, ward), "admission_id", "days_admitted")) == [(1, 92), (6, 5)]
    assert sorted(values(stays.open_stays(spark, ward), "admission_id", "room_number", "days_admitted"), key=str) == [
        (1, "A1", 92), (3, "A1", 0), (6, None, 5)]


def test_rooms(spark, ward):
    assert values(stays.room_occupancy(spark, ward), "ward", "room_id", "admitted_bed") == [("ICU", 1, 2)]
    assert values(stays.room_idle_time(spark, ward), "room_id", "last_discharge", "room_empty") == [
        (2, TS("2025-11-03 23:00"), "12 days")]


# --- patients ------------------------------------------------------------------------------------------

def test_duplicate_patients(spark):
    same = {"first_name": "Ann", "last_name": "Lee", "dob": D("1990-01-01")}
    rows = [same, same, same | {"last_name": "lee"}, same | {"dob": None}, same | {"dob": D("1990-01-02")}]
    got = patients.duplicate_patients(spark, tables(spark, patient=[{"patient_id": i} | r for i, r in enumerate(rows)]))
    assert [tuple(r) for r in got.collect()] == [("Ann Lee", D("1990-01-01"), 2)]


def test_visits_and_doctors_seen(spark):
    visits = [booked(i, doctor, patient, time) for i, (doctor, patient, time) in enumerate([
        (1, 1, "2024-11-15 00:00"), (1, 1, "2025-11-15 23:59"), (2, 1, "2025-02-01"), (1, 2, "2024-11-14 23:59"),
        (1, 2, "2025-02-01"), (2, 2, "2024-12-31 23:59"), (3, 2, "2025-02-01"), (3, 99, "2024-05-05")])]
    t = tables(spark, patient=[ANN, BOB], doctor=DOCTORS, appointment=visits,
               admission=[{"admission_id": 1, "patient_id": 1, "admit_date": TS("2025-03-03 10:00")}])
    frequent = patients.frequent_visitors_trailing(spark, t)
    assert values(frequent, "patient_id", "no_of_appointments", "no_of_admissions", "total_visit") == [(1, 3, 1, 4)]
    assert values(patients.most_doctors_seen(spark, t), "patient_id", "dist_dr") == [(2, 2), (1, 1)]
