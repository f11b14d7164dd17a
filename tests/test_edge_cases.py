"""Hand-computed cases for the rules that are easy to get subtly wrong (names, ages, nulls, ties, rounding)."""

import datetime as dt
from decimal import Decimal

from builders import D, M, TS, frame, tables
from pyspark.sql import functions as F

from carepulse.functions.exprs import exact_mean
from carepulse.plans import billing, clinical, models, patients, quality, scheduling, stays


def rows(df):
    return [tuple(r) for r in df.collect()]


# --- ages ----------------------------------------------------------------------------------------------

def _born_years_ago(years: int, as_of=dt.date(2025, 11, 15)) -> dt.date:
    return as_of.replace(year=as_of.year - years)


def test_age_bands_edges(spark):
    ages = [20, 21, 40, 41, 60, 61]
    pats = [{"patient_id": i, "dob": _born_years_ago(a)} for i, a in enumerate(ages)]
    pats.append({"patient_id": 99, "dob": None})
    got = dict(rows(patients.patient_age_groups(spark, tables(spark, patient=pats))))
    assert got == {"0-20 Yr": 1, "20-40 Yr": 2, "40-60 Yr": 2, "61+ Yr": 2}


def test_leap_day_birthday(spark):
    t = tables(spark, patient=[{"patient_id": 1, "dob": D("2004-02-29")}],
               admission=[{"admission_id": 1, "patient_id": 1}])
    before = rows(patients.patient_risk(spark, t, as_of=D("2025-02-28")))
    after = rows(patients.patient_risk(spark, t, as_of=D("2025-03-01")))
    assert before[0][2] == 20 and after[0][2] == 21


def test_future_birth_date_is_youngest_band(spark):
    t = tables(spark, patient=[{"patient_id": 1, "dob": D("2026-03-01")}])
    assert rows(patients.patient_age_groups(spark, t)) == [("0-20 Yr", 1)]


# --- names ---------------------------------------------------------------------------------------------

def test_three_name_forms(spark):
    ann_doctor = [{"doctor_id": 1, "first_name": "Ann"}]
    ann_patient = [{"patient_id": 1, "first_name": "Ann"}]
    busiest = rows(scheduling.busiest_doctors(spark, tables(spark, doctor=ann_doctor)))
    assert busiest == [(1, "Ann ", 0)]
    unbilled = rows(billing.unbilled_patients(spark, tables(spark, patient=ann_patient)))
    assert unbilled == [(1, "Ann")]
    latest = rows(billing.latest_invoice_per_patient(spark, tables(spark, patient=ann_patient)))
    assert latest == [(1, None, None, None)]


# --- money ---------------------------------------------------------------------------------------------

def test_revenue_across_years_with_padded_month(spark):
    inv = [{"invoice_id": 1, "invoice_date": D("2023-05-03"), "total_amount": M("10.00")},
           {"invoice_id": 2, "invoice_date": D("2025-05-20"), "total_amount": M("5.00")},
           {"invoice_id": 3, "invoice_date": None, "total_amount": M("99.00")}]
    got = rows(billing.revenue_by_calendar_month(spark, tables(spark, invoice=inv)))
    assert got == [(5, "may      ", Decimal("15.00"))]


def test_largest_bills_does_not_multiply_totals_by_lines(spark):
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B"}],
               invoice=[{"invoice_id": 10, "patient_id": 1, "total_amount": M("100.00")}],
               invoice_line=[{"invoice_line_id": i, "invoice_id": 10} for i in range(3)])
    assert rows(billing.largest_bills(spark, t)) == [(1, "A B", Decimal("100.00"), 3)]


def test_balance_ignores_invoice_with_missing_paid_amount(spark):
    t = tables(spark, patient=[{"patient_id": 1}],
               invoice=[{"invoice_id": 1, "patient_id": 1, "total_amount": M("50.00")}])
    assert rows(billing.patient_balances(spark, t)) == [(1, "", Decimal("0.00"))]


def test_mean_is_rounded_once(spark):
    lines = [{"invoice_line_id": i, "item_desc": "x", "unit_price": M("0.01")} for i in range(10_000)]
    lines += [{"invoice_line_id": 10_000 + i, "item_desc": "x", "unit_price": M("0.00")} for i in range(10_001)]
    got = rows(billing.mean_item_price(spark, tables(spark, invoice_line=lines)))
    assert got == [("x", Decimal("0.00"))]


def test_trailing_revenue_has_twelve_months_even_when_empty(spark):
    got = rows(billing.trailing_revenue(spark, tables(spark)))
    assert len(got) == 12 and all(r[1] == Decimal("0.00") for r in got)
    assert got[0][0] == D("2024-12-01") and got[-1][0] == D("2025-11-01")


# --- stays ---------------------------------------------------------------------------------------------

def test_open_stay_after_report_midnight_is_negative(spark):
    t = tables(spark, department=[{"dept_id": 1, "name": "Ward"}], doctor=[{"doctor_id": 1, "dept_id": 1}],
               admission=[{"admission_id": 1, "doctor_id": 1, "admit_date": TS("2025-11-15 12:00:00")}])
    assert rows(stays.length_of_stay_by_department(spark, t)) == [(1, "Ward", -0.5)]


def test_mean_admission_cost_counts_untreated_stays_as_zero(spark):
    t = tables(spark, admission=[{"admission_id": 1}, {"admission_id": 2}],
               treatment=[{"treatment_id": 1, "admission_id": 1, "unit_cost": M("100.00")},
                          {"treatment_id": 2, "admission_id": 3, "unit_cost": M("999.00")}])
    assert rows(clinical.mean_admission_cost(spark, t)) == [(50.0,)]


def test_unpriced_stay_sorts_first(spark):
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B"}],
               admission=[{"admission_id": 1, "patient_id": 1}, {"admission_id": 2, "patient_id": 1}],
               treatment=[{"treatment_id": 1, "admission_id": 1, "unit_cost": M("100.00")},
                          {"treatment_id": 2, "admission_id": 2, "unit_cost": None}])
    got = rows(clinical.costliest_admissions(spark, t))
    assert [r[2] for r in got] == [2, 1] and got[0][3] is None


def _stay(i, patient, admit, discharge):
    return {"admission_id": i, "patient_id": patient, "admit_date": TS(admit),
            "discharge_date": TS(discharge) if discharge else None}


def test_readmission_gaps(spark):
    adm = [_stay(1, 1, "2024-01-01 08:00", "2024-01-10 09:00"), _stay(2, 1, "2024-01-09 10:00", "2024-01-20 10:00"),
           _stay(3, 2, "2024-01-20 08:00", "2024-02-01 10:00"), _stay(4, 2, "2024-03-01 08:00", "2024-03-05 10:00"),
           _stay(5, 3, "2024-01-20 08:00", "2024-02-01 10:00"), _stay(6, 3, "2024-03-02 08:00", "2024-03-05 10:00"),
           _stay(7, 4, "2024-01-20 08:00", "2024-02-01 10:00"), _stay(8, 4, "2024-02-06 08:00", None)]
    pats = [{"patient_id": p, "first_name": "P", "last_name": str(p)} for p in range(1, 5)]
    t = tables(spark, patient=pats, admission=adm)
    closed = sorted(r[5] for r in rows(stays.readmissions_30_days(spark, t)))
    inclusive = sorted(r[5] for r in rows(stays.readmissions_inclusive(spark, t)))
    assert closed == [-1, 29]
    assert inclusive == [5, 29, 30]


def test_care_episodes_chain_and_break(spark):
    adm = [_stay(1, 1, "2024-01-01 08:00", "2024-01-05 08:00"), _stay(2, 1, "2024-02-04 08:00", "2024-02-06 08:00"),
           _stay(3, 1, "2024-03-08 08:00", None), _stay(4, 1, "2024-03-09 08:00", "2024-03-10 08:00"),
           _stay(5, 2, "2024-01-01 08:00", "2024-01-02 08:00")]
    got = sorted(rows(stays.care_episodes(spark, tables(spark, admission=adm))))
    assert got == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 3, 1), (4, 1, 4, 1), (5, 2, 5, 1)]


def test_icu_free_beds(spark):
    rooms = [{"room_id": r, "ward": "ICU", "bed_count": 4} for r in (1, 2, 3)]
    adm = [{"admission_id": 10, "room_id": 2, "status": "Admitted"}]
    adm += [{"admission_id": 20 + i, "room_id": 3, "status": "Admitted"} for i in range(5)]
    t = tables(spark, room=rooms, admission=adm)
    assert rows(stays.icu_free_beds_total(spark, t)) == [(3,)]
    assert [r[4] for r in sorted(rows(stays.free_beds_by_room(spark, t)), key=lambda r: r[1])] == [4, 3, 0]


def test_census_counts_midnight_presence(spark):
    rooms = [{"room_id": 1, "ward": "ICU", "bed_count": 2}]
    adm = [{"admission_id": 1, "room_id": 1, "admit_date": TS("2025-03-01 00:00:00"),
            "discharge_date": TS("2025-03-03 00:00:00")},
           {"admission_id": 2, "room_id": None, "admit_date": TS("2025-11-14 13:00:00")}]
    got = rows(stays.daily_ward_census(spark, tables(spark, room=rooms, admission=adm)))
    assert got == [(D("2025-03-01"), "ICU", 1, 2), (D("2025-03-02"), "ICU", 1, 2), (D("2025-11-15"), None, 1, None)]


# --- scheduling ----------------------------------------------------------------------------------------

def test_doctor_without_appointments(spark):
    t = tables(spark, doctor=[{"doctor_id": 1, "first_name": "A", "last_name": "B"}],
               department=[{"dept_id": 1, "name": "X"}])
    assert rows(scheduling.busiest_doctors(spark, t)) == [(1, "A B", 0)]
    assert rows(scheduling.doctor_cancellation_ratio(spark, t)) == [(1, "A B", 0, 0, None)]
    assert rows(scheduling.mean_schedule_gap(spark, t)) == [(1, "A B", None)]
    assert rows(scheduling.doctor_recent_patients(spark, t)) == [(1, "A B", None)]
    assert rows(scheduling.doctor_rank_in_department(spark, t)) == []
    assert rows(scheduling.no_show_rates(spark, t)) == []
    assert rows(scheduling.zero_appointment_doctor_years(spark, t)) == []
    assert rows(scheduling.inactive_doctors(spark, t)) == [(1, "A B")]


def _appt(i, doctor, at, patient=None, status="Completed"):
    return {"appointment_id": i, "doctor_id": doctor, "patient_id": patient,
            "appt_datetime": TS(at) if at else None, "status": status}


def test_rank_ties_leave_gaps(spark):
    docs = [{"doctor_id": d, "dept_id": 1} for d in (1, 2, 3)]
    appts, n = [], 0
    for d, k in ((1, 5), (2, 5), (3, 3)):
        for _ in range(k):
            n += 1
            appts.append(_appt(n, d, "2024-01-01 10:00"))
    got = sorted((r[0], r[4]) for r in rows(scheduling.doctor_rank_in_department(spark, tables(
        spark, doctor=docs, appointment=appts))))
    assert got == [(1, 1), (2, 1), (3, 3)]


def test_schedule_gaps_and_mean(spark):
    t = tables(spark, doctor=[{"doctor_id": 1, "first_name": "A", "last_name": "B"}],
               appointment=[_appt(1, 1, "2024-01-01 09:00"), _appt(2, 1, "2024-01-08 17:00"),
                            _appt(3, 1, "2024-01-16 08:00")])
    assert [r[4] for r in rows(scheduling.doctor_schedule_gaps(spark, t))] == [8]
    assert rows(scheduling.mean_schedule_gap(spark, t)) == [(1, "A B", Decimal("7.5"))]


def test_department_with_only_old_appointments_shows_zeros(spark):
    t = tables(spark, department=[{"dept_id": 1, "name": "X"}], doctor=[{"doctor_id": 1, "dept_id": 1}],
               appointment=[_appt(1, 1, "2024-06-01 10:00")])
    assert rows(scheduling.department_daily_week(spark, t)) == [(1, "X", 0, 0, 0, 0, 0, 0, 0, 0)]


def test_time_slots(spark):
    times = ["2024-01-01 06:59", "2024-01-01 12:59", "2024-01-01 18:59", "2024-01-01 19:00", None]
    t = tables(spark, appointment=[_appt(i, 1, at) for i, at in enumerate(times)])
    got = dict(rows(scheduling.time_slot_usage(spark, t)))
    assert got == {"12AM-6AM": 1, "7AM-12PM": 1, "1PM-6PM": 1, "7PM-12AM": 2}


def test_recent_patients_order_and_copies(spark):
    appts = [_appt(1, 1, "2024-01-01 10:00", 11), _appt(2, 1, "2024-01-02 10:00", 12),
             _appt(3, 1, None, 13), _appt(4, 1, "2024-01-03 10:00", None), _appt(5, 1, "2024-01-03 10:00", 15),
             _appt(6, 1, "2023-01-03 10:00", 16)]
    appts.append(dict(appts[1]))
    t = tables(spark, doctor=[{"doctor_id": 1, "first_name": "A", "last_name": "B"}], appointment=appts)
    assert rows(scheduling.doctor_recent_patients(spark, t)) == [(1, "A B", "13,15,12,11")]


def test_hour_of_week_slots(spark):
    appts = [_appt(1, 1, "2024-01-01 09:15", status="Completed"), _appt(2, 1, "2024-01-08 09:45", status="No-Show"),
             _appt(3, 1, "2024-01-07 23:00"), _appt(4, 1, None), _appt(5, 9, "2024-01-01 09:00")]
    appts.append(dict(appts[0]))
    t = tables(spark, doctor=[{"doctor_id": 1}], appointment=appts)
    got = sorted(rows(scheduling.doctor_utilisation_by_hour(spark, t)))
    assert got == [(1, 1, 9, 2, 1, 1), (1, 7, 23, 1, 1, 0)]


def test_copies_count_once(spark):
    appts = [_appt(1, 1, "2024-01-01 10:00"), _appt(1, 1, "2024-01-01 10:00"), _appt(2, 1, "2024-01-02 10:00")]
    t = tables(spark, doctor=[{"doctor_id": 1}], appointment=appts)
    assert rows(scheduling.busiest_doctors(spark, t))[0][2] == 2


# --- visits, labs, prescriptions -----------------------------------------------------------------------

def test_new_year_midnight_counts_for_last_year_visits_only_when_closed_range(spark):
    pats = [{"patient_id": 1, "first_name": "A", "last_name": "B"}]
    appts = [_appt(1, 1, "2025-01-01 00:00", 1), _appt(2, 2, "2024-06-01 10:00", 1),
             _appt(3, 3, "2024-07-01 10:00", 1)]
    t = tables(spark, patient=pats, appointment=appts)
    assert rows(patients.frequent_visitors_last_year(spark, t)) == [(1, "A B", 3, 0, 3)]
    assert rows(patients.distinct_doctors_seen(spark, t)) == [(1, "A B", 2)]


def test_month_without_admissions_is_absent(spark):
    t = tables(spark, appointment=[_appt(1, 1, "2024-01-05 10:00"), _appt(2, 1, "2024-02-05 10:00")],
               admission=[{"admission_id": 1, "admit_date": TS("2024-02-01 10:00")}])
    assert rows(patients.monthly_encounters(spark, t)) == [("02-2024", 2)]


def test_complex_case_one_treatment_matching_both(spark):
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B"}],
               admission=[{"admission_id": 1, "patient_id": 1}],
               treatment=[{"treatment_id": 1, "admission_id": 1, "description": "x-ray guided SURGERY"},
                          {"treatment_id": 2, "admission_id": 1, "description": "xray hand"}])
    assert rows(clinical.complex_cases(spark, t)) == [(1, 1, "A B")]


def test_lab_values_by_code(spark):
    results = [{"lab_result_id": i, "patient_id": 1, "lab_test_id": 2, "result_value": v, "units": "g/dL",
                "result_date": TS(f"2024-01-0{i} 10:00")} for i, v in ((1, "5"), (2, "5"), (3, "7"))]
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B"}],
               lab_test=[{"lab_test_id": 2, "test_code": "LT-102"}], lab_result=results)
    values = rows(clinical.test_values_by_code(spark, t))
    assert sorted((r[4], r[6]) for r in values) == [("5", TS("2024-01-02 10:00")), ("7", TS("2024-01-03 10:00"))]
    assert [r[4] for r in rows(clinical.latest_test_result(spark, t))] == ["7"]


def test_active_prescription_bounds(spark):
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B"}],
               prescription=[{"prescription_id": 1, "patient_id": 1, "med_id": 7, "start_date": D("2025-11-01"),
                              "end_date": D("2025-11-15")},
                             {"prescription_id": 2, "patient_id": 1, "med_id": 8, "start_date": D("2025-11-01")}])
    assert [r[2] for r in rows(clinical.active_prescriptions(spark, t))] == [7]


def test_never_admitted_elderly_patient(spark):
    t = tables(spark, patient=[{"patient_id": 1, "first_name": "A", "last_name": "B", "dob": D("1955-01-01")}])
    assert rows(patients.patient_risk(spark, t)) == []
    assert rows(patients.patient_risk_all(spark, t)) == [(1, "A B", 70, 0, "High")]


# --- audits --------------------------------------------------------------------------------------------

def test_audits_find_one_fault_each(spark):
    long_name = "N" * 51
    t = tables(spark, patient=[{"patient_id": 1, "first_name": long_name}, {"patient_id": 1}],
               appointment=[{"appointment_id": 1, "patient_id": 1}, {"appointment_id": 2, "patient_id": 5},
                            {"appointment_id": 3, "patient_id": None}])
    assert rows(quality.key_audit(spark, t)) == [("patient", 1, 2)]
    assert rows(quality.orphan_audit(spark, t)) == [("appointment", "patient_id", 5, 1)]
    violations = [r for r in rows(quality.type_audit(spark, t)) if r[2] > 0]
    assert violations == [("patient", "first_name", 1)]


def test_empty_tables(spark):
    t = tables(spark)
    assert rows(clinical.mean_admission_cost(spark, t)) == [(None,)]
    assert rows(clinical.mean_prescriptions_per_patient(spark, t)) == [(None,)]
    assert rows(stays.icu_free_beds_total(spark, t)) == [(None,)]
    assert rows(stays.occupancy_total(spark, t)) == [(0, 0)]
    for report in (billing.largest_bills, clinical.treatment_frequency, patients.patient_summary,
                   scheduling.doctor_scorecard, stays.care_episodes, stays.daily_ward_census,
                   patients.new_patients_by_month):
        assert rows(report(spark, t)) == []


def test_invoice_ageing_bands(spark):
    days = [0, 30, 31, 60, 61, 90, 91]
    inv = [{"invoice_id": i, "invoice_date": dt.date(2025, 11, 15) - dt.timedelta(days=d), "total_amount": M("10.00"),
            "paid_amount": M("4.00")} for i, d in enumerate(days)]
    inv += [{"invoice_id": 100, "invoice_date": D("2025-11-01"), "total_amount": M("10.00"), "paid_amount": M("10.00")},
            {"invoice_id": 101, "invoice_date": D("2025-11-20"), "total_amount": M("10.00"), "paid_amount": M("0.00")},
            {"invoice_id": 102, "invoice_date": D("2025-11-01"), "total_amount": M("10.00")}]
    got = rows(billing.invoice_ageing(spark, tables(spark, invoice=inv)))
    assert got == [("0-30 days", 2, Decimal("12.00")), ("31-60 days", 2, Decimal("12.00")),
                   ("61-90 days", 2, Decimal("12.00")), ("91+ days", 1, Decimal("6.00"))]


def test_bed_occupancy_rate(spark):
    rooms = [{"room_id": 1, "ward": "ICU", "bed_count": 4}, {"room_id": 2, "ward": "Annex", "bed_count": 0}]
    adm = [{"admission_id": 1, "room_id": 1, "admit_date": TS("2025-11-14 10:00:00")},
           {"admission_id": 2, "room_id": 2, "admit_date": TS("2025-11-14 10:00:00")},
           {"admission_id": 3, "room_id": None, "admit_date": TS("2025-11-14 10:00:00")}]
    got = rows(stays.bed_occupancy_rate(spark, tables(spark, room=rooms, admission=adm)))
    assert sorted(r for r in got if r[2]) == [(D("2025-11-15"), "Annex", 1, 0, None), (D("2025-11-15"), "ICU", 1, 4, 0.25)]
    assert len(got) == 2 * 319 and {r[4] for r in got if r[1] == "ICU"} == {0.0, 0.25}


# --- missing counts, rounding and rows without activity --------------------------------------------------

def test_unknown_bed_count_has_no_free_beds(spark):
    t = tables(spark, room=[{"room_id": 1, "ward": "ICU", "bed_count": None}, {"room_id": 2, "ward": "ICU", "bed_count": 2},
                            {"room_id": 3, "ward": "ICU", "bed_count": 0}],
               admission=[{"admission_id": i, "room_id": 3, "status": "Admitted"} for i in range(2)])
    assert {r.room_id: r.bed_available for r in stays.free_beds_by_room(spark, t).collect()} == {1: None, 2: 2, 3: 0}


def test_mean_of_very_many_values_is_rounded_once(spark):
    lines = spark.range(20_000_001).selectExpr("if(id < 10000000, 0.01, 0.00) v", "if(id < 10000000, -0.01, 0.00) w")
    got = lines.agg(exact_mean("v", 2), exact_mean("w", 2)).first()
    assert tuple(got) == (Decimal("0.00"), Decimal("0.00"))
    few = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),), (None,)], "v decimal(10,2)")
    assert few.agg(exact_mean("v", 2), exact_mean(-F.col("v"), 2)).first()[:] == (Decimal("0.01"), Decimal("-0.01"))
    assert few.where("v is null").agg(exact_mean("v", 2)).first()[0] is None


def test_wards_have_a_row_for_days_without_inpatients(spark):
    t = tables(spark, room=[{"room_id": 1, "ward": "ICU", "bed_count": 4}],
               admission=[{"admission_id": 1, "room_id": 1, "patient_id": 1, "admit_date": TS("2025-01-01 10:00:00"),
                           "discharge_date": TS("2025-01-02 10:00:00")}])
    got = stays.bed_occupancy_rate(spark, t, D("2025-01-01"), D("2025-01-03")).orderBy("census_date").collect()
    assert [r.occupancy_rate for r in got] == [0.0, 0.25, 0.0]


def test_ageing_leaves_out_void_and_shows_undated_invoices(spark):
    due = {"total_amount": M("5.00"), "paid_amount": M("1.00")}
    t = tables(spark, invoice=[{"invoice_id": 1, "invoice_date": D("2025-11-01"), "status": " VOID", **due},
                               {"invoice_id": 2, "invoice_date": None, "status": "Unpaid", **due},
                               {"invoice_id": 3, "invoice_date": D("2025-08-16"), "status": None, **due}])
    assert rows(billing.invoice_ageing(spark, t)) == [("91+ days", 1, M("4.00")), ("undated", 1, M("4.00"))]


def test_long_chain_of_registrations_is_one_person(spark):
    # registration i shares its e-mail with i + 1 if i is even, else its name
    pats = [{"patient_id": i, "dob": D("1980-01-01"), "first_name": "a", "last_name": f"n{(i + 1) // 2}", "email": f"e{i // 2}"}
            for i in range(500)]
    got = rows(patients.patient_record_linkage(spark, tables(spark, patient=pats)))
    assert len(got) == 500 and {(p, n) for _, p, n in got} == {(0, 500)}


def test_late_entered_outcome_is_not_its_own_history(spark):
    appts = frame(spark, "appointment", [
        {"appointment_id": 1, "patient_id": 5, "appt_datetime": TS("2025-01-01 10:00:00"), "created_at": TS("2025-01-09 10:00:00"),
         "status": "No-Show"}])
    assert [r.prior_no_shows for r in models._patient_history(appts, appts).collect()] == [0]
