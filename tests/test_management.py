"""Management reports on small rows made up for the tests, against plain loops."""

import itertools
from collections import defaultdict

import pytest

from builders import TS, D, tables
from carepulse.plans.management import readmission_curve, visits_cube
from carepulse.plans.timelines import drug_overlap


def test_visits_cube_counts_each_patient_once_in_every_subtotal(spark):
    visits = [(1, 1, 1, "2025-01-05"), (2, 1, 1, "2025-01-06"), (3, 1, 2, "2025-02-01"), (4, 2, 1, "2025-01-31"), (5, 3, None, "2025-01-01"),
              (6, 77, 88, "2025-02-02"), (7, None, 1, "2025-01-01"), (8, 2, 1, None)]
    rows = [{"appointment_id": a, "patient_id": p, "doctor_id": d, "appt_datetime": at and TS(at)} for a, p, d, at in visits]
    care = tables(spark, appointment=rows + rows[:3], doctor=[{"doctor_id": 1, "dept_id": 10}, {"doctor_id": 2}],
                  patient=[{"patient_id": 1, "primary_insurance": "A"}, {"patient_id": 2, "primary_insurance": "B"}, {"patient_id": 3}])
    expected = defaultdict(lambda: [0, set()])
    for _, patient, doctor, at in visits:
        if patient is not None and at is not None:
            traits = ({1: 10}.get(doctor), D(at[:8] + "01"), {1: "A", 2: "B"}.get(patient))
            for split in itertools.product((True, False), repeat=3):
                cell = expected[(*split, *[v if s else None for v, s in zip(traits, split)])]
                cell[0] += 1
                cell[1].add(patient)
    got = {tuple(r[:6]): (r.appointments, r.patients) for r in visits_cube(spark, care).collect()}
    assert got == {k: (n, len(people)) for k, (n, people) in expected.items()}


def test_visits_cube_makes_subtotals_without_copies_of_patients(spark):
    plan = visits_cube(spark, tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    above_copies = plan[:plan.rindex("Generate explode")] if "Generate explode" in plan else ""
    assert above_copies and "patient_id" not in above_copies


def test_readmission_curve_is_kaplan_meier(spark):
    def stay(patient, admitted, left):
        return {"patient_id": patient, "admit_date": TS(admitted), "discharge_date": left and TS(left)}

    stays = [stay(2, "2025-01-01 08:00", "2025-01-03 10:00"), stay(2, "2025-01-08 01:00", None),                    # back after 5 days
             stay(3, "2025-01-01", "2025-01-05 23:00"), stay(3, "2025-01-10 00:30", "2025-01-11"),                   # back after 5 days
             stay(4, "2025-01-01", "2025-01-28"),                                                                    # 4 days without return
             stay(5, "2025-01-02", "2025-01-01"), stay(5, "2025-01-04", "2025-01-12"), stay(5, "2025-01-20", None),  # back after 8 days
             stay(6, "2025-01-10", "2025-01-11"), stay(7, "2025-01-10", None), stay(8, "2025-01-30", "2025-02-03"),  # 21 days; never left
             stay(1, "2025-01-01", "2025-01-02"), stay(1, "2025-01-03", None), stay(None, "2025-01-01", "2025-01-02")]
    care = tables(spark, admission=[s | {"admission_id": i} for i, s in enumerate(stays)])
    got = [tuple(r) for r in readmission_curve(spark, care, D("2025-02-01")).orderBy("days").collect()]
    assert got == [(5, 4, 2, 0.5), (8, 2, 1, pytest.approx(0.25))]


def test_drug_overlap_counts_each_day_once(spark):
    names = {1: "Ibu", 2: " ibu ", 3: "Zinc", 4: None, 5: "Asa"}
    courses = [(7, 1, "2025-01-30", "2025-02-02"), (7, 2, "2025-02-01", "2025-02-05"), (7, 3, "2025-02-02", "2025-02-04"), (7, 3, "2025-02-04", "2025-02-04"),
               (7, 4, "2025-01-01", "2025-12-31"), (8, 1, "2025-03-31", "2025-04-01"), (8, 3, "2025-01-01", "2025-03-31"), (8, 5, "2025-04-02", "2025-04-03"),
               (9, 1, "2025-01-05", "2025-01-01"), (9, 3, "2025-01-01", "2025-01-09"), (1, 1, "2025-01-01", "2025-01-09"), (1, 3, "2025-01-01", "2025-01-09"),
               (9, 5, "2025-01-01", None), (None, 1, "2025-01-01", "2025-01-02")]
    care = tables(spark, medication=[{"med_id": i, "name": n} for i, n in names.items()],
                  prescription=[{"prescription_id": i, "patient_id": p, "med_id": m, "start_date": D(a), "end_date": b and D(b)}
                                for i, (p, m, a, b) in enumerate(courses)])
    assert [tuple(r) for r in drug_overlap(spark, care).collect()] == [("ibu", "zinc", 2, 4)]
