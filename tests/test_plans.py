"""Physical-plan checks: no Python in the hot path, no pair-producing joins, pushdown and pruning reach the scan."""

import importlib

import pytest

MODULES = ["carepulse.plans.billing", "carepulse.plans.clinical", "carepulse.plans.patients",
           "carepulse.plans.scheduling", "carepulse.plans.stays", "carepulse.plans.quality"]
ITERATIVE = {"patient_record_linkage"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reports():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(name, attr[:-4].lower(), id=attr[:-4].lower())
    yield pytest.param("carepulse.plans.stays", "length_of_stay_quantiles", id="length_of_stay_quantiles")
    yield pytest.param("carepulse.plans.scheduling", "monthly_distinct_patients_approx",
                       id="monthly_distinct_patients_approx")


@pytest.mark.parametrize("module,report", list(_reports()))
def test_plan_stays_in_the_jvm_without_pair_joins(spark, sf001, module, report):
    plan = plan_of(getattr(importlib.import_module(module), report)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{report}: {forbidden}"


def test_top_n_per_doctor_is_limited_before_the_shuffle(spark, sf001):
    from carepulse.plans.scheduling import doctor_recent_patients
    assert "WindowGroupLimit" in plan_of(doctor_recent_patients(spark, sf001))


def test_time_filter_is_pushed_to_the_scan(spark, sf001):
    from carepulse.plans.scheduling import appointments_30_days_ahead
    plan = plan_of(appointments_30_days_ahead(spark, sf001))
    assert "PushedFilters: [IsNotNull(appt_datetime), GreaterThanOrEqual(appt_datetime," in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from carepulse.plans.scheduling import busiest_doctors
    plan = plan_of(busiest_doctors(spark, sf001))
    assert "ReadSchema: struct<appointment_id:bigint,doctor_id:bigint>" in plan
