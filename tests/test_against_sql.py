"""Every report that has reference SQL beside it must return the same rows as that SQL run by DuckDB."""

import importlib

import pytest

from oracle import compare

MODULES = ["carepulse.plans.billing", "carepulse.plans.clinical", "carepulse.plans.patients",
           "carepulse.plans.scheduling", "carepulse.plans.stays", "carepulse.plans.quality", "carepulse.plans.timelines",
           "carepulse.plans.costing", "carepulse.plans.tracing", "carepulse.plans.research",
           "carepulse.plans.management"]


def _pairs():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(name, attr[:-4].lower(), attr, id=attr[:-4].lower())


@pytest.mark.parametrize("module,report,sql", list(_pairs()))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_matches_sql(spark, request, data, module, report, sql):
    location = request.getfixturevalue(data)
    mod = importlib.import_module(module)
    compare(getattr(mod, report)(spark, location), location, getattr(mod, sql))


def test_every_report_module_has_sql():
    count = sum(1 for _ in _pairs())
    assert count >= 65


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("module,report,sql", list(_pairs()))
def test_report_does_not_depend_on_session_time_zone(spark, sf001, new_york, module, report, sql):
    mod = importlib.import_module(module)
    compare(getattr(mod, report)(spark, sf001), sf001, getattr(mod, sql))
