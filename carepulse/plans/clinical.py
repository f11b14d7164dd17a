"""Treatment, prescription and laboratory reports.

Picks of "the latest" or "the highest" row per patient are row-number filters that Spark limits to one
candidate per key and task before the shuffle. Where a report only takes maxima, the lab feed is read without collapsing its
re-delivered copies: a copy cannot change a maximum, so the de-duplication shuffle is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import as_date, money
from carepulse.operators.ops import count_by, having_all, latest_per_key
from carepulse.plans.common import REPORT_DATE, people, registered
from carepulse.sources.tables import Tables

Source = "str | Tables"


# --- treatments ----------------------------------------------------------------------------------------

def treatment_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Treatment rows per description exactly as stored (procedures, not people)."""
    t = Tables.of(spark, source)
    return (t.treatment.groupBy("description").agg(F.count(F.lit(1)).alias("patients"))
            .orderBy(F.col("patients").desc(), F.col("description").asc_nulls_last()))


TREATMENT_FREQUENCY_SQL = """
SELECT description, count(*)::BIGINT AS patients FROM treatment GROUP BY description
"""


def top_treatments(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """The ``n`` most frequent treatment descriptions."""
    return treatment_frequency(spark, source).limit(n)


TOP_TREATMENTS_SQL = """
SELECT description, count(*)::BIGINT AS patients FROM treatment GROUP BY description
ORDER BY patients DESC, description ASC NULLS LAST LIMIT 20
"""


def _stay_costs(t: Tables) -> DataFrame:
    """Sum of non-null unit costs per admission id named by treatments (null when all are null)."""
    return (t.treatment.where(F.col("admission_id").isNotNull()).groupBy("admission_id")
            .agg(F.sum("unit_cost").alias("total_treatment_cost")))


def mean_admission_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Mean treatment cost per admission; admissions without treatments count as zero."""
    t = Tables.of(spark, source)
    cost = F.coalesce(F.col("total_treatment_cost"), F.lit(0))
    return (t.admission.select("admission_id").join(_stay_costs(t), "admission_id", "left")
            .agg((F.sum(cost).cast(T.DoubleType()) / F.count(F.lit(1))).alias("avg_admission_cost")))


MEAN_ADMISSION_COST_SQL = """
WITH c AS (SELECT admission_id, sum(unit_cost) AS cost FROM treatment GROUP BY 1)
SELECT CAST(avg(coalesce(c.cost, 0)) AS DOUBLE) AS avg_admission_cost FROM admission a LEFT JOIN c USING (admission_id)
"""


def costliest_admissions(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """The ``n`` stays with the highest total treatment cost (unpriced stays first), with their patients."""
    t = Tables.of(spark, source)
    stays = t.admission.select("admission_id", "patient_id").join(_stay_costs(t), "admission_id", "inner")
    return (stays.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("patient_id", "patient_name", "admission_id", money(F.col("total_treatment_cost"))
                    .alias("total_treatment_cost"))
            .orderBy(F.col("total_treatment_cost").desc_nulls_first(), F.col("admission_id").asc())
            .limit(n))


COSTLIEST_ADMISSIONS_SQL = """
WITH c AS (SELECT admission_id, sum(unit_cost) AS cost FROM treatment WHERE admission_id IS NOT NULL GROUP BY 1)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, a.admission_id,
       CAST(c.cost AS DECIMAL(38, 2)) AS total_treatment_cost
FROM c JOIN admission a USING (admission_id) JOIN patient p ON p.patient_id = a.patient_id
ORDER BY total_treatment_cost DESC NULLS FIRST, admission_id LIMIT 20
"""


def costliest_admission_per_patient(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Each patient's costliest priced stay (ties to the smaller id), then the ``n`` highest of those."""
    t = Tables.of(spark, source)
    stays = (t.admission.select("admission_id", "patient_id").where(F.col("patient_id").isNotNull())
             .join(_stay_costs(t).where(F.col("total_treatment_cost").isNotNull()), "admission_id", "inner"))
    best = latest_per_key(stays, "patient_id", [F.col("total_treatment_cost"), -F.col("admission_id")],
                          ["admission_id", "total_treatment_cost"])
    return (people(t, "patient", "patient_name", "strict").join(best, "patient_id", "inner")
            .select("patient_id", "patient_name", "admission_id",
                    money(F.col("total_treatment_cost")).alias("total_treatment_cost"))
            .orderBy(F.col("total_treatment_cost").desc(), F.col("patient_id").asc())
            .limit(n))


COSTLIEST_ADMISSION_PER_PATIENT_SQL = """
WITH c AS (SELECT admission_id, sum(unit_cost) AS cost FROM treatment WHERE admission_id IS NOT NULL GROUP BY 1),
s AS (SELECT a.patient_id, a.admission_id, c.cost,
             row_number() OVER (PARTITION BY a.patient_id ORDER BY c.cost DESC, a.admission_id) AS rn
      FROM c JOIN admission a USING (admission_id) WHERE c.cost IS NOT NULL)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, s.admission_id,
       CAST(s.cost AS DECIMAL(38, 2)) AS total_treatment_cost
FROM s JOIN patient p USING (patient_id) WHERE s.rn = 1
ORDER BY total_treatment_cost DESC, patient_id LIMIT 20
"""


def complex_cases(spark: SparkSession, source: Source, patterns: Sequence[str] = ("x-ray", "surgery")) -> DataFrame:
    """Stays with at least one treatment matching each pattern (substring, case ignored)."""
    t = Tables.of(spark, source)
    desc = F.lower(F.col("description"))
    stays = having_all(t.treatment, "admission_id", [desc.contains(p.lower()) for p in patterns])
    return (stays.join(t.admission.select("admission_id", "patient_id"), "admission_id", "inner")
            .join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("admission_id", "patient_id", "patient_name"))


COMPLEX_CASES_SQL = """
WITH s AS (SELECT admission_id FROM treatment WHERE admission_id IS NOT NULL GROUP BY 1
           HAVING bool_or(contains(lower(description), 'x-ray')) AND bool_or(contains(lower(description), 'surgery')))
SELECT a.admission_id, a.patient_id, p.first_name || ' ' || p.last_name AS patient_name
FROM s JOIN admission a USING (admission_id) JOIN patient p ON p.patient_id = a.patient_id
"""


# --- prescriptions -------------------------------------------------------------------------------------

def top_medications(spark: SparkSession, source: Source, n: int = 25) -> DataFrame:
    """The ``n`` most prescribed drugs of the catalogue with their names; products that share a name stay separate."""
    t = Tables.of(spark, source)
    return (count_by(t.prescription, "med_id", "no_of_order").join(t.medication.select("med_id", "name"), "med_id")
            .select("med_id", "name", "no_of_order").orderBy(F.col("no_of_order").desc(), F.col("med_id").asc()).limit(n))


TOP_MEDICATIONS_SQL = """
SELECT m.med_id, m.name, count(*)::BIGINT AS no_of_order FROM prescription JOIN medication m USING (med_id) GROUP BY 1, 2
ORDER BY no_of_order DESC, med_id LIMIT 25
"""


def mean_prescriptions_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Mean prescriptions per registered patient, over patients with at least one."""
    t = Tables.of(spark, source)
    counts = registered(count_by(t.prescription, "patient_id", "_n"), t)
    return counts.agg((F.sum("_n").cast(T.DoubleType()) / F.count(F.lit(1))).alias("avg_no_of_prescription"))


MEAN_PRESCRIPTIONS_PER_PATIENT_SQL = """
WITH c AS (SELECT patient_id, count(*) AS n FROM prescription
           WHERE patient_id IN (SELECT patient_id FROM patient) GROUP BY 1)
SELECT CAST(avg(n) AS DOUBLE) AS avg_no_of_prescription FROM c
"""


def active_prescriptions(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Prescriptions covering ``as_of`` (both ends included), with their patients."""
    t = Tables.of(spark, source)
    day = F.lit(as_date(as_of))
    active = t.prescription.where((F.col("start_date") <= day) & (F.col("end_date") >= day))
    return (active.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("patient_id", "patient_name", "med_id", "dosage", "freq", "notes"))


ACTIVE_PRESCRIPTIONS_SQL = """
SELECT r.patient_id, p.first_name || ' ' || p.last_name AS patient_name, r.med_id, r.dosage, r.freq, r.notes
FROM prescription r JOIN patient p USING (patient_id)
WHERE r.start_date <= DATE '2025-11-15' AND r.end_date >= DATE '2025-11-15'
"""


# --- lab tests -----------------------------------------------------------------------------------------

def _test_volume(t: Tables, keep) -> DataFrame:
    counts = count_by(t.table("lab_result", "lab_test_id"), "lab_test_id", "no_of_lab_tests")
    return (t.lab_test.select("lab_test_id", "test_code").join(counts, "lab_test_id", "inner")
            .where(keep(F.col("no_of_lab_tests"))).orderBy("lab_test_id"))


def high_volume_lab_tests(spark: SparkSession, source: Source, min_count: int = 1000) -> DataFrame:
    """Catalogue tests with at least ``min_count`` results (pending included)."""
    return _test_volume(Tables.of(spark, source), lambda c: c >= min_count)


HIGH_VOLUME_LAB_TESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM lab_result)
SELECT t.lab_test_id, t.test_code, count(*)::BIGINT AS no_of_lab_tests
FROM r JOIN lab_test t USING (lab_test_id) GROUP BY 1, 2 HAVING count(*) >= 1000
"""


def tests_above(spark: SparkSession, source: Source, count: int = 1000) -> DataFrame:
    """Catalogue tests with strictly more than ``count`` results."""
    return _test_volume(Tables.of(spark, source), lambda c: c > count)


TESTS_ABOVE_SQL = HIGH_VOLUME_LAB_TESTS_SQL.replace(">= 1000", "> 1000")

_RESULT_COLS = ["patient_id", "patient_name", "lab_result_id", "lab_test_id", "sample_taken", "result_value",
                "units", "result_date"]


def _as_dates(df: DataFrame) -> DataFrame:
    return df.select("patient_id", "patient_name", "lab_result_id", "lab_test_id",
                     F.to_date("sample_taken").alias("sample_taken"), "result_value", "units",
                     F.to_date("result_date").alias("result_date"))


def patient_lab_results(spark: SparkSession, source: Source) -> DataFrame:
    """Every lab result of every registered patient, with its dates (all results, not only the latest)."""
    t = Tables.of(spark, source)
    results = t.table("lab_result", "patient_id", "lab_test_id", "sample_taken", "result_value", "units",
                      "result_date")
    return _as_dates(results.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
                     ).orderBy("patient_id", "lab_result_id")


PATIENT_LAB_RESULTS_SQL = """
SELECT DISTINCT r.patient_id, p.first_name || ' ' || p.last_name AS patient_name, r.lab_result_id, r.lab_test_id,
       CAST(r.sample_taken AS DATE) AS sample_taken, r.result_value, r.units, CAST(r.result_date AS DATE) AS result_date
FROM lab_result r JOIN patient p USING (patient_id)
"""


def _latest_result_order():
    return [F.col("result_date").isNotNull(), F.col("result_date"), F.col("lab_result_id")]


def latest_lab_result(spark: SparkSession, source: Source) -> DataFrame:
    """Each registered patient's latest lab result (pending last, ties to the larger id)."""
    t = Tables.of(spark, source)
    results = t.raw("lab_result").where(F.col("patient_id").isNotNull())
    latest = latest_per_key(results, "patient_id", _latest_result_order(),
                            ["lab_result_id", "lab_test_id", "sample_taken", "result_value", "units", "result_date"])
    return _as_dates(latest.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner"))


LATEST_LAB_RESULT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY patient_id
                                        ORDER BY result_date DESC NULLS LAST, lab_result_id DESC) AS rn
           FROM lab_result)
SELECT r.patient_id, p.first_name || ' ' || p.last_name AS patient_name, r.lab_result_id, r.lab_test_id,
       CAST(r.sample_taken AS DATE) AS sample_taken, r.result_value, r.units, CAST(r.result_date AS DATE) AS result_date
FROM r JOIN patient p USING (patient_id) WHERE r.rn = 1
"""


def _results_for_code(t: Tables, test_code: str) -> DataFrame:
    tests = t.lab_test.where(F.col("test_code") == F.lit(test_code)).select("lab_test_id", "test_code")
    return t.raw("lab_result").join(tests, "lab_test_id", "inner")


def test_values_by_code(spark: SparkSession, source: Source, test_code: str = "LT-102") -> DataFrame:
    """For one test code, each registered patient's distinct values with the latest time each was reported."""
    t = Tables.of(spark, source)
    groups = (_results_for_code(t, test_code)
              .groupBy("patient_id", "lab_test_id", "test_code", "result_value", "units")
              .agg(F.max("result_date").alias("result_date")))
    return (groups.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("patient_id", "patient_name", "lab_test_id", "test_code", "result_value", "units",
                    "result_date")
            .orderBy(F.col("result_date").desc_nulls_last(), "patient_id"))


TEST_VALUES_BY_CODE_SQL = """
WITH g AS (SELECT r.patient_id, r.lab_test_id, t.test_code, r.result_value, r.units, max(r.result_date) AS result_date
           FROM lab_result r JOIN lab_test t USING (lab_test_id) WHERE t.test_code = 'LT-102' GROUP BY 1, 2, 3, 4, 5)
SELECT g.patient_id, p.first_name || ' ' || p.last_name AS patient_name, g.lab_test_id, g.test_code, g.result_value,
       g.units, g.result_date
FROM g JOIN patient p USING (patient_id)
"""


def latest_test_result(spark: SparkSession, source: Source, test_code: str = "LT-102") -> DataFrame:
    """Each registered patient's latest result for one test code."""
    t = Tables.of(spark, source)
    results = _results_for_code(t, test_code).where(F.col("patient_id").isNotNull())
    latest = latest_per_key(results, "patient_id", _latest_result_order(),
                            ["lab_test_id", "test_code", "result_value", "units", "result_date"])
    return (latest.join(people(t, "patient", "patient_name", "strict"), "patient_id", "inner")
            .select("patient_id", "patient_name", "lab_test_id", "test_code", "result_value", "units",
                    "result_date"))


LATEST_TEST_RESULT_SQL = """
WITH r AS (SELECT r.*, t.test_code,
                  row_number() OVER (PARTITION BY r.patient_id
                                     ORDER BY r.result_date DESC NULLS LAST, r.lab_result_id DESC) AS rn
           FROM lab_result r JOIN lab_test t USING (lab_test_id) WHERE t.test_code = 'LT-102')
SELECT r.patient_id, p.first_name || ' ' || p.last_name AS patient_name, r.lab_test_id, r.test_code, r.result_value,
       r.units, r.result_date
FROM r JOIN patient p USING (patient_id) WHERE r.rn = 1
"""
