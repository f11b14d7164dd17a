"""Releases and studies: lab values with flags, treatments given together, and stays without identities."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import day_diff
from carepulse.sources.tables import Tables

Source = str | Tables

SECRET_SETTING = "spark.carepulse.pseudonym.secret"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def lab_result_flags(spark: SparkSession, source: Source) -> DataFrame:
    """The number in each result of a catalogue test, and whether it is low, normal or high.

    Results that are not a plain number (with an optional H or L mark) have no value, and tests without a range
    'a-b', '<x' or '>x' no flag.
    """
    t = Tables.of(spark, source)

    def number(column: str, pattern: str):
        return F.regexp_extract(column, rf"(?U)^\s*{pattern}\s*\z", 1).try_cast("double")

    tests = t.lab_test.select(
        "lab_test_id", "test_code", number("normal_range", f"({NUMBER})-{NUMBER}").alias("_from"),
        number("normal_range", f"{NUMBER}-({NUMBER})").alias("_to"), number("normal_range", f"<({NUMBER})").alias("_below"),
        number("normal_range", f">({NUMBER})").alias("_above"))
    value = F.col("value")
    flag = (F.when((value < F.col("_from")) | (value <= F.col("_above")), "Low")
            .when((value > F.col("_to")) | (value >= F.col("_below")), "High")
            .when(value.isNotNull() & F.coalesce("_from", "_below", "_above").isNotNull(), "Normal"))
    return (t.table("lab_result", "patient_id", "lab_test_id", "result_value").join(tests, "lab_test_id")
            .withColumn("value", number("result_value", rf"(-?{NUMBER})(?:\s+[HL])?"))
            .select("lab_result_id", "patient_id", "test_code", "value", flag.alias("flag")))


LAB_RESULT_FLAGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT lab_result_id, patient_id, test_code, trim(normal_range) AS ok,
         TRY_CAST(regexp_extract(result_value, '^\s*(-?[0-9]+(\.[0-9]+)?)(\s+[HL])?\s*$', 1) AS DOUBLE) AS value
  FROM lab_result JOIN lab_test USING (lab_test_id)),
b AS (SELECT *, regexp_full_match(ok, '[0-9.]+-[0-9.]+') AS band, regexp_full_match(ok, '<[0-9.]+') AS below,
             regexp_full_match(ok, '>[0-9.]+') AS above FROM r)
SELECT lab_result_id, patient_id, test_code, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN band THEN CASE WHEN value < split_part(ok, '-', 1)::DOUBLE THEN 'Low'
                                WHEN value > split_part(ok, '-', 2)::DOUBLE THEN 'High' ELSE 'Normal' END
            WHEN below THEN CASE WHEN value >= ok[2:]::DOUBLE THEN 'High' ELSE 'Normal' END
            WHEN above THEN CASE WHEN value <= ok[2:]::DOUBLE THEN 'Low' ELSE 'Normal' END END AS flag
FROM b
"""


def treatment_combinations(spark: SparkSession, source: Source, least_stays: int = 5, one_in: int = 200) -> DataFrame:
    """Sets of two or more treatment codes that at least one in ``one_in`` stays, and ``least_stays``, hold whole.

    FP-growth finds every such set, of any size. ``lift`` compares a set's share of stays with what it would be if
    its codes were given independently.
    """
    stays = (Tables.of(spark, source).treatment.where("admission_id is not null and treatment_code is not null")
             .groupBy("admission_id").agg(F.collect_set("treatment_code").alias("items")))
    total = stays.count()
    least = max(least_stays, -(-total // one_in))
    found = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(stays).freqItemsets.where(F.col("freq") >= least)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("_code"), (F.col("freq") / total).alias("_share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    return (sets.select("*", F.explode("items").alias("_code")).join(single, "_code").groupBy("items", "freq")
            .agg(F.product("_share").alias("_expected"))
            .select(F.concat_ws(",", "items").alias("codes"), F.size("items").alias("size"), F.col("freq").alias("stays"),
                    (F.col("freq") / total).alias("support"), (F.col("freq") / total / F.col("_expected")).alias("lift")))


def research_stays(spark: SparkSession, source: Source, least_alike: int = 5) -> DataFrame:
    """Inpatient stays without identities, for patients whose traits at least ``least_alike`` patients share.

    Pseudonyms are keyed hashes. The key is the session setting ``spark.carepulse.pseudonym.secret``; without it
    each call draws its own, so two releases can't be linked. The key stays in the Python function and so out of
    query plans, which Spark logs.
    """
    t = Tables.of(spark, source)
    key = (spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)).encode()

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest())

    traits = ["birth_decade", "gender", "primary_insurance"]
    letter = F.upper(F.substring(F.regexp_replace("gender", r"(?U)^\s+", ""), 1, 1))
    firsts = t.admission.where("patient_id is not null").groupBy("patient_id").agg(F.min("admit_date").alias("_first"))
    patients = t.patient.select("patient_id", (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"),
                                F.when(letter.isin("F", "M"), letter).alias("gender"), "primary_insurance").join(firsts, "patient_id")
    common = (patients.groupBy(*traits).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least_alike)
              .toDF(*[f"_{c}" for c in traits], "_n"))
    released = (patients.join(common, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits], "left_semi")
                .withColumn("pseudonym", pseudonym("patient_id")))
    return t.admission.join(released, "patient_id").select(
        "pseudonym", *traits, day_diff("admit_date", "_first").alias("days_since_first"),
        day_diff("discharge_date", "admit_date").alias("length_days"), "admit_reason")
