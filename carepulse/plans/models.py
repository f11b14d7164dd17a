"""Predictive models on Spark ML: appointment no-shows and 30-day readmissions.

Features are computed with DataFrame operators and the models are Spark ML pipelines, so training and
scoring are distributed like any other job. Patient-history features ("what had happened to this patient
before this point in time") are running totals over each patient's event sequence, built with the day-split
operator of ``carepulse.operators.sequences`` so a placeholder patient with a huge history stays balanced.
Target encodings of doctors and visit reasons are learned from the training rows only; a training row's own
label is left out of its encoding.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import as_date, elapsed_seconds, midnight
from carepulse.operators.sequences import running_totals, with_neighbor
from carepulse.plans.common import REPORT_DATE
from carepulse.runtime import shared_dir
from carepulse.sources.tables import Tables

Source = "str | Tables"


def _encoded(train: DataFrame, rows: DataFrame, key: str, label: str, name: str, prior: float,
             strength: float = 20.0) -> DataFrame:
    """Add ``name``: label mean per ``key`` learned on ``train``, shrunk towards ``prior``.

    A training row's own label is taken out of its key's statistics, so the encoding never sees the label
    it is used to predict. Keys unseen in training (and null keys) get the prior.
    """
    stats = (train.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("_kn"), F.sum(label).alias("_ks")))
    out = rows.join(stats, key, "left")
    own = F.col("_kn").isNotNull() & F.col("_in_train")
    n = F.coalesce(F.col("_kn"), F.lit(0)) - F.when(own, 1).otherwise(0)
    s = F.coalesce(F.col("_ks"), F.lit(0.0)) - F.when(own, F.col(label)).otherwise(0.0)
    return out.withColumn(name, (s + strength * prior) / (n + strength)).drop("_kn", "_ks")


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit on a persisted copy of the training rows.

    The fit passes over its input many times (encoders, scaler, each optimiser iteration); keeping it in
    executor memory (spilling to disk) for the fit alone avoids re-deriving it each time.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def _probability(name: str) -> Column:
    return vector_to_array(F.col("probability"))[1].alias(name)


# --- no-shows ------------------------------------------------------------------------------------------

def _patient_history(appts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per labelled appointment: the patient's appointments and no-shows strictly before its booking time.

    Outcome events sit at their visit time, or where the visit was only entered later, at the time of entry; each labelled appointment adds a query event at the moment it
    was booked (its visit time when the booking time is unknown). Running totals over the merged sequence,
    with queries ordered before outcomes at equal times, count exactly the earlier visits.
    """
    outcomes = appts.where(F.col("patient_id").isNotNull() & F.col("appt_datetime").isNotNull()).select(
        "patient_id", F.greatest("appt_datetime", "created_at").alias("_t"),
        F.struct(F.lit(1).alias("k"), F.col("appointment_id").alias("id")).alias("_tb"),
        F.lit(1).alias("_n"), (F.col("status") == "No-Show").cast("int").alias("_ns"),
        (F.col("status") == "Completed").cast("int").alias("_nc"))
    queries = labelled.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.coalesce(F.col("created_at"), F.col("appt_datetime")).alias("_t"),
        F.struct(F.lit(0).alias("k"), F.col("appointment_id").alias("id")).alias("_tb"),
        F.lit(0).alias("_n"), F.lit(0).alias("_ns"), F.lit(0).alias("_nc"))
    events = outcomes.unionByName(queries).where(F.col("_t").isNotNull())
    totals = running_totals(events, "patient_id", "_t", "_tb",
                            {"prior_visits": F.col("_n"), "prior_no_shows": F.col("_ns"),
                             "prior_completed": F.col("_nc")})
    return totals.where(F.col("_tb.k") == 0).select(F.col("_tb.id").alias("appointment_id"), "prior_visits",
                                                     "prior_no_shows", "prior_completed")


def no_show_model(spark: SparkSession, source: Source, cutoff=dt.date(2025, 5, 15),
                  until=REPORT_DATE) -> DataFrame:
    """Train on labelled appointments before ``cutoff`` and score those from ``cutoff`` until ``until``.

    Label: status 'No-Show' is 1, 'Completed' is 0. Features known when a booking is entered: lead time
    from booking to visit, hour and weekday of the visit, the doctor and the visit reason (target encoded)
    and the patient's earlier visits and no-shows. Returns appointment_id and no_show_probability.
    """
    t = Tables.of(spark, source)
    appts = t.appointment
    labelled = (appts.where(F.col("status").isin("No-Show", "Completed") & F.col("appt_datetime").isNotNull())
                .withColumn("label", (F.col("status") == "No-Show").cast(T.DoubleType())))
    start, end = midnight(as_date(cutoff)), midnight(as_date(until))
    in_train = F.col("appt_datetime") < start
    in_score = (F.col("appt_datetime") >= start) & (F.col("appt_datetime") < end) & F.col("created_at").isNotNull()
    rows = labelled.where(in_train | in_score).withColumn("_in_train", in_train)
    rows = rows.join(_patient_history(appts, rows), "appointment_id", "left")
    lead_hours = F.floor(elapsed_seconds("created_at", "appt_datetime") / 3600)
    rows = rows.select(
        "appointment_id", "label", "_in_train", "doctor_id",
        F.coalesce(F.split(F.col("reason"), " - ").getItem(0), F.lit("")).alias("reason_group"),
        F.coalesce(lead_hours / 24.0, F.lit(0.0)).alias("lead_days"),
        F.col("created_at").isNull().cast(T.DoubleType()).alias("no_booking_time"),
        F.least(F.greatest(F.floor(F.coalesce(lead_hours, F.lit(0)) / (24 * 7)), F.lit(-1)), F.lit(16))
        .cast(T.DoubleType()).alias("_lead_week"),
        F.hour("appt_datetime").cast(T.DoubleType()).alias("_hour"),
        F.dayofweek("appt_datetime").cast(T.DoubleType()).alias("_dow"),
        F.coalesce(F.col("prior_visits"), F.lit(0)).cast(T.DoubleType()).alias("prior_visits"),
        ((F.coalesce(F.col("prior_no_shows"), F.lit(0)) + 0.1)
         / (F.coalesce(F.col("prior_no_shows"), F.lit(0)) + F.coalesce(F.col("prior_completed"), F.lit(0)) + 1.0))
        .alias("prior_no_show_rate"))
    # Encoding and fitting pass over the rows several times; materialise them once in the shared folder.
    shared_dir(spark)
    rows = rows.withColumn("_lead_week", F.col("_lead_week") + 1).checkpoint()
    train = rows.where(F.col("_in_train"))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rows = _encoded(train, rows, "doctor_id", "label", "doctor_rate", prior)
    rows = _encoded(train, rows, "reason_group", "label", "reason_rate", prior)
    categorical = ["_lead_week", "_hour", "_dow"]
    numeric = ["lead_days", "no_booking_time", "prior_visits", "prior_no_show_rate", "doctor_rate", "reason_rate"]
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=categorical, outputCols=[c + "_v" for c in categorical], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s"),
        VectorAssembler(inputCols=["_num_s"] + [c + "_v" for c in categorical], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ])
    model = _fit(pipeline, rows.where(F.col("_in_train")))
    scored = model.transform(rows.where(~F.col("_in_train")))
    return scored.select("appointment_id", _probability("no_show_probability"))


# --- readmissions --------------------------------------------------------------------------------------

def readmission_features(t: Tables, as_of=REPORT_DATE, within_days: int = 30) -> DataFrame:
    """One row per discharged stay with its 30-day readmission label and features.

    Label: the patient's next stay starts 0 to ``within_days`` calendar days after this discharge; null when
    the follow-up period has not ended by ``as_of``. Features: age at admission, earlier stays, length of
    stay, treatments and their cost, lab results taken before discharge, and the ward.
    """
    stays = t.admission.where(F.col("patient_id").isNotNull() & F.col("admit_date").isNotNull())
    seq = with_neighbor(stays.select("admission_id", "patient_id", "admit_date", "discharge_date", "room_id"),
                        "patient_id", "admit_date", "admission_id", ["admit_date"], "next", "next_")
    prior = running_totals(stays.select("admission_id", "patient_id", "admit_date"), "patient_id", "admit_date",
                           "admission_id", {"_upto": F.lit(1)}).select(
        "admission_id", (F.col("_upto") - 1).alias("prior_stays"))
    gap = F.datediff(F.to_date("next_admit_date"), F.to_date("discharge_date"))
    observed = F.to_date("discharge_date") <= F.lit(as_date(as_of) - dt.timedelta(days=within_days))
    label = (F.when(F.col("next_exists") & gap.between(0, within_days), 1.0)
             .when(observed, 0.0).otherwise(F.lit(None)).cast(T.DoubleType()))
    discharged = seq.where(F.col("discharge_date").isNotNull()).select(
        "admission_id", "patient_id", "admit_date", "discharge_date", "room_id", label.alias("label"))
    care = (t.treatment.where(F.col("admission_id").isNotNull()).groupBy("admission_id")
            .agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("treatments"),
                 F.coalesce(F.sum("unit_cost"), F.lit(0)).cast(T.DoubleType()).alias("treatment_cost")))
    labs = _labs_before_discharge(t, discharged)
    people = t.patient.select("patient_id", "dob")
    rooms = t.room.select("room_id", F.coalesce(F.col("ward"), F.lit("none")).alias("ward"))
    return (discharged.join(prior, "admission_id", "left").join(care, "admission_id", "left")
            .join(labs, "admission_id", "left").join(people, "patient_id", "left").join(rooms, "room_id", "left")
            .select("admission_id", "patient_id", "discharge_date", "label",
                    F.coalesce(F.datediff(F.to_date("admit_date"), F.col("dob")) / 365.25, F.lit(50.0))
                    .alias("age_years"),
                    F.col("dob").isNull().cast(T.DoubleType()).alias("no_age"),
                    F.col("prior_stays").cast(T.DoubleType()).alias("prior_stays"),
                    (elapsed_seconds("admit_date", "discharge_date").cast(T.DoubleType()) / 86_400)
                    .alias("stay_days"),
                    F.coalesce("treatments", F.lit(0.0)).alias("treatments"),
                    F.coalesce("treatment_cost", F.lit(0.0)).alias("treatment_cost"),
                    F.coalesce("labs_before", F.lit(0.0)).alias("labs_before"),
                    F.coalesce(F.col("ward"), F.lit("none")).alias("ward")))


def _labs_before_discharge(t: Tables, discharged: DataFrame) -> DataFrame:
    labs = (t.table("lab_result", "patient_id", "sample_taken")
            .where(F.col("patient_id").isNotNull() & F.col("sample_taken").isNotNull())
            .select("patient_id", F.col("sample_taken").alias("_t"),
                    F.struct(F.lit(0).alias("k"), F.col("lab_result_id").alias("id")).alias("_tb"),
                    F.lit(1).alias("_n")))
    queries = discharged.select(
        "patient_id", F.col("discharge_date").alias("_t"),
        F.struct(F.lit(1).alias("k"), F.col("admission_id").alias("id")).alias("_tb"), F.lit(0).alias("_n"))
    totals = running_totals(labs.unionByName(queries), "patient_id", "_t", "_tb", {"labs_before": F.col("_n")})
    return totals.where(F.col("_tb.k") == 1).select(F.col("_tb.id").alias("admission_id"),
                                                     F.col("labs_before").cast(T.DoubleType()))


def readmission_risk_model(spark: SparkSession, source: Source, as_of=REPORT_DATE,
                           train_before=dt.date(2025, 1, 1)) -> DataFrame:
    """Learn 30-day readmission risk from stays discharged before ``train_before``; score every stay.

    Returns one row per discharged stay: admission_id, patient_id, discharge_date, readmitted_30d (the
    observed label, null while follow-up is still running), readmission_probability and in_training.
    """
    t = Tables.of(spark, source)
    rows = readmission_features(t, as_of)
    in_train = (F.col("discharge_date") < midnight(as_date(train_before))) & F.col("label").isNotNull()
    shared_dir(spark)
    rows = rows.withColumn("in_training", in_train).checkpoint()
    numeric = ["age_years", "no_age", "prior_stays", "stay_days", "treatments", "treatment_cost", "labs_before"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="ward", outputCol="_ward_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ward_i"], outputCols=["_ward_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_s"),
        VectorAssembler(inputCols=["_num_s", "_ward_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    model = _fit(pipeline, rows.where(F.col("in_training")))
    scored = model.transform(rows)
    return scored.select("admission_id", "patient_id", "discharge_date",
                         F.col("label").cast(T.IntegerType()).alias("readmitted_30d"),
                         _probability("readmission_probability"), "in_training")
