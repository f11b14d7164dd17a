"""One master record per person, with everything recorded under any of the person's registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.plans.patients import patient_record_linkage
from carepulse.runtime import mark_complete, new_output_dir, shared_dir
from carepulse.sources.tables import Tables

Source = str | Tables
MERGED = ("appointment", "admission", "invoice")
RUN_LABEL = "patient_master"


def patient_master(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Merge repeat registrations into one record per person, with the number of visits, stays and bills.

    Writes a new folder under ``target`` (by default the session's shared folder), marked complete when done, with
    ``person`` (patient_id, person_id) and the tables appointment, admission and invoice with their person_id, null
    for unregistered patients. Each detail of a person is the last one known, by patient_id.
    """
    t = Tables.of(spark, source)
    folder = new_output_dir(target or shared_dir(spark), RUN_LABEL)
    linked = patient_record_linkage(spark, t).select("patient_id", "person_id")
    (t.patient.select("patient_id").join(linked, "patient_id", "left")
     .select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id")).write.parquet(f"{folder}/person"))
    person_of = spark.read.parquet(f"{folder}/person")
    details = [c for c in t.patient.columns if c != "patient_id"]
    people = t.patient.join(person_of, "patient_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("patient_id"))).alias(c) for c in details])
    for name in MERGED:
        t.table(name).join(person_of, "patient_id", "left").write.parquet(f"{folder}/{name}")
        counts = (spark.read.parquet(f"{folder}/{name}").where("person_id is not null").groupBy("person_id")
                  .agg(F.count(F.lit(1)).alias(f"_{name}")))
        people = people.join(counts, "person_id", "left")
    mark_complete(spark, folder)
    return people.select("person_id", "registrations", "first_name", "last_name", "gender", "dob", "phone", "email",
                         "address", "blood_group", "primary_insurance",
                         *[F.coalesce(f"_{name}", F.lit(0)).alias(f"{name}s") for name in MERGED])
