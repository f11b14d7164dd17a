"""Typed loading, saving and SQL views of the extract tables."""

import os

import pytest
from pyspark.sql import functions as F

from carepulse.sources.schema import FOREIGN_KEYS, SCHEMAS, TABLE_NAMES, primary_key, text_limits
from carepulse.sources.tables import Tables, save, scan


def test_every_table_loads_with_its_declared_schema(spark, odd):
    t = Tables(spark, odd)
    for name in TABLE_NAMES:
        df = t.raw(name)
        assert df.schema == SCHEMAS[name]
        assert df.columns[0] == primary_key(name)


def test_schema_registry_is_consistent():
    assert len(TABLE_NAMES) == 12
    for fk in FOREIGN_KEYS:
        assert fk.column in SCHEMAS[fk.child].fieldNames()
        assert fk.parent_key in SCHEMAS[fk.parent].fieldNames()
    assert dict(text_limits("patient"))["address"] == 255
    assert dict(text_limits("lab_test"))["name"] == 150


def test_feeds_with_copies_are_collapsed_others_are_not(spark, odd):
    t = Tables(spark, odd)
    raw = t.raw("appointment").count()
    assert t.table("appointment").count() == t.raw("appointment").select("appointment_id").distinct().count() < raw
    assert t.table("appointment", "doctor_id").count() == t.table("appointment").count()
    assert t.table("patient").count() == t.raw("patient").count()


def test_save_partitioned_and_read_back(spark, sf001, scratch_dir):
    invoices = scan(spark, sf001, "invoice").withColumn("year", F.year("invoice_date"))
    path = os.path.join(scratch_dir, "invoice_by_year")
    save(invoices, path, partition_by=["year"])
    back = spark.read.parquet(path)
    assert back.count() == invoices.count()
    assert back.where("year = 2024").count() == invoices.where("year = 2024").count()
    with pytest.raises(Exception):
        save(invoices, path)


def test_sql_views(spark, sf001):
    t = Tables(spark, sf001)
    t.register_views(prefix="cp_")
    assert spark.sql("SELECT count(*) FROM cp_appointment").first()[0] == t.table("appointment").count()
    assert spark.sql("SELECT count(*) FROM cp_patient").first()[0] == t.raw("patient").count()
