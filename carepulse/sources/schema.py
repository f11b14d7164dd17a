"""Declared schemas of the twelve clinical extract tables.

Every table is read with an explicit ``StructType``: nothing is inferred. The first column of each table is
its primary key. Text columns carry the maximum length the source database declares for them as column
metadata (``max_length``), which the type audit checks. Ids are 64-bit, timestamps have no time zone and
money is a fixed-point decimal, as in the extract files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS = T.TimestampNTZType()
TEXT = T.StringType()


def _text(name: str, max_length: int) -> T.StructField:
    return T.StructField(name, TEXT, True, {"max_length": max_length})


def _col(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _money(name: str, precision: int = 10) -> T.StructField:
    return T.StructField(name, T.DecimalType(precision, 2), True)


# Column names, types and declared text lengths of the source hospital database.
SCHEMAS: dict[str, T.StructType] = {
    "department": T.StructType([
        _col("dept_id", LONG), _text("name", 100), _text("floor", 10), _text("phone_ext", 10),
    ]),
    "doctor": T.StructType([
        _col("doctor_id", LONG), _text("first_name", 50), _text("last_name", 50), _col("dept_id", LONG),
        _text("specialization", 100), _text("phone", 20), _text("email", 150), _col("hire_date", DATE),
    ]),
    "patient": T.StructType([
        _col("patient_id", LONG), _text("first_name", 50), _text("last_name", 50), _text("gender", 10),
        _col("dob", DATE), _text("phone", 20), _text("email", 150), _text("address", 255),
        _text("blood_group", 10), _text("primary_insurance", 100),
    ]),
    "room": T.StructType([
        _col("room_id", LONG), _text("room_number", 20), _text("ward", 50), _col("bed_count", INT),
        _money("daily_charge"),
    ]),
    "appointment": T.StructType([
        _col("appointment_id", LONG), _col("patient_id", LONG), _col("doctor_id", LONG),
        _col("appt_datetime", TS), _text("reason", 255), _text("status", 50), _col("created_at", TS),
    ]),
    "admission": T.StructType([
        _col("admission_id", LONG), _col("patient_id", LONG), _col("admit_date", TS),
        _col("discharge_date", TS), _col("doctor_id", LONG), _col("room_id", LONG),
        _text("admit_reason", 255), _text("status", 50),
    ]),
    "treatment": T.StructType([
        _col("treatment_id", LONG), _col("admission_id", LONG), _col("appointment_id", LONG),
        _text("treatment_code", 20), _text("description", 255), _money("unit_cost"),
        _col("performed_on", TS),
    ]),
    "prescription": T.StructType([
        _col("prescription_id", LONG), _col("patient_id", LONG), _col("doctor_id", LONG),
        _col("med_id", LONG), _text("dosage", 100), _text("freq", 100), _col("start_date", DATE),
        _col("end_date", DATE), _text("notes", 255),
    ]),
    "lab_test": T.StructType([
        _col("lab_test_id", LONG), _text("test_code", 30), _text("name", 150), _text("normal_range", 100),
        _money("cost"),
    ]),
    "lab_result": T.StructType([
        _col("lab_result_id", LONG), _col("patient_id", LONG), _col("lab_test_id", LONG),
        _col("ordered_by", LONG), _col("sample_taken", TS), _text("result_value", 100), _text("units", 50),
        _col("result_date", TS),
    ]),
    "invoice": T.StructType([
        _col("invoice_id", LONG), _col("patient_id", LONG), _col("invoice_date", DATE),
        _money("total_amount", 12), _money("paid_amount", 12), _text("status", 50),
    ]),
    "invoice_line": T.StructType([
        _col("invoice_line_id", LONG), _col("invoice_id", LONG), _text("item_desc", 255),
        _col("quantity", INT), _money("unit_price"),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Further inputs that are not part of the extract: the drug catalogue and the nightly feed of booking changes.
SCHEMAS |= {
    "medication": T.StructType([
        _col("med_id", LONG), _col("name", TEXT), _col("form", TEXT), _col("strength", TEXT), _money("unit_price"),
    ]),
    "appointment_change": T.StructType([
        _col("change_id", LONG), _col("delivery_no", INT), _col("change_type", TEXT), _col("changed_at", TS),
        _col("appointment_id", LONG), _col("patient_id", LONG), _col("doctor_id", LONG), _col("appt_datetime", TS),
        _col("status", TEXT),
    ]),
}

# Feeds that may deliver the same row more than once. In these tables two rows with the same key are
# identical copies, so de-duplicating on the key alone removes exactly the repeated deliveries.
REDELIVERED: frozenset[str] = frozenset({"appointment", "lab_result"})


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return primary_key(self.parent)


# Single-column references between the extract tables. All are nullable; a null reference is valid. The drug
# catalogue is not part of the extract, so prescription.med_id has no parent here.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("doctor", "dept_id", "department"),
    ForeignKey("appointment", "patient_id", "patient"),
    ForeignKey("appointment", "doctor_id", "doctor"),
    ForeignKey("admission", "patient_id", "patient"),
    ForeignKey("admission", "doctor_id", "doctor"),
    ForeignKey("admission", "room_id", "room"),
    ForeignKey("treatment", "admission_id", "admission"),
    ForeignKey("treatment", "appointment_id", "appointment"),
    ForeignKey("prescription", "patient_id", "patient"),
    ForeignKey("prescription", "doctor_id", "doctor"),
    ForeignKey("lab_result", "patient_id", "patient"),
    ForeignKey("lab_result", "lab_test_id", "lab_test"),
    ForeignKey("lab_result", "ordered_by", "doctor"),
    ForeignKey("invoice", "patient_id", "patient"),
    ForeignKey("invoice_line", "invoice_id", "invoice"),
)


def schema_of(table: str) -> T.StructType:
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; expected one of {', '.join(SCHEMAS)}") from None


def primary_key(table: str) -> str:
    return schema_of(table).fields[0].name


def text_limits(table: str) -> list[tuple[str, int]]:
    """(column, declared maximum length) for every text column of a table, in schema order."""
    return [(f.name, f.metadata["max_length"]) for f in schema_of(table).fields if "max_length" in f.metadata]
