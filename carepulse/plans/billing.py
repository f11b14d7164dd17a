"""Billing reports: revenue by month, balances, the largest bills and invoice details.

Money stays decimal end to end; sums are widened to ``decimal(38,2)`` and means are divided once at high
scale and rounded once (see ``exact_mean``). Invoices and lines are aggregated per invoice or patient before
they meet the patient table, so a patient with many invoices never multiplies line counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.exprs import add_months, as_date, exact_mean, money, month_name_padded
from carepulse.operators.ops import latest_per_key
from carepulse.plans.common import REPORT_DATE, people
from carepulse.sources.tables import Tables

Source = "str | Tables"


def _zero_money():
    return F.lit(0).cast(T.DecimalType(38, 2))


# --- revenue -------------------------------------------------------------------------------------------

def revenue_by_calendar_month(spark: SparkSession, source: Source) -> DataFrame:
    """Invoice totals per month of the year, summed across all years (undated invoices left out)."""
    t = Tables.of(spark, source)
    dated = t.invoice.where(F.col("invoice_date").isNotNull())
    per_month = (dated.groupBy(F.month("invoice_date").cast(T.IntegerType()).alias("month_num"))
                 .agg(money(F.sum("total_amount")).alias("revenue")))
    name = month_name_padded(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)))
    return per_month.select("month_num", name.alias("month"), "revenue").orderBy("month_num")


REVENUE_BY_CALENDAR_MONTH_SQL = """
SELECT CAST(month(invoice_date) AS INTEGER) AS month_num, rpad(lower(monthname(min(invoice_date))), 9, ' ') AS month,
       CAST(sum(total_amount) AS DECIMAL(38, 2)) AS revenue
FROM invoice WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def trailing_revenue(spark: SparkSession, source: Source, as_of=REPORT_DATE, months: int = 12) -> DataFrame:
    """Revenue for each of the ``months`` calendar months ending with the month of ``as_of``, up to it.

    Months without invoices appear with zero, from a calendar of exactly ``months`` rows.
    """
    t = Tables.of(spark, source)
    ref = as_date(as_of)
    first = add_months(ref.replace(day=1), -(months - 1))
    calendar = spark.range(months).select(
        F.add_months(F.lit(first), F.col("id").cast(T.IntegerType())).alias("month_start"))
    window = t.invoice.where((F.col("invoice_date") >= F.lit(first)) & (F.col("invoice_date") <= F.lit(ref)))
    per_month = (window.groupBy(F.trunc("invoice_date", "month").alias("month_start"))
                 .agg(F.sum("total_amount").alias("revenue")))
    return (calendar.join(per_month, "month_start", "left")
            .select("month_start", F.coalesce(money(F.col("revenue")), _zero_money()).alias("revenue"))
            .orderBy("month_start"))


TRAILING_REVENUE_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month_start
                FROM generate_series(DATE '2024-12-01', DATE '2025-11-01', INTERVAL 1 MONTH) g(m)),
r AS (SELECT date_trunc('month', invoice_date) AS month_start, sum(total_amount) AS revenue FROM invoice
      WHERE invoice_date >= DATE '2024-12-01' AND invoice_date <= DATE '2025-11-15' GROUP BY 1)
SELECT m.month_start, CAST(coalesce(r.revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM months m LEFT JOIN r ON CAST(r.month_start AS DATE) = m.month_start ORDER BY 1
"""


# --- per-patient totals --------------------------------------------------------------------------------

def largest_bills(spark: SparkSession, source: Source, n: int = 50) -> DataFrame:
    """The ``n`` patients with the largest billed totals, with their invoice line counts.

    Totals and line counts are aggregated separately (lines per invoice first), so an invoice's total is
    never repeated once per line.
    """
    t = Tables.of(spark, source)
    totals = (t.invoice.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.sum("total_amount").alias("_total")))
    lines_per_invoice = t.invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_lines"))
    lines = (t.invoice.select("invoice_id", "patient_id").where(F.col("patient_id").isNotNull())
             .join(lines_per_invoice, "invoice_id", "inner")
             .groupBy("patient_id").agg(F.sum("_lines").alias("_lines")))
    return (people(t, "patient", "patient_name", "skip")
            .join(totals, "patient_id", "left").join(lines, "patient_id", "left")
            .select("patient_id", "patient_name",
                    F.coalesce(money(F.col("_total")), _zero_money()).alias("total_billing_amount"),
                    F.coalesce(F.col("_lines"), F.lit(0)).cast(T.LongType()).alias("no_of_invoice_line"))
            .orderBy(F.col("total_billing_amount").desc(), F.col("patient_id").asc())
            .limit(n))


LARGEST_BILLS_SQL = """
WITH tot AS (SELECT patient_id, sum(total_amount) AS total FROM invoice GROUP BY 1),
ln AS (SELECT i.patient_id, count(*) AS n FROM invoice_line l JOIN invoice i ON l.invoice_id = i.invoice_id GROUP BY 1)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name,
       CAST(coalesce(tot.total, 0) AS DECIMAL(38, 2)) AS total_billing_amount,
       coalesce(ln.n, 0)::BIGINT AS no_of_invoice_line
FROM patient p LEFT JOIN tot USING (patient_id) LEFT JOIN ln USING (patient_id)
ORDER BY total_billing_amount DESC, patient_id LIMIT 50
"""


def _due(t: Tables) -> DataFrame:
    owed = (F.col("total_amount") - F.col("paid_amount"))
    return (t.invoice.where(F.col("patient_id").isNotNull() & F.col("total_amount").isNotNull()
                            & F.col("paid_amount").isNotNull())
            .groupBy("patient_id").agg(F.sum(owed).alias("_due")))


def patient_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Amount still due per patient over all invoices (total minus paid), zero and negative included."""
    t = Tables.of(spark, source)
    return (people(t, "patient", "patient_name", "skip").join(_due(t), "patient_id", "left")
            .select("patient_id", "patient_name", F.coalesce(money(F.col("_due")), _zero_money()).alias("total_due"))
            .orderBy(F.col("total_due").desc(), "patient_id"))


PATIENT_BALANCES_SQL = """
WITH d AS (SELECT patient_id, sum(total_amount - paid_amount) AS due FROM invoice
           WHERE total_amount IS NOT NULL AND paid_amount IS NOT NULL GROUP BY 1)
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name,
       CAST(coalesce(d.due, 0) AS DECIMAL(38, 2)) AS total_due
FROM patient p LEFT JOIN d USING (patient_id)
"""


def outstanding_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Patients who still owe money (amount due above zero)."""
    t = Tables.of(spark, source)
    return (people(t, "patient", "patient_name", "skip").join(_due(t).where(F.col("_due") > 0), "patient_id", "inner")
            .select("patient_id", "patient_name", money(F.col("_due")).alias("total_due")))


OUTSTANDING_BALANCES_SQL = f"""
SELECT * FROM ({PATIENT_BALANCES_SQL}) b WHERE total_due > 0
"""


def unbilled_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Patients with no invoice at all, whatever its status."""
    t = Tables.of(spark, source)
    billed = t.invoice.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return people(t, "patient", "patient_name", "skip").join(billed, "patient_id", "left_anti")


UNBILLED_PATIENTS_SQL = """
SELECT p.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name FROM patient p
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.patient_id = p.patient_id)
"""


def latest_invoice_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Each patient's latest invoice (undated ones last, ties to the larger id); nulls if never billed."""
    t = Tables.of(spark, source)
    inv = t.invoice.where(F.col("patient_id").isNotNull())
    latest = latest_per_key(inv, "patient_id",
                            [F.col("invoice_date").isNotNull(), F.col("invoice_date"), F.col("invoice_id")],
                            ["invoice_date", "total_amount"])
    return (people(t, "patient", "patient_name", "strict").join(latest, "patient_id", "left")
            .select("patient_id", "patient_name", F.col("invoice_date").alias("last_invoice_date"), "total_amount"))


LATEST_INVOICE_PER_PATIENT_SQL = """
WITH r AS (SELECT patient_id, invoice_date, total_amount,
                  row_number() OVER (PARTITION BY patient_id
                                     ORDER BY invoice_date DESC NULLS LAST, invoice_id DESC) AS rn
           FROM invoice)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, r.invoice_date AS last_invoice_date,
       r.total_amount
FROM patient p LEFT JOIN r ON r.patient_id = p.patient_id AND r.rn = 1
"""


def billing_year_over_year(spark: SparkSession, source: Source, year: int = 2025) -> DataFrame:
    """Billed totals of the year before ``year`` and of ``year`` side by side, for every patient."""
    t = Tables.of(spark, source)
    prev_start, cur_start, end = dt.date(year - 1, 1, 1), dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    d = F.col("invoice_date")
    window = t.invoice.where((d >= F.lit(prev_start)) & (d < F.lit(end)) & F.col("patient_id").isNotNull())
    per_patient = window.groupBy("patient_id").agg(
        F.sum(F.when(d < F.lit(cur_start), F.col("total_amount"))).alias("_prev"),
        F.sum(F.when(d >= F.lit(cur_start), F.col("total_amount"))).alias("_cur"))
    return (people(t, "patient", "patient_name", "strict").join(per_patient, "patient_id", "left")
            .select("patient_id", "patient_name",
                    F.coalesce(money(F.col("_prev")), _zero_money()).alias("previous_year_bill"),
                    F.coalesce(money(F.col("_cur")), _zero_money()).alias("current_year_bill")))


BILLING_YEAR_OVER_YEAR_SQL = """
WITH y AS (SELECT patient_id,
                  sum(total_amount) FILTER (WHERE year(invoice_date) = 2024) AS prev,
                  sum(total_amount) FILTER (WHERE year(invoice_date) = 2025) AS cur
           FROM invoice GROUP BY 1)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
       CAST(coalesce(y.prev, 0) AS DECIMAL(38, 2)) AS previous_year_bill,
       CAST(coalesce(y.cur, 0) AS DECIMAL(38, 2)) AS current_year_bill
FROM patient p LEFT JOIN y USING (patient_id)
"""


# --- single invoice ------------------------------------------------------------------------------------

def _header(t: Tables, invoice_id: int) -> DataFrame:
    inv = t.invoice.where(F.col("invoice_id") == F.lit(invoice_id))
    return (inv.join(people(t, "patient", "patient_name", "skip"), "patient_id", "inner")
            .select("invoice_id", "patient_id", "patient_name", "invoice_date", "total_amount", "paid_amount",
                    "status", (F.col("total_amount") - F.col("paid_amount")).alias("remain_amount")))


def invoice_summary(spark: SparkSession, source: Source, invoice_id: int = 123) -> DataFrame:
    """Header of one invoice with its patient and the amount still to pay (lines are not read)."""
    return _header(Tables.of(spark, source), invoice_id)


INVOICE_SUMMARY_SQL = """
SELECT i.invoice_id, i.patient_id, concat_ws(' ', p.first_name, p.last_name) AS patient_name, i.invoice_date,
       i.total_amount, i.paid_amount, i.status, i.total_amount - i.paid_amount AS remain_amount
FROM invoice i JOIN patient p ON p.patient_id = i.patient_id WHERE i.invoice_id = 123
"""


def invoice_lines(spark: SparkSession, source: Source, invoice_id: int = 123) -> DataFrame:
    """One invoice's header repeated on each of its lines, with line amounts (quantity x unit price)."""
    t = Tables.of(spark, source)
    lines = t.invoice_line.where(F.col("invoice_id") == F.lit(invoice_id))
    return (_header(t, invoice_id).join(lines, "invoice_id", "left")
            .select("invoice_id", "patient_id", "patient_name", "invoice_date", "total_amount", "paid_amount",
                    "status", "remain_amount", "invoice_line_id", "item_desc", "quantity", "unit_price",
                    (F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")).alias("line_amount"))
            .orderBy("invoice_line_id"))


INVOICE_LINES_SQL = f"""
SELECT h.*, l.invoice_line_id, l.item_desc, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(21, 2)) AS line_amount
FROM ({INVOICE_SUMMARY_SQL}) h LEFT JOIN invoice_line l ON l.invoice_id = h.invoice_id
"""


# --- item prices ---------------------------------------------------------------------------------------

def mean_item_price(spark: SparkSession, source: Source) -> DataFrame:
    """Mean unit price per item description (quantity ignored), rounded once to cents."""
    t = Tables.of(spark, source)
    return (t.invoice_line.groupBy("item_desc").agg(exact_mean("unit_price", 2).alias("avg_value"))
            .orderBy(F.col("avg_value").desc_nulls_last(), F.col("item_desc").asc_nulls_last()))


def _cents_mean_sql(cents: str) -> str:
    return (f"CASE WHEN count({cents}) > 0 THEN sign(sum({cents})) * ((2 * abs(sum({cents})) + count({cents}))"
            f" // (2 * count({cents}))) / 100.0 END")


MEAN_ITEM_PRICE_SQL = f"""
WITH l AS (SELECT item_desc, CAST(round(unit_price * 100) AS HUGEINT) AS c FROM invoice_line)
SELECT item_desc, CAST({_cents_mean_sql('c')} AS DECIMAL(38, 2)) AS avg_value FROM l GROUP BY item_desc
"""


def top_line_values(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """The ``n`` item descriptions with the highest mean line value (quantity x unit price)."""
    t = Tables.of(spark, source)
    value = F.col("quantity").cast(T.DecimalType(10, 0)) * F.col("unit_price")
    return (t.invoice_line.groupBy("item_desc").agg(exact_mean(value, 2).alias("avg_value"))
            .orderBy(F.col("avg_value").desc_nulls_last(), F.col("item_desc").asc_nulls_last())
            .limit(n))


TOP_LINE_VALUES_SQL = f"""
WITH l AS (SELECT item_desc, CAST(quantity AS HUGEINT) * CAST(round(unit_price * 100) AS HUGEINT) AS c
           FROM invoice_line)
SELECT item_desc, CAST({_cents_mean_sql('c')} AS DECIMAL(38, 2)) AS avg_value FROM l GROUP BY item_desc
ORDER BY avg_value DESC NULLS LAST, item_desc ASC NULLS LAST LIMIT 10
"""


def top_mean_invoice(spark: SparkSession, source: Source, n: int = 10, min_invoices: int = 2) -> DataFrame:
    """The ``n`` patients with the highest mean invoice among those with at least ``min_invoices`` invoices.

    The count includes invoices without an amount; the mean does not. Patients are ranked on the rounded
    mean, undefined means first, then by id.
    """
    t = Tables.of(spark, source)
    per_patient = (t.invoice.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
                   .agg(exact_mean("total_amount", 2).alias("avg_inv_amount"),
                        F.count(F.lit(1)).alias("no_invoice"))
                   .where(F.col("no_invoice") >= min_invoices))
    return (people(t, "patient", "patient_name", "strict").join(per_patient, "patient_id", "inner")
            .select("patient_id", "patient_name", "avg_inv_amount", "no_invoice")
            .orderBy(F.col("avg_inv_amount").desc_nulls_first(), F.col("patient_id").asc())
            .limit(n))


TOP_MEAN_INVOICE_SQL = f"""
WITH i AS (SELECT patient_id, CAST(round(total_amount * 100) AS HUGEINT) AS c FROM invoice),
a AS (SELECT patient_id, CAST({_cents_mean_sql('c')} AS DECIMAL(38, 2)) AS avg_inv_amount, count(*) AS no_invoice
      FROM i GROUP BY patient_id HAVING count(*) >= 2)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, a.avg_inv_amount,
       a.no_invoice::BIGINT AS no_invoice
FROM a JOIN patient p USING (patient_id)
ORDER BY avg_inv_amount DESC NULLS FIRST, patient_id LIMIT 10
"""


# --- ageing --------------------------------------------------------------------------------------------

AGEING_BANDS = ("0-30 days", "31-60 days", "61-90 days", "91+ days", "undated")
NOT_COLLECTED = ("void", "cancelled", "canceled")


def invoice_ageing(spark: SparkSession, source: Source, as_of=REPORT_DATE) -> DataFrame:
    """Outstanding invoice amounts by age on ``as_of``, for collections.

    An invoice is outstanding when it isn't dated after ``as_of``, is neither void nor cancelled (in any case and with
    any spaces around) and its total minus paid amount is above zero (both known). Its age is the calendar days from
    its date to ``as_of``; those without a date have a band of their own. One row per band that has outstanding
    invoices: ageing_band, invoices, amount_due.
    """
    t = Tables.of(spark, source)
    ref = F.lit(as_date(as_of))
    due = F.col("total_amount") - F.col("paid_amount")
    collected = ~F.coalesce(F.lower(F.trim("status")).isin(*NOT_COLLECTED), F.lit(False))
    known_by_now = F.col("invoice_date").isNull() | (F.col("invoice_date") <= ref)
    open_invoices = t.invoice.where(known_by_now & collected & (due > 0))
    age = F.datediff(ref, F.col("invoice_date"))
    band = (F.when(age <= 30, AGEING_BANDS[0]).when(age <= 60, AGEING_BANDS[1])
            .when(age <= 90, AGEING_BANDS[2]).when(age > 90, AGEING_BANDS[3]).otherwise(AGEING_BANDS[4]))
    order = F.array_position(F.array(*[F.lit(b) for b in AGEING_BANDS]), F.col("ageing_band"))
    return (open_invoices.groupBy(band.alias("ageing_band"))
            .agg(F.count(F.lit(1)).alias("invoices"), money(F.sum(due)).alias("amount_due"))
            .orderBy(order))


INVOICE_AGEING_SQL = """
WITH o AS (SELECT DATE '2025-11-15' - invoice_date AS age, total_amount - paid_amount AS due FROM invoice
           WHERE (invoice_date IS NULL OR invoice_date <= DATE '2025-11-15') AND total_amount - paid_amount > 0
             AND coalesce(lower(trim(status)), '') NOT IN ('void', 'cancelled', 'canceled'))
SELECT CASE WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days' WHEN age <= 90 THEN '61-90 days'
            WHEN age > 90 THEN '91+ days' ELSE 'undated' END AS ageing_band,
       count(*)::BIGINT AS invoices, CAST(sum(due) AS DECIMAL(38, 2)) AS amount_due
FROM o GROUP BY 1
"""
