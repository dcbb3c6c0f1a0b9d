"""Queries over invoice records: amounts, dates, current status and overdue money.

An invoice appears once per status change, so "current" views keep the row
with the latest ``updated_at`` per invoice; figures over raw rows count every
row as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletriage.functions.columns import double_sum, utc_date
from tabletriage.functions.text import parse_amount
from tabletriage.operators import business, cleaning, metrics, quality
from tabletriage.plans.catalog import read_table
from tabletriage.plans.stores import upsert_latest

TABLE = "invoice_records"
CURRENT_COLUMNS = ["invoice_id", "customer_id", "amount", "status", "invoice_date", "due_date", "updated_at",
                   "drop_path"]

# DuckDB spelling of the amount parser: keep digits, '.' and '-', then read what is left if it is a number.
_PARSED_TEXT = ("CASE WHEN regexp_matches(regexp_replace(amount_text, '[^0-9.-]', '', 'g'), "
                "'^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
                "THEN CAST(regexp_replace(amount_text, '[^0-9.-]', '', 'g') AS DOUBLE) END")


def invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def current_invoices(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per invoice: its latest version, carrying only ``columns`` (default: the current-table columns).

    Choosing the columns up front keeps the per-key aggregate narrow: fields
    inside its value struct cannot be pruned after it.
    """
    keep = ["invoice_id", "updated_at"] + [c for c in (columns or CURRENT_COLUMNS) if c not in ("invoice_id",
                                                                                                "updated_at")]
    return business.latest_rows(df.select(*keep), ["invoice_id"], [F.col("updated_at")])


def amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, average, extremes and non-null count of ``amount`` and of the parsed ``amount_text``."""
    return metrics.amount_stats(invoices(spark, tables_dir), cols=["amount", "amount_text"])


AMOUNT_STATS_SQL = f"""
WITH v AS (SELECT amount AS a, {_PARSED_TEXT} AS t FROM invoice_records)
SELECT 'amount' AS column_name, CAST(sum(CAST(a AS DECIMAL(38,6))) AS DOUBLE) AS total,
       CAST(sum(CAST(a AS DECIMAL(38,6))) AS DOUBLE) / count(a) AS average,
       min(a) AS minimum, max(a) AS maximum, count(a) AS non_null FROM v
UNION ALL
SELECT 'amount_text', CAST(sum(CAST(t AS DECIMAL(38,6))) AS DOUBLE),
       CAST(sum(CAST(t AS DECIMAL(38,6))) AS DOUBLE) / count(t), min(t), max(t), count(t) FROM v
"""


def amount_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount statistics for each export file, all files in one aggregate."""
    out = metrics.amount_stats(invoices(spark, tables_dir), cols=["amount"], by=["drop_path"])
    return out.select("drop_path", "total", "average", "minimum", "maximum", "non_null")


AMOUNT_STATS_BY_FILE_SQL = """
SELECT drop_path, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS total,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(amount) AS average,
       min(amount) AS minimum, max(amount) AS maximum, count(amount) AS non_null
FROM invoice_records GROUP BY drop_path
"""


def monthly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month of year of each invoice date column, years merged, null its own group."""
    return metrics.monthly_distribution(invoices(spark, tables_dir), cols=["invoice_date", "due_date", "updated_at"])


MONTHLY_DISTRIBUTION_SQL = """
SELECT 'invoice_date' AS column_name, CAST(month(invoice_date) AS INTEGER) AS month, count(*) AS rows
FROM invoice_records GROUP BY 2
UNION ALL
SELECT 'due_date', CAST(month(due_date) AS INTEGER), count(*) FROM invoice_records GROUP BY 2
UNION ALL
SELECT 'updated_at', CAST(month(timezone('UTC', updated_at)) AS INTEGER), count(*) FROM invoice_records GROUP BY 2
"""


def add_processed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice row stamped with the run time (shown for its keys)."""
    return cleaning.add_processed_date(invoices(spark, tables_dir)).select("invoice_id", "updated_at",
                                                                            "processed_date")


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice amounts as numbers: ``amount`` unchanged, ``amount_text`` parsed from free text."""
    df = invoices(spark, tables_dir)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        "invoice_id", "amount_text",
        parse_amount(F.col("amount"), types["amount"]).alias("amount_clean"),
        parse_amount(F.col("amount_text"), types["amount_text"]).alias("amount_text_clean"),
    )


PARSE_AMOUNTS_SQL = f"""
SELECT invoice_id, amount_text, CAST(amount AS DOUBLE) AS amount_clean, {_PARSED_TEXT} AS amount_text_clean
FROM invoice_records
"""


def negative_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One business alert per export file holding negative amounts."""
    out = quality.negative_amount_alerts(invoices(spark, tables_dir), cols=["amount"], by=["drop_path"])
    return out.select("drop_path", "column_name", "type", "severity", "affected_rows")


NEGATIVE_AMOUNT_ALERTS_SQL = """
SELECT drop_path, 'amount' AS column_name, 'BUSINESS' AS type, 'medium' AS severity, count(*) AS affected_rows
FROM invoice_records WHERE amount < 0 GROUP BY drop_path
"""


def latest_invoice_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Upsert invoice versions into the current-invoices table and return that table.

    The table lives under the shared checkpoint folder unless ``store`` names
    one; rerunning with the same or overlapping input leaves it unchanged.
    """
    df = invoices(spark, tables_dir).select(*CURRENT_COLUMNS)
    return upsert_latest(spark, df, "current_invoices", keys=["invoice_id"], order=["updated_at"], store=store)


_LATEST_SQL = """
SELECT invoice_id, customer_id, amount, status, invoice_date, due_date, updated_at, drop_path
FROM invoice_records QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) = 1
"""
LATEST_INVOICE_STATUS_SQL = _LATEST_SQL


def overdue_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and amount of invoices whose current status is overdue."""
    current = current_invoices(invoices(spark, tables_dir), ["status", "amount"])
    return business.overdue_totals(current)


OVERDUE_INVOICES_SQL = f"""
WITH cur AS ({_LATEST_SQL})
SELECT count(*) AS overdue_invoices, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS overdue_amount
FROM cur WHERE lower(trim(status)) = 'overdue'
"""


def overdue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: currently overdue invoices, their amount and the oldest due date."""
    current = current_invoices(invoices(spark, tables_dir), ["customer_id", "status", "amount", "due_date"]) \
        .filter(business.is_overdue(F.col("status")))
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_invoices"),
        double_sum(F.col("amount")).alias("overdue_amount"),
        F.min("due_date").alias("oldest_due_date"),
    )


OVERDUE_BY_CUSTOMER_SQL = f"""
WITH cur AS ({_LATEST_SQL})
SELECT customer_id, count(*) AS overdue_invoices,
       CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS overdue_amount, min(due_date) AS oldest_due_date
FROM cur WHERE lower(trim(status)) = 'overdue' GROUP BY customer_id
"""


def invoice_amount_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced amount of current invoices per calendar month, with the change from the previous month."""
    current = current_invoices(invoices(spark, tables_dir), ["invoice_date", "amount"])
    trend = business.period_trend(current, "invoice_date", "amount", value_name="amount",
                                  extra={"invoices": F.count(F.lit(1))})
    return trend.select("period", "invoices", "amount", "previous_amount", "change")


INVOICE_AMOUNT_TREND_SQL = f"""
WITH cur AS ({_LATEST_SQL}),
g AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS period, count(*) AS invoices,
             coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE), 0) AS amount
      FROM cur WHERE invoice_date IS NOT NULL GROUP BY 1)
SELECT period, invoices, amount, lag(amount) OVER (ORDER BY period) AS previous_amount,
       amount - lag(amount) OVER (ORDER BY period) AS change FROM g
"""


def receivables_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices open and overdue at each month's end, per currency, as they stood then.

    A version of an invoice stands from the end of its own month until the month of the next one.
    Versions are summed by that span before it is spread over its months, so an invoice that stays
    open for years adds no rows.
    """
    records = invoices(spark, tables_dir)
    status = F.lower(F.trim("status"))
    versions = records.select(
        "invoice_id", "updated_at", "amount", F.upper(F.trim("currency")).alias("currency"),
        (status == "overdue").alias("overdue"), status.isin("pending", "overdue").alias("open"),
        F.trunc(utc_date(F.col("updated_at"), records.schema["updated_at"].dataType), "month").alias("since"))
    end = versions.agg(F.add_months(F.max("since"), 1).alias("end"))
    following = F.lead("since").over(Window.partitionBy("invoice_id").orderBy("updated_at"))
    spans = versions.withColumn("until", following).where("open").groupBy("currency", "overdue", "since", "until").agg(
        F.count("*").alias("invoices"), F.sum("amount").alias("amount"))
    months = F.sequence("since", F.add_months("until", -1), F.expr("interval 1 month"))
    standing = spans.crossJoin(end).withColumn("until", F.coalesce("until", "end")).where("since < until").withColumn(
        "month", F.explode(months))

    def total(value: str, counted) -> list:
        return F.coalesce(counted(F.col(value)), F.lit(0)), F.coalesce(counted(F.when(F.col("overdue"), F.col(value))), F.lit(0))

    open_count, overdue_count = total("invoices", F.sum)
    open_amount, overdue_amount = total("amount", double_sum)
    return standing.groupBy(F.last_day("month").alias("month_end"), "currency").agg(
        open_count.alias("open_invoices"), open_amount.alias("open_amount"),
        overdue_count.alias("overdue_invoices"), overdue_amount.alias("overdue_amount"))


RECEIVABLES_BY_MONTH_SQL = """
WITH ends AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                                 INTERVAL 1 MONTH)) AS DATE) AS month FROM invoice_records),
stood AS (SELECT last_day(month) AS month_end, upper(trim(currency)) AS currency, amount, lower(trim(status)) AS status
          FROM ends JOIN invoice_records ON updated_at < month + INTERVAL 1 MONTH
          QUALIFY row_number() OVER (PARTITION BY month, invoice_id ORDER BY updated_at DESC) = 1)
SELECT month_end, currency, count(*) AS open_invoices, coalesce(round(sum(amount), 6), 0) AS open_amount,
       count(*) FILTER (WHERE status = 'overdue') AS overdue_invoices,
       coalesce(round(sum(amount) FILTER (WHERE status = 'overdue'), 6), 0) AS overdue_amount
FROM stood WHERE status IN ('pending', 'overdue') GROUP BY month_end, currency
"""
