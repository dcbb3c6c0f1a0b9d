"""Where the business tables live and how to load them.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The business tables every export lands in, largest first.
DOMAIN_TABLES = ("order_lines", "invoice_records", "contact_records", "stock_levels", "staff_roster",
                 "campaign_touches")

# Column holding the export file each row came from; bookkeeping, never profiled as data.
SOURCE_COLUMN = "drop_path"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, pairing them as a balanced tree.

    Each ``unionByName`` analyses the plan built so far; pairing keeps that
    work at n log n instead of n squared for many parts.
    """
    level = list(frames)
    while len(level) > 1:
        level = [level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0]


# Column names and kinds of the business tables, used only to spell out reference SQL.
DOMAIN_COLUMNS: dict[str, dict[str, str]] = {
    "order_lines": {
        "line_id": "number", "order_id": "text", "line_no": "number", "customer_id": "text",
        "product_sku": "text", "quantity": "number", "unit_price": "number", "total_amount": "number",
        "order_date": "date", "ordered_at": "time", "sales_rep": "text", "channel": "text",
        "ingested_at": "time", "drop_path": "text",
    },
    "invoice_records": {
        "invoice_id": "text", "customer_id": "text", "customer_name": "text", "amount": "number",
        "amount_text": "text", "currency": "text", "invoice_date": "date", "due_date": "date",
        "status": "text", "email": "text", "memo": "text", "updated_at": "time", "drop_path": "text",
    },
    "contact_records": {
        "customer_id": "text", "name": "text", "email": "text", "city": "text", "state": "text",
        "country": "text", "phone": "text", "signup_date": "date", "tags": "list", "updated_at": "time",
        "drop_path": "text",
    },
    "stock_levels": {
        "sku": "text", "product_name": "text", "category": "text", "stock_quantity": "number",
        "price": "number", "supplier": "text", "warehouse": "text", "snapshot_date": "date",
        "last_updated": "time", "drop_path": "text",
    },
    "staff_roster": {
        "employee_id": "text", "name": "text", "department": "text", "position": "text", "salary": "number",
        "hire_date": "date", "team": "text", "manager_id": "text", "updated_at": "time", "drop_path": "text",
    },
    "campaign_touches": {
        "touch_id": "number", "campaign": "text", "source": "text", "medium": "text", "channel": "text",
        "lead_id": "text", "impressions": "number", "clicks": "number", "conversions": "number",
        "views": "number", "cost": "number", "touched_at": "time", "received_at": "time", "drop_path": "text",
    },
}


def sql_missing(name: str, kind: str) -> str:
    """DuckDB predicate for a missing value of a column of the given kind."""
    quoted = f'"{name}"'
    if kind == "text":
        return f"({quoted} IS NULL OR {quoted} = '')"
    return f"{quoted} IS NULL"
