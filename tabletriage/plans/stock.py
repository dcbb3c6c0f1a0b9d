"""Queries over stock snapshots: low and zero stock, averages, alerts and the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.operators import business, metrics, quality
from tabletriage.plans.catalog import read_table

TABLE = "stock_levels"
REORDER_THRESHOLD = 10


def stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.stock_stats(stock(spark, tables_dir), cols=["stock_quantity"], threshold=REORDER_THRESHOLD)


def low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows below the reorder threshold out of all rows."""
    return _stats(spark, tables_dir).select("column_name", "threshold", "low", "rows")


LOW_STOCK_SQL = """
SELECT 'stock_quantity' AS column_name, 10 AS threshold, count(*) FILTER (WHERE stock_quantity < 10) AS low,
       count(*) AS rows FROM stock_levels
"""


def out_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with exactly zero units."""
    return _stats(spark, tables_dir).select("column_name", "out")


OUT_OF_STOCK_SQL = """
SELECT 'stock_quantity' AS column_name, count(*) FILTER (WHERE stock_quantity = 0) AS out FROM stock_levels
"""


def average_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stock level over the rows that have one."""
    return _stats(spark, tables_dir).select("column_name", "average")


AVERAGE_STOCK_SQL = "SELECT 'stock_quantity' AS column_name, avg(stock_quantity) AS average FROM stock_levels"


def out_of_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One high-severity alert per export file showing zero stock."""
    out = quality.out_of_stock_alerts(stock(spark, tables_dir), cols=["stock_quantity"], by=["drop_path"])
    return out.select("drop_path", "column_name", "type", "severity", "affected_rows")


OUT_OF_STOCK_ALERTS_SQL = """
SELECT drop_path, 'stock_quantity' AS column_name, 'BUSINESS' AS type, 'high' AS severity, count(*) AS affected_rows
FROM stock_levels WHERE stock_quantity = 0 GROUP BY drop_path
"""


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot per (sku, warehouse): newest date, then newest update, then most stock (null last)."""
    df = stock(spark, tables_dir).select("sku", "warehouse", "snapshot_date", "stock_quantity", "price",
                                         "last_updated")
    return business.latest_rows(df, ["sku", "warehouse"],
                                [F.col("snapshot_date"), F.col("last_updated"), F.col("stock_quantity")])


CURRENT_STOCK_SQL = """
SELECT sku, warehouse, snapshot_date, stock_quantity, price, last_updated FROM stock_levels
QUALIFY row_number() OVER (PARTITION BY sku, warehouse
                           ORDER BY snapshot_date DESC, last_updated DESC, stock_quantity DESC NULLS LAST) = 1
"""


def low_stock_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, low, out-of-stock and average stock per warehouse and snapshot date."""
    out = metrics.stock_stats(stock(spark, tables_dir), cols=["stock_quantity"], threshold=REORDER_THRESHOLD,
                              by=["warehouse", "snapshot_date"])
    return out.select("warehouse", "snapshot_date", "rows", "low", "out", F.col("average").alias("average_stock"))


LOW_STOCK_BY_WAREHOUSE_SQL = """
SELECT warehouse, snapshot_date, count(*) AS rows, count(*) FILTER (WHERE stock_quantity < 10) AS low,
       count(*) FILTER (WHERE stock_quantity = 0) AS out, avg(stock_quantity) AS average_stock
FROM stock_levels GROUP BY warehouse, snapshot_date
"""
