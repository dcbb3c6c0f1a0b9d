"""Queries over sales order lines: volumes, products, revenue and arrival delays.

About 1% of lines are re-sent as exact copies (same ``line_id``). Figures
about sales (revenue, lines, orders, trends) count each line once; figures
about the files as delivered (volumes, products, profiles) count rows as stored.
One product holds about a tenth of all lines: every grouping here combines
map-side before its shuffle, so that hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.functions.columns import double_sum
from tabletriage.operators import business, metrics, profile
from tabletriage.plans.catalog import DOMAIN_COLUMNS, read_table, sql_missing
from tabletriage.plans.stores import write_table

TABLE = "order_lines"


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def unique_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Order lines with re-sent copies removed, carrying ``columns`` (default: all)."""
    return business.dedupe_by_key(order_lines(spark, tables_dir), ["line_id"], columns)


def quantity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, average and maximum ordered quantity over all rows as stored."""
    return metrics.quantity_stats(order_lines(spark, tables_dir), cols=["quantity"])


QUANTITY_STATS_SQL = """
SELECT 'quantity' AS column_name, CAST(sum(quantity) AS BIGINT) AS total,
       sum(quantity) / count(quantity) AS average, max(quantity) AS maximum FROM order_lines
"""


def quantity_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity total, average and maximum of each export file."""
    out = metrics.quantity_stats(order_lines(spark, tables_dir), cols=["quantity"], by=["drop_path"])
    return out.select("drop_path", "total", "average", "maximum")


QUANTITY_STATS_BY_FILE_SQL = """
SELECT drop_path, CAST(sum(quantity) AS BIGINT) AS total, sum(quantity) / count(quantity) AS average,
       max(quantity) AS maximum FROM order_lines GROUP BY drop_path
"""


def unique_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct product codes sold, null counted as one value."""
    return metrics.unique_values(order_lines(spark, tables_dir), ["product_sku"])


UNIQUE_PRODUCTS_SQL = """
SELECT 'product_sku' AS column_name, count(*) AS distinct_values
FROM (SELECT DISTINCT product_sku FROM order_lines)
"""


def unique_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null product codes of each export file (HLL sketch, under 1% error)."""
    return order_lines(spark, tables_dir).groupBy("drop_path").agg(
        profile.approx_distinct(F.col("product_sku")).alias("distinct_products"))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, orders and revenue, each line counted once."""
    lines = unique_lines(spark, tables_dir, ["order_id", "total_amount"])
    return lines.agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.count_distinct("order_id").alias("orders"),
        double_sum(F.col("total_amount")).alias("revenue"),
    )


SALES_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT count(DISTINCT line_id) AS sales_lines, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(38,6))) AS DOUBLE) AS revenue FROM l
"""


def revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month of order date, with the change from the previous month that has data."""
    trend = business.period_trend(unique_lines(spark, tables_dir, ["order_date", "total_amount"]), "order_date",
                                  "total_amount")
    return trend.select("period", "revenue", "previous_revenue", "change")


REVENUE_TREND_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE order_date IS NOT NULL),
g AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS period,
             coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,6))) AS DOUBLE), 0) AS revenue FROM l GROUP BY 1)
SELECT period, revenue, lag(revenue) OVER (ORDER BY period) AS previous_revenue,
       revenue - lag(revenue) OVER (ORDER BY period) AS change FROM g
"""


def top_sales_reps(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sales reps (trimmed names) with the most revenue."""
    reps = business.rep_performance(unique_lines(spark, tables_dir, ["sales_rep", "total_amount", "order_id"]))
    return business.rank_top(reps, "revenue", "sales_rep", k).select("rank", "sales_rep", "revenue", "orders",
                                                                      "lines")


TOP_SALES_REPS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE sales_rep IS NOT NULL),
g AS (SELECT trim(sales_rep) AS sales_rep,
             coalesce(CAST(sum(CAST(total_amount AS DECIMAL(38,6))) AS DOUBLE), 0) AS revenue,
             count(DISTINCT order_id) AS orders, count(*) AS lines FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, sales_rep) AS INTEGER) AS rank, sales_rep, revenue, orders, lines
FROM g QUALIFY rank <= 10
"""


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: lines, lines arriving more than 24 hours after ordering, largest delay."""
    return business.arrival_lateness(unique_lines(spark, tables_dir, ["ordered_at", "ingested_at"]))


LATE_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT line_id, ordered_at, ingested_at FROM order_lines WHERE ordered_at IS NOT NULL)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ordered_at) > 86400000000) AS late_lines,
       max((epoch_us(ingested_at) - epoch_us(ordered_at)) / 3.6e9) AS max_delay_hours
FROM l GROUP BY 1
"""


def dedupe_order_lines(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the order lines with re-sent copies removed as a table, and return it."""
    return write_table(spark, unique_lines(spark, tables_dir), "unique_order_lines", store)


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"


def profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and uniqueness of every order-line column within each export file, in one pass."""
    out = profile.profile_with_shares(order_lines(spark, tables_dir), by=["drop_path"])
    return out.select("drop_path", "column_name", "rows", "completeness_pct", "uniqueness_pct")


def _profile_by_file_sql() -> str:
    parts = []
    for name, kind in DOMAIN_COLUMNS[TABLE].items():
        if name == "drop_path":
            continue
        parts.append(
            f"SELECT drop_path, '{name}' AS column_name, count(*) AS rows, "
            f"(count(*) - count(*) FILTER (WHERE {sql_missing(name, kind)})) * 100.0 / count(*) AS completeness_pct, "
            f"(count(DISTINCT \"{name}\") + max(CASE WHEN \"{name}\" IS NULL THEN 1 ELSE 0 END)) * 100.0 / count(*) "
            f"AS uniqueness_pct FROM order_lines GROUP BY drop_path")
    return "\nUNION ALL\n".join(parts)


PROFILE_BY_FILE_SQL = _profile_by_file_sql()
