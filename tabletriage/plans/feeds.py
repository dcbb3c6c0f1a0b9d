"""Questions that need several feeds: who customers are and what they owe, what is left in stock, which references lead nowhere.

Each feed is reduced to the keys of the question before it is joined, so a customer or product that
a tenth of all rows name takes part in a join with a row, or a row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletriage.functions.columns import double_sum
from tabletriage.operators import business
from tabletriage.operators.quality import classify_missing
from tabletriage.plans.catalog import read_table, union_all
from tabletriage.plans.orders import unique_lines
from tabletriage.plans.stock import REORDER_THRESHOLD, stock
from tabletriage.plans.stores import write_table
from tabletriage.session import work_dir


def customer_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer that any feed names: latest contact details, orders and invoices."""
    contacts = business.latest_rows(read_table(spark, tables_dir, "contact_records").select(
        "customer_id", "name", "email", "updated_at"), ["customer_id"], [F.col("updated_at")]).drop("updated_at")
    orders = unique_lines(spark, tables_dir, ["customer_id", "order_id", "total_amount", "order_date"]).groupBy(
        "customer_id", "order_id").agg(F.sum("total_amount").alias("total"), F.max("order_date").alias("day")).groupBy(
        "customer_id").agg(F.count("order_id").alias("orders"), double_sum(F.col("total")).alias("revenue"),
                           F.max("day").alias("last_order_date"))
    current = business.latest_rows(read_table(spark, tables_dir, "invoice_records").select(
        "invoice_id", "customer_id", "amount", "status", "updated_at"), ["invoice_id"], [F.col("updated_at")])
    overdue = F.when(business.is_overdue(F.col("status")), F.col("amount"))
    invoices = current.groupBy("customer_id").agg(
        F.count("*").alias("invoices"), double_sum(F.col("amount")).alias("invoiced"), double_sum(overdue).alias("overdue_amount"))
    named = [feed.where("customer_id is not null") for feed in (contacts, orders, invoices)]
    return named[0].join(named[1], "customer_id", "full").join(named[2], "customer_id", "full").na.fill(
        0, ["orders", "revenue", "invoices", "invoiced", "overdue_amount"])


CUSTOMER_OVERVIEW_SQL = """
WITH lines AS (SELECT DISTINCT line_id, customer_id, order_id, total_amount, order_date FROM order_lines),
o AS (SELECT customer_id, count(DISTINCT order_id) AS orders, round(sum(total_amount), 6) AS revenue, max(order_date) AS last_order_date
      FROM lines GROUP BY customer_id),
current AS (SELECT * FROM invoice_records QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) = 1),
i AS (SELECT customer_id, count(*) AS invoices, round(sum(amount), 6) AS invoiced,
             round(sum(amount) FILTER (WHERE lower(trim(status)) = 'overdue'), 6) AS overdue_amount FROM current GROUP BY customer_id),
c AS (SELECT customer_id, name, email FROM contact_records
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
ids AS (SELECT customer_id FROM o UNION SELECT customer_id FROM i UNION SELECT customer_id FROM c)
SELECT ids.customer_id, name, email, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, last_order_date,
       coalesce(invoices, 0) AS invoices, coalesce(invoiced, 0) AS invoiced, coalesce(overdue_amount, 0) AS overdue_amount
FROM ids LEFT JOIN o USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN c USING (customer_id)
WHERE ids.customer_id IS NOT NULL
"""


def projected_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units expected per product: its latest count less what was ordered after it.

    Orders of later days join as one row per product and day; only lines of the day of the count
    itself are compared with its time one by one.
    """
    counted = business.latest_rows(stock(spark, tables_dir).select(
        F.upper(F.trim("sku")).alias("sku"), "snapshot_date", "last_updated", "stock_quantity"), ["sku"],
        [F.col("snapshot_date"), F.col("last_updated"), F.col("stock_quantity")])
    cuts = counted.select("sku", F.col("last_updated").alias("cut"), F.to_date("last_updated").alias("cut_day"))
    lines = unique_lines(spark, tables_dir, ["product_sku", "quantity", "ordered_at"]).where(
        "quantity is not null and ordered_at is not null").select(
        F.upper(F.trim("product_sku")).alias("sku"), F.to_date("ordered_at").alias("day"), "ordered_at", "quantity")
    later = lines.groupBy("sku", "day").agg(F.sum("quantity").alias("units")).join(cuts, "sku").where(
        F.col("day") > F.col("cut_day")).select("sku", "units")
    same_day = lines.join(cuts.withColumnRenamed("cut_day", "day"), ["sku", "day"]).where(
        F.col("ordered_at") > F.col("cut")).groupBy("sku").agg(F.sum("quantity").alias("units"))
    since = later.unionByName(same_day).groupBy("sku").agg(F.sum("units").alias("units_since"))
    expected = F.col("stock_quantity") - F.col("units_since")
    return counted.join(since, "sku", "left").na.fill(0, ["units_since"]).select(
        "sku", "snapshot_date", "stock_quantity", "units_since", expected.alias("expected_quantity"),
        (expected < REORDER_THRESHOLD).alias("low_stock"))


PROJECTED_STOCK_SQL = """
WITH counted AS (SELECT upper(trim(sku)) AS sku, snapshot_date, last_updated, stock_quantity FROM stock_levels
    QUALIFY row_number() OVER (PARTITION BY upper(trim(sku))
                               ORDER BY snapshot_date DESC, last_updated DESC, stock_quantity DESC NULLS LAST) = 1),
lines AS (SELECT DISTINCT line_id, upper(trim(product_sku)) AS sku, quantity, ordered_at FROM order_lines),
since AS (SELECT c.sku, coalesce(sum(l.quantity), 0)::BIGINT AS units_since
          FROM counted c LEFT JOIN lines l ON l.sku = c.sku AND l.ordered_at > c.last_updated GROUP BY c.sku)
SELECT sku, snapshot_date, stock_quantity, units_since, stock_quantity - units_since AS expected_quantity,
       stock_quantity - units_since < 10 AS low_stock
FROM counted JOIN since USING (sku)
"""

#: Columns that refer to another table's column.
REFERENCES = (("order_lines", "customer_id", "contact_records", "customer_id"),
              ("invoice_records", "customer_id", "contact_records", "customer_id"),
              ("order_lines", "product_sku", "stock_levels", "sku"),
              ("staff_roster", "manager_id", "staff_roster", "employee_id"))


def reference_values(rows: DataFrame, column: str, targets: DataFrame, target: str) -> DataFrame:
    """(value, rows, found) of every different value of ``column``.

    ``found`` is 'missing' (null or empty), 'exact' (there in ``targets``), 'loose' (there but for case and
    surrounding spaces) or 'orphan'.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    known = targets.select(F.col(target).alias("value")).where("value <> ''").distinct()
    alike = known.select(F.lower(F.trim("value")).alias("alike")).distinct().withColumn("is_alike", F.lit(True))
    found = F.when(F.coalesce("value", F.lit("")) == "", "missing").when(F.col("is_known"), "exact").when(
        F.col("is_alike"), "loose").otherwise("orphan")
    return values.join(known.withColumn("is_known", F.lit(True)), "value", "left").withColumn(
        "alike", F.lower(F.trim("value"))).join(alike, "alike", "left").select("value", "rows", found.alias("found"))


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to a new work folder and read back, so that it is computed once and its size is known."""
    path = work_dir(df.sparkSession, "references")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_references(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """How many rows of each referring column lead somewhere; rows that don't are written whole to ``quarantine``.

    That folder gets a versioned table for each reference, named ``<table>.<column>``; without one a new
    folder under the session's work folder is used.
    """
    checked = []
    for table, column, target_table, target in REFERENCES:
        rows = read_table(spark, tables_dir, table)
        values = _written(reference_values(rows, column, read_table(spark, tables_dir, target_table), target))
        # Written by themselves, few orphans are broadcast instead of shuffling all rows whole to find theirs.
        orphans = _written(values.where("found = 'orphan'").select(F.col("value").alias(column)))
        name = f"{table}.{column}"
        write_table(spark, rows.join(orphans, column, "left_semi").select(rows.columns), f"quarantine/{name}",
                    f"{quarantine}/{name}" if quarantine else None)
        groups = {"missing": "missing", "exact": "exact", "loose": "loose", "orphans": "orphan"}
        checked.append(values.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), *[
            F.coalesce(F.sum(F.when(F.col("found") == found, F.col("rows"))), F.lit(0)).alias(group)
            for group, found in groups.items()], F.count_if(F.col("found") == "orphan").alias("distinct_orphans")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return union_all(checked)


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE found = 'missing') AS missing, count(*) FILTER (WHERE found = 'exact') AS exact,
       count(*) FILTER (WHERE found = 'loose') AS loose, count(*) FILTER (WHERE found = 'orphan') AS orphans,
       count(DISTINCT value) FILTER (WHERE found = 'orphan') AS distinct_orphans
FROM (SELECT {column} AS value, CASE
        WHEN coalesce({column}, '') = '' THEN 'missing'
        WHEN {column} IN (SELECT {target} FROM {target_table} WHERE {target} <> '') THEN 'exact'
        WHEN lower(trim({column})) IN (SELECT lower(trim({target})) FROM {target_table} WHERE {target} <> '') THEN 'loose'
        ELSE 'orphan' END AS found FROM {table})""" for table, column, target_table, target in REFERENCES)

#: Tables whose files are delivered every day.
DAILY_FEEDS = ("order_lines", "invoice_records", "contact_records", "campaign_touches")
USUAL_DAYS = 7


def delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows of each feed on each day, beside the mean of the week before.

    The day is part of a file's path. Days without files are listed too, and a shortfall is
    rated like a share of missing values.
    """
    days = []
    for feed in DAILY_FEEDS:
        files = read_table(spark, tables_dir, feed).groupBy("drop_path").agg(F.count("*").alias("rows"))
        day = F.try_to_date(F.regexp_extract("drop_path", r"/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
        days.append(files.groupBy(day.alias("delivery_day")).agg(
            F.count("*").alias("files"), F.sum("rows").alias("rows")).select(F.lit(feed).alias("table_name"), "*"))
    found = union_all(days).where("delivery_day is not null")
    calendar = found.groupBy("table_name").agg(F.min("delivery_day").alias("first"), F.max("delivery_day").alias("last")).select(
        "table_name", "first", F.explode(F.sequence("first", "last")).alias("delivery_day"))
    before = Window.partitionBy("table_name").orderBy("delivery_day").rowsBetween(-USUAL_DAYS, -1)
    usual = F.when(F.date_diff("delivery_day", "first") >= USUAL_DAYS, F.avg("rows").over(before))
    shortfall = F.try_divide((F.col("usual_rows") - F.col("rows")) * 100, F.col("usual_rows"))
    return calendar.join(found, ["table_name", "delivery_day"], "left").na.fill(0, ["files", "rows"]).withColumn(
        "usual_rows", usual).withColumn("shortfall_pct", shortfall).select(
        "table_name", "delivery_day", "files", "rows", "usual_rows", "shortfall_pct",
        classify_missing(F.col("shortfall_pct"))[1].alias("severity"))


DELIVERY_GAPS_SQL = "WITH rows_of AS (" + " UNION ALL ".join(
    f"SELECT '{feed}' AS table_name, drop_path FROM {feed}" for feed in DAILY_FEEDS) + """),
dated AS (SELECT table_name, drop_path,
                 try_cast(replace(regexp_extract(drop_path, '/(\\d{4}/\\d{2}/\\d{2})/', 1), '/', '-') AS DATE) AS delivery_day
          FROM rows_of),
calendar AS (SELECT table_name, CAST(unnest(generate_series(min(delivery_day), max(delivery_day), INTERVAL 1 DAY)) AS DATE)
             AS delivery_day FROM dated GROUP BY table_name),
days AS (SELECT c.table_name, c.delivery_day, count(DISTINCT drop_path) AS files, count(drop_path) AS rows
         FROM calendar c LEFT JOIN dated USING (table_name, delivery_day) GROUP BY ALL),
usual AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(rows) OVER w END AS usual_rows FROM days
          WINDOW w AS (PARTITION BY table_name ORDER BY delivery_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
short AS (SELECT *, CASE WHEN usual_rows > 0 THEN (usual_rows - rows) * 100 / usual_rows END AS shortfall_pct FROM usual)
SELECT *, CASE WHEN shortfall_pct > 50 THEN 'high' WHEN shortfall_pct > 25 THEN 'medium' END AS severity FROM short
"""
