"""Every business-table query equals its reference SQL (DuckDB) on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_for
from tabletriage.plans import campaigns, contacts, feeds, invoices, orders, staff, stock, tables

CASES = [
    (invoices.amount_stats, invoices.AMOUNT_STATS_SQL),
    (invoices.amount_stats_by_file, invoices.AMOUNT_STATS_BY_FILE_SQL),
    (invoices.monthly_distribution, invoices.MONTHLY_DISTRIBUTION_SQL),
    (invoices.parse_amounts, invoices.PARSE_AMOUNTS_SQL),
    (invoices.negative_amount_alerts, invoices.NEGATIVE_AMOUNT_ALERTS_SQL),
    (invoices.latest_invoice_status, invoices.LATEST_INVOICE_STATUS_SQL),
    (invoices.overdue_invoices, invoices.OVERDUE_INVOICES_SQL),
    (invoices.overdue_by_customer, invoices.OVERDUE_BY_CUSTOMER_SQL),
    (invoices.invoice_amount_trend, invoices.INVOICE_AMOUNT_TREND_SQL),
    (orders.quantity_stats, orders.QUANTITY_STATS_SQL),
    (orders.quantity_stats_by_file, orders.QUANTITY_STATS_BY_FILE_SQL),
    (orders.unique_products, orders.UNIQUE_PRODUCTS_SQL),
    (orders.sales_totals, orders.SALES_TOTALS_SQL),
    (orders.revenue_trend, orders.REVENUE_TREND_SQL),
    (orders.top_sales_reps, orders.TOP_SALES_REPS_SQL),
    (orders.late_order_lines, orders.LATE_ORDER_LINES_SQL),
    (orders.dedupe_order_lines, orders.DEDUPE_ORDER_LINES_SQL),
    (orders.profile_by_file, orders.PROFILE_BY_FILE_SQL),
    (contacts.trim_strings, contacts.TRIM_STRINGS_SQL),
    (contacts.extract_email_domain, contacts.EXTRACT_EMAIL_DOMAIN_SQL),
    (contacts.top_email_domains, contacts.TOP_EMAIL_DOMAINS_SQL),
    (contacts.top_email_domains_by_file, contacts.TOP_EMAIL_DOMAINS_BY_FILE_SQL),
    (contacts.top_locations, contacts.TOP_LOCATIONS_SQL),
    (contacts.merge_contact_changes, contacts.MERGE_CONTACT_CHANGES_SQL),
    (stock.low_stock, stock.LOW_STOCK_SQL),
    (stock.out_of_stock, stock.OUT_OF_STOCK_SQL),
    (stock.average_stock, stock.AVERAGE_STOCK_SQL),
    (stock.out_of_stock_alerts, stock.OUT_OF_STOCK_ALERTS_SQL),
    (stock.current_stock, stock.CURRENT_STOCK_SQL),
    (stock.low_stock_by_warehouse, stock.LOW_STOCK_BY_WAREHOUSE_SQL),
    (staff.department_headcount, staff.DEPARTMENT_HEADCOUNT_SQL),
    (staff.salary_stats, staff.SALARY_STATS_SQL),
    (staff.salary_by_department, staff.SALARY_BY_DEPARTMENT_SQL),
    (staff.drop_empty_rows, staff.DROP_EMPTY_ROWS_SQL),
    (campaigns.unique_campaigns, campaigns.UNIQUE_CAMPAIGNS_SQL),
    (campaigns.conversion_totals, campaigns.CONVERSION_TOTALS_SQL),
    (campaigns.conversion_rates, campaigns.CONVERSION_RATES_SQL),
    (campaigns.top_campaigns, campaigns.TOP_CAMPAIGNS_SQL),
    (feeds.customer_overview, feeds.CUSTOMER_OVERVIEW_SQL),
    (feeds.projected_stock, feeds.PROJECTED_STOCK_SQL),
    (feeds.check_references, feeds.CHECK_REFERENCES_SQL),
    (feeds.delivery_gaps, feeds.DELIVERY_GAPS_SQL),
    (invoices.receivables_by_month, invoices.RECEIVABLES_BY_MONTH_SQL),
    (campaigns.first_touch_conversions, campaigns.FIRST_TOUCH_CONVERSIONS_SQL),
    (tables.completeness, tables.COMPLETENESS_SQL),
    (tables.uniqueness, tables.UNIQUENESS_SQL),
    (tables.detect_column_roles, tables.DETECT_COLUMN_ROLES_SQL),
    (tables.missing_value_alerts, tables.MISSING_VALUE_ALERTS_SQL),
    (tables.file_overview_by_drop, tables.FILE_OVERVIEW_BY_DROP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(tables_dir):
    return duckdb_for(tables_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, tables_dir, con, query, sql):
    result = query(spark, tables_dir)
    only_spark, only_sql, n_spark, n_sql = diff(result, con, sql)
    assert n_spark > 0, "a query that returns no rows proves nothing"
    assert not only_spark and not only_sql, (only_spark, only_sql)
    assert n_spark == n_sql


def test_approximate_counts_stay_within_bounds(spark, sf001):
    exact = {r["column_name"]: r["distinct_values"] for r in tables.uniqueness(spark, sf001)
             .filter("table_name = 'order_lines'").collect()}
    approx = tables.uniqueness_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for row in approx:
        assert abs(row["distinct_values"] - exact[row["column_name"]]) <= 0.05 * exact[row["column_name"]]


def test_approximate_products_per_file(spark, sf001):
    con = duckdb_for(sf001)
    exact = dict(con.execute("SELECT drop_path, count(DISTINCT product_sku) FROM order_lines GROUP BY 1").fetchall())
    for row in orders.unique_products_approx(spark, sf001).collect():
        want = exact[row["drop_path"]]
        bound = 1 if want < 20 else 0.05 * want
        assert abs(row["distinct_products"] - want) <= bound


def test_overview_counts_every_row(spark, sf001):
    con = duckdb_for(sf001)
    for row in tables.dataset_overview(spark, sf001).collect():
        assert row["row_count"] == con.execute(f"SELECT count(*) FROM {row['table_name']}").fetchone()[0]
        assert row["column_count"] == len(row["columns"])


def test_custom_insights_follow_the_rules(spark, sf001):
    rows = tables.custom_insights(spark, sf001).collect()
    con = duckdb_for(sf001)
    assert rows
    by_key = {(r["rule_id"], r["table_name"], r["column_name"]): r for r in rows}
    assert len(by_key) == len(rows)
    shipping_free = [r for r in rows if r["label"] == "Total Shipping"]
    assert not shipping_free
    supplier = by_key[(6, "stock_levels", "supplier")]
    assert supplier["number"] == con.execute("SELECT count(DISTINCT supplier) FROM stock_levels").fetchone()[0]
    phones = by_key[(7, "contact_records", "phone")]
    want = con.execute("SELECT count(*) FILTER (WHERE phone IS NULL OR phone = '') * 100.0 / count(*) "
                   "FROM contact_records").fetchone()[0]
    assert abs(phones["number"] - want) < 1e-9
    hire = by_key[(4, "staff_roster", "hire_date")]
    earliest = con.execute("SELECT min(hire_date) FROM staff_roster").fetchone()[0]
    assert hire["number"] is None and hire["value"] == str(earliest)
