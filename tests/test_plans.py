"""Plan shape: built-in expressions only, pruned scans, and one scan per profile however wide the table."""

from __future__ import annotations

import re

import pytest

from tabletriage.plans import campaigns, contacts, invoices, orders, staff, stock, tables

QUERIES = [invoices.amount_stats, invoices.overdue_invoices, invoices.invoice_amount_trend, orders.sales_totals,
           orders.revenue_trend, orders.top_sales_reps, orders.profile_by_file, contacts.top_locations,
           contacts.top_email_domains_by_file, stock.current_stock, staff.salary_by_department,
           campaigns.top_campaigns, tables.completeness, tables.uniqueness, tables.missing_value_alerts]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_the_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(invoices.overdue_invoices(spark, sf001))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"invoice_id", "updated_at", "status", "amount"}


def test_one_scan_per_table_however_many_columns(spark, sf001):
    for query in (tables.completeness, tables.uniqueness, orders.profile_by_file):
        plan = _plan(query(spark, sf001))
        scans = len(re.findall(r"FileScan parquet", plan))
        expected = 1 if query is orders.profile_by_file else 6
        assert scans <= expected, (query.__name__, scans)


def test_top_k_limits_before_the_final_step(spark, sf001):
    plan = _plan(contacts.top_email_domains(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_alike_files_share_one_scan(spark, scratch):
    import os
    from tabletriage.plans.folder import FolderRun
    root = os.path.join(scratch, "landing")
    for i in range(6):
        # Files made up for the test: six exports with one header, one with another.
        path = os.path.join(root, f"day{i}", "orders.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write("order_no,qty\n" + "".join(f"o{i}{j},{j}\n" for j in range(3)))
    with open(os.path.join(root, "other.csv"), "w") as handle:
        handle.write("qty,order_no\n1,x\n")
    run = FolderRun(spark, root, persist=False)
    assert sorted(len(g.files) for g in run.scan.groups) == [1, 6]
    plan = _plan(run.profiles())
    assert len(re.findall(r"FileScan csv", plan)) == 2
