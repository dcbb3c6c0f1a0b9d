"""Current-state tables, resumable merges, incremental folder runs and streams across restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd

from compare import diff, duckdb_for
from tabletriage.plans import contacts, feeds
from tabletriage.plans.catalog import read_table
from tabletriage.plans.folder import process_folder
from tabletriage.plans.stores import applied_inputs, latest_version, read_current, upsert_latest
from tabletriage.streaming import aggregates
from tabletriage.streaming.incremental import process_new_files


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_is_idempotent_and_keeps_the_latest(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("a", t, 1), ("b", t, 2), ("a", t + dt.timedelta(days=1), 3)],
                                  "k string, at timestamp, v int")
    store = os.path.join(scratch, "current")
    once = _rows(upsert_latest(spark, first, "x", ["k"], ["at"], store=store), ["k", "v"])
    twice = _rows(upsert_latest(spark, first, "x", ["k"], ["at"], store=store), ["k", "v"])
    assert once == twice == [("a", 3), ("b", 2)]
    older = spark.createDataFrame([("a", t - dt.timedelta(days=5), 9)], "k string, at timestamp, v int")
    assert _rows(upsert_latest(spark, older, "x", ["k"], ["at"], store=store), ["k", "v"]) == [("a", 3), ("b", 2)]


def test_contact_merge_resumes_after_a_stop(spark, sf001, scratch):
    store = os.path.join(scratch, "contacts")
    contacts.merge_contact_changes(spark, sf001, store=store, max_files=3, files_per_commit=2)
    assert applied_inputs(spark, store).count() == 3
    final = contacts.merge_contact_changes(spark, sf001, store=store, files_per_commit=500)
    only_spark, only_sql, n, m = diff(final, duckdb_for(sf001), contacts.MERGE_CONTACT_CHANGES_SQL)
    assert not only_spark and not only_sql and n == m
    version = latest_version(spark, store)
    contacts.merge_contact_changes(spark, sf001, store=store)
    assert latest_version(spark, store) == version


def _write(root: str, rel: str, text: str) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def test_incremental_runs_end_like_a_full_run(spark, scratch):
    # Files made up for the test; the last step lands an existing path again with new content.
    root = os.path.join(scratch, "landing")
    state, out, reports = (os.path.join(scratch, n) for n in ("state", "out", "reports"))
    _write(root, "a/invoices.csv", "invoice_no,amount\nA1,5\n")
    _write(root, "b/staff.csv", "employee,salary\nE1,100\nE2,\n")
    first = process_new_files(spark, root, out, reports, state)
    assert first.count() == 2
    _write(root, "c/notes.txt", "x")
    _write(root, "c/clicks.json", '{"campaign": "c", "clicks": 2}\n')
    time.sleep(1.1)
    _write(root, "a/invoices.csv", "invoice_no,amount\nA1,5\nA2,-7\n")
    final = process_new_files(spark, root, out, reports, state)
    cols = ["source_file", "status", "file_category", "row_count", "column_count", "columns"]
    full = process_folder(spark, root, os.path.join(scratch, "out2"), os.path.join(scratch, "reports2"))
    assert _rows(final, cols) == _rows(full, cols)
    assert dict(_rows(final, ["source_file", "row_count"]))["a/invoices.csv"] == 2
    summary = spark.read.json(os.path.join(reports, "summary_report")).collect()
    assert len(summary) == 1 and summary[0]["total_files_processed"] == 3


def test_stream_counts_each_line_once_across_a_restart(spark, scratch):
    # Order lines made up for the test: a copy of line 1 arrives late, and a late line for an old day.
    schema = "line_id bigint, order_date date, total_amount double, drop_path string"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    batches = [
        [(1, d1, 10.0, "f1"), (2, d1, None, "f1"), (3, None, 7.0, "f1")],
        [(4, d2, 5.0, "f2"), (1, d1, 10.0, "f2")],
        [(5, d1, 2.5, "f3"), (4, d2, 5.0, "f3"), (6, d2, None, "f3")],
    ]
    source, checkpoint, store = (os.path.join(scratch, n) for n in ("src", "ckpt", "res"))
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        if i == 0:
            continue
        stream = aggregates.file_stream(spark, source, spark.createDataFrame([], schema).schema, files_per_batch=1)
        table = aggregates.run_available(spark, aggregates.revenue_by_day(stream), checkpoint, store)
    got = _rows(aggregates.revenue_by_day_result(table), ["order_date", "lines", "revenue"])
    frame = pd.DataFrame([r for b in batches for r in b], columns=["line_id", "order_date", "total_amount", "p"])
    unique = frame.drop_duplicates("line_id").dropna(subset=["order_date"])
    want = sorted((day, len(g), float(g["total_amount"].fillna(0).sum())) for day, g in unique.groupby("order_date"))
    assert got == want


def test_command_line_runs_a_query(spark, sf001, scratch):
    from tabletriage.__main__ import main, table_queries
    assert {"revenue_trend", "overdue_invoices", "custom_insights", "merge_contact_changes"} <= set(table_queries())
    out = os.path.join(scratch, "trend")
    assert main(["query", "revenue_trend", "--tables", sf001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 24


def test_orphan_rows_are_set_aside_whole(spark, odd, scratch):
    checked = {(r.table_name, r.column_name): r for r in feeds.check_references(spark, odd, scratch).collect()}
    for (table, column), row in checked.items():
        orphans = read_current(spark, f"{scratch}/{table}.{column}")
        assert orphans.columns == read_table(spark, odd, table).columns
        assert orphans.count() == row.orphans
        assert row.missing + row.exact + row.loose + row.orphans == row.rows


def test_few_orphans_are_found_without_shuffling_whole_rows(spark, scratch, monkeypatch):
    spark.range(20_000).selectExpr("cast(id as string) as employee_id", "cast(id + 1 as string) as manager_id").coalesce(
        1).write.parquet(f"{scratch}/staff_roster.parquet")
    monkeypatch.setattr(feeds, "REFERENCES", (("staff_roster", "manager_id", "staff_roster", "employee_id"),))
    monkeypatch.setattr(feeds, "read_table", lambda spark, folder, name: spark.read.parquet(f"{folder}/{name}.parquet"))
    plans, write_table = [], feeds.write_table

    def watched(spark, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(spark, df, *args)

    monkeypatch.setattr(feeds, "write_table", watched)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")  # less than the employees take
    try:
        found = feeds.check_references(spark, scratch, f"{scratch}/quarantine").first()
    finally:
        spark.conf.set(setting, before)
    assert (found.exact, found.orphans) == (19_999, 1)
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
