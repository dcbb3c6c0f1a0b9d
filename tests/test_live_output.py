"""Current output after files changed category, lost their rows, broke or vanished."""

from __future__ import annotations

import os
import time

import pytest

from tabletriage.plans.folder import process_folder
from tabletriage.plans.live_output import audit_outputs, live_outputs, live_rows
from tabletriage.streaming.incremental import process_new_files

#: Files made up for the test: before and after the folder changed.
BEFORE = {"a/export.csv": "invoice_no,amount\nA1,5\n", "b/notes.csv": "x,y\n1,2\n3,4\n", "c/blank.csv": "x,y\n1,2\n",
          "d/broken.json": '{"x": 1}\n'}
AFTER = {"a/export.csv": "employee,salary\nE1,100\nE2,\n", "c/blank.csv": "x,y\n,\n,\n", "d/broken.json": "[1,\n2]\n",
         "e/new.csv": "x,y\n5,6\n"}
LIVE = {("a/export.csv", "hr", 2), ("b/notes.csv", "general", 2), ("e/new.csv", "general", 1)}


def land(root, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as handle:
            handle.write(text)


def counted(rows):
    return {(r.source_file, r.file_category, r["count"]) for r in rows.groupBy("source_file", "file_category").count().collect()}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_full_runs_leave_one_output_and_report_per_file(spark, scratch, fmt):
    root, out, reports = (os.path.join(scratch, name) for name in ("in", "out", "reports"))
    land(root, BEFORE)
    first = process_folder(spark, root, out, reports, fmt=fmt)
    land(root, AFTER)
    second = process_folder(spark, root, out, reports, fmt=fmt)
    assert counted(live_rows(spark, out, fmt)) == LIVE
    got = {r.source_file: (r.change, r.rows_live, r.reports_live)
           for r in audit_outputs(spark, first, second, out, reports, fmt).collect()}
    assert got == {"a/export.csv": ("moved", 2, 1), "b/notes.csv": ("kept", 2, 1), "c/blank.csv": ("kept", 0, 1),
                   "d/broken.json": ("removed", 0, 0), "e/new.csv": ("added", 1, 1)}
    blank = live_outputs(spark, out).where("source_file = 'c/blank.csv'").first()
    assert not blank.has_rows and '"name":"y"' in blank.fields


def test_incremental_runs_leave_one_output_and_report_per_file(spark, scratch):
    root, out, reports, state = (os.path.join(scratch, name) for name in ("in", "out", "reports", "state"))
    land(root, BEFORE)
    first = process_new_files(spark, root, out, reports, state)
    time.sleep(1.1)
    land(root, AFTER)
    second = process_new_files(spark, root, out, reports, state)
    assert counted(live_rows(spark, out)) == LIVE
    assert {r.source_file: r.reports_live for r in audit_outputs(spark, first, second, out, reports).collect()} == {
        "a/export.csv": 1, "b/notes.csv": 1, "c/blank.csv": 1, "d/broken.json": 0, "e/new.csv": 1}


def test_nothing_written_yet(spark, scratch):
    assert live_rows(spark, scratch).collect() == []
