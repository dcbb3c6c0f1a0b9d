"""Incremental folder runs: handle only files that landed since the last run.

Progress is the stored ``files`` table, keyed by ``source_file`` and holding
each file's size and modification time when it was handled. A run lists the
folder, keeps files that are new or changed (a path that lands again gets a
new modification time), processes just those with the batch pipeline,
replaces their rows in the stored results, and rebuilds the reports from all
stored results. The files table is committed last, so a run that stops
midway is simply repeated: its files still look new, and their output and
result rows are overwritten, never duplicated.

Spark's streaming file source is not used for this because it remembers paths
and would never pick up a file that lands again at the same path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.operators.categorize import CategoryRule
from tabletriage.operators.insights import MetricRule
from tabletriage.plans.folder import FILES_SCHEMA, FolderRun, publish_reports
from tabletriage.plans.stores import read_current, replace_rows
from tabletriage.sources.landing import discover_files

SOURCE_FILE = "source_file"


def pending_files(spark: SparkSession, input_root: str, state_root: str) -> DataFrame:
    """Files under ``input_root`` that are new or changed since they were last handled."""
    listed = discover_files(spark, input_root).select(SOURCE_FILE, "size_bytes", "modified_at")
    seen = read_current(spark, f"{state_root}/files")
    if seen is None:
        return listed
    return listed.join(seen.select(SOURCE_FILE, "size_bytes", "modified_at"),
                       [SOURCE_FILE, "size_bytes", "modified_at"], "left_anti")


def process_new_files(spark: SparkSession, input_root: str, output_root: str, reports_root: str, state_root: str,
                      rules: Iterable[CategoryRule] | None = None, mode: str = "cascade",
                      at: dt.datetime | None = None, fmt: str = "csv",
                      metric_rules: Sequence[MetricRule] = ()) -> DataFrame:
    """Run the folder pipeline on new and changed files only; returns the current files table.

    ``state_root`` holds the stored ``files``, ``insights`` and ``alerts``
    tables (versioned, see ``tabletriage.plans.stores``); it must be a folder
    all executors can reach.
    """
    state_root = state_root.rstrip("/")
    todo = pending_files(spark, input_root, state_root)
    # One row per new file: file metadata, bounded by the number of files that landed.
    todo_rows = todo.collect()
    if todo_rows:
        handled = spark.createDataFrame([(r[SOURCE_FILE], r["size_bytes"], r["modified_at"]) for r in todo_rows],
                                        "source_file string, size_bytes bigint, modified_at timestamp")
        run = FolderRun(spark, input_root, rules=rules, mode=mode, at=at, only=handled,
                        metric_rules=metric_rules)
        try:
            run.categories
            with ThreadPoolExecutor(max_workers=3) as pool:
                jobs = [pool.submit(run.write_output, output_root, fmt),
                        pool.submit(lambda: replace_rows(spark, f"{state_root}/insights", run.insight_parts() or [run.insights()],
                                                         handled, SOURCE_FILE)),
                        pool.submit(lambda: replace_rows(spark, f"{state_root}/alerts", run.alert_parts() or [run.alerts()],
                                                         handled, SOURCE_FILE))]
                for job in jobs:
                    job.result()
            files = run.files().join(handled, SOURCE_FILE, "left")
            replace_rows(spark, f"{state_root}/files", [files], handled, SOURCE_FILE)
        finally:
            run.close()
    files = read_current(spark, f"{state_root}/files")
    if files is None:
        return spark.createDataFrame([], FILES_SCHEMA + ", size_bytes bigint, modified_at timestamp")
    insights = read_current(spark, f"{state_root}/insights")
    alerts = read_current(spark, f"{state_root}/alerts")
    if insights is not None and alerts is not None:
        publish_reports(files, insights, alerts, reports_root, at)
    return files
