"""The batch run over a landing folder: list, read, categorize, profile, alert, clean, write, report.

Work is planned per *group* of alike files (same CSV header, same JSON fields,
same Parquet schema), never per file: one scan per group feeds the samples,
the metrics of every category present in the group (each computed for all of
its files at once with ``by=["source_file"]``), the alerts and the cleaned
output. Only file-level metadata (one short row per file) reaches the driver,
to choose the metrics each file's category needs.

Outputs, under the folders given:

* ``output_root/file_category=…/source_file=…/``: each processed file's cleaned
  rows (CSV with a header, or Parquet), replaced per file on re-runs. Of files
  that changed category, ``tabletriage.plans.live_output`` tells the current one.
* ``reports_root/files``: one status row per file; ``insights`` and
  ``alerts``: one row per figure and per alert, each kept as committed
  versions (see ``tabletriage.plans.stores``); ``summary_report``: the
  one-row run summary as JSON; ``category_reports/file_category=…``: one
  nested JSON record per file.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.operators.categorize import SAMPLE_ROWS, CategoryRule, category_expr, default_rules, first_texts, row_texts
from tabletriage.operators.cleaning import clean
from tabletriage.operators.insights import INSIGHT_COLUMNS, MetricRule, category_insights, custom_insights
from tabletriage.operators.profile import profile_with_shares
from tabletriage.operators.quality import ALERT_COLUMNS, generate_alerts
from tabletriage.plans.catalog import union_all
from tabletriage.plans.live_output import MANIFEST_SCHEMA, output_rows, record_outputs
from tabletriage.plans.stores import commit, read_current, replace_rows
from tabletriage.sources import sinks
from tabletriage.sources.readers import ORDER, SOURCE_FILE, LandingScan, scan_folder, states_frame

FILES_SCHEMA = ("source_file string, status string, file_category string, row_count bigint, column_count int, "
                "columns array<string>, processed_time timestamp, error string, null_cells bigint")
INSIGHTS_SCHEMA = ("source_file string, file_category string, position int, metric string, type string, "
                   "column_name string, number double, value string")
ALERTS_SCHEMA = ("source_file string, file_category string, column_name string, type string, severity string, "
                 "affected_rows bigint, message string")
BOOKKEEPING = [SOURCE_FILE, "file_category"]
# Jobs planned or submitted at once (one per group and category).
WRITE_THREADS = 8
# User-defined figures follow a file's own ones, in order of their rules.
CUSTOM_POSITION = 1_000_000


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class FolderRun:
    """One run over a landing folder; every step is computed once and reused by later steps."""

    def __init__(self, spark: SparkSession, input_root: str, rules: Iterable[CategoryRule] | None = None,
                 mode: str = "cascade", at: dt.datetime | None = None, only: DataFrame | None = None,
                 readers: tuple[str, ...] = ("csv", "json", "parquet"), persist: bool = True,
                 reader_options: dict[str, dict] | None = None, metric_rules: Sequence[MetricRule] = ()):
        self.spark = spark
        self.input_root = input_root
        self.rules = list(rules) if rules is not None else default_rules()
        self.mode = mode
        self.at = at or _now()
        self.only = only
        self.readers = readers
        self.persist = persist
        self.reader_options = reader_options or {}
        self.metric_rules = metric_rules
        self._scan: LandingScan | None = None
        self._categories: dict[str, str] | None = None

    # --- reading and categorizing -------------------------------------------------------------

    @property
    def scan(self) -> LandingScan:
        if self._scan is None:
            opts = self.reader_options
            self._scan = scan_folder(self.spark, self.input_root, only=self.only, readers=self.readers,
                                     persist=self.persist, csv_options=opts.get("csv"),
                                     json_options=opts.get("json"), parquet_options=opts.get("parquet"))
        return self._scan

    def states(self) -> DataFrame:
        """Screening of every listed file: reader, status, rows, columns, null cells, error."""
        return states_frame(self.spark, self.scan)

    def samples(self) -> DataFrame:
        """``source_file, sample_rows, sample`` for every processed file.

        For Parquet only rows with a row index below five can be among a file's
        first five, so only those reach the ranking. Text files have no row
        index; their rows are ranked by split and position, and a per-task
        limit keeps five rows per file before the shuffle. All groups share one
        shuffle, so a task ranks a share of the files, not one of every group.
        """

        def first_rows(group):
            frame = group.ordered
            if group.reader == "parquet":
                frame = frame.filter(F.col(ORDER)["row"] < SAMPLE_ROWS)
            return row_texts(frame, group.columns, ORDER)

        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            parts = list(pool.map(first_rows, self.scan.groups))
        if not parts:
            return self.spark.createDataFrame([], "source_file string, sample_rows int, sample string")
        return first_texts(union_all(parts), ORDER)

    def categorized(self, rules: Iterable[CategoryRule] | None = None, mode: str | None = None) -> DataFrame:
        """``source_file, file_category`` for every processed file."""
        chosen = self.rules if rules is None else list(rules)
        expr = category_expr(F.col(SOURCE_FILE), F.col("sample"), chosen, mode or self.mode)
        return self.samples().select(SOURCE_FILE, expr.alias("file_category"))

    @property
    def categories(self) -> dict[str, str]:
        """Category of each processed file (one short row per file reaches the driver)."""
        if self._categories is None:
            self._categories = {r[SOURCE_FILE]: r["file_category"] for r in self.categorized().collect()}
        return self._categories

    def _by_category(self):
        """(files, category, their rows) for every group and category present in it."""
        for group in self.scan.groups:
            members: dict[str, list[str]] = defaultdict(list)
            for f in group.files:
                members[self.categories[f]].append(f)
            for category, files in sorted(members.items()):
                # All rows of a group are its files', so one category needs no filter that names each file.
                yield files, category, group.frame if len(members) == 1 else group.frame.filter(F.col(SOURCE_FILE).isin(files))

    # --- figures --------------------------------------------------------------------------------

    def profiles(self) -> DataFrame:
        """Completeness and uniqueness of every column of every processed file, raw rows."""
        parts = [profile_with_shares(g.frame, by=[SOURCE_FILE]) for g in self.scan.groups]
        if not parts:
            return self.spark.createDataFrame([], "source_file string, column_name string, rows bigint, "
                                                  "missing bigint, distinct_values bigint, "
                                                  "completeness_pct double, uniqueness_pct double")
        return union_all(parts)

    def _parts(self, build) -> list[DataFrame]:
        """``build(frame, category)`` for every group and category, planned concurrently."""
        pairs = [(category, frame) for _, category, frame in self._by_category()]
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            return list(pool.map(lambda p: build(p[1], p[0]), pairs))

    def alert_parts(self) -> list[DataFrame]:
        """Alerts of each group and category: missing values on every column plus business alerts."""
        return self._parts(lambda frame, category: generate_alerts(frame, category, by=[SOURCE_FILE]).select(
            SOURCE_FILE, F.lit(category).alias("file_category"), *ALERT_COLUMNS))

    def insight_parts(self) -> list[DataFrame]:
        """Display insights of each group and category, then those of the user's metric rules."""
        parts = self._parts(lambda frame, category: category_insights(frame, category, by=[SOURCE_FILE]).select(
            SOURCE_FILE, F.lit(category).alias("file_category"), *INSIGHT_COLUMNS))

        def custom(frame: DataFrame, category: str) -> DataFrame | None:
            found = custom_insights(frame, self.metric_rules, category, by=[SOURCE_FILE])
            return None if found is None else found.select(
                SOURCE_FILE, F.lit(category).alias("file_category"),
                (F.col("rule_id") + CUSTOM_POSITION).cast("int").alias("position"), F.col("label").alias("metric"),
                F.col("insight_type").alias("type"), "column_name", "number", "value")

        return parts + [part for part in self._parts(custom) if part is not None] if self.metric_rules else parts

    def alerts(self) -> DataFrame:
        """Missing-value alerts on every column plus each category's business alerts, raw rows."""
        parts = self.alert_parts()
        return union_all(parts) if parts else self.spark.createDataFrame([], ALERTS_SCHEMA)

    def insights(self) -> DataFrame:
        """Each processed file's category figures as labelled display rows."""
        parts = self.insight_parts()
        return union_all(parts) if parts else self.spark.createDataFrame([], INSIGHTS_SCHEMA)

    def files(self) -> DataFrame:
        """One status row per listed file."""
        rows = []
        for s in self.scan.states.values():
            if s.status == "skipped":
                continue
            known = s.status in ("processed", "empty")
            columns = s.columns if known else None
            rows.append((s.source_file, s.status, self.categories.get(s.source_file) if s.status == "processed"
                         else None, s.row_count if known else None, len(columns) if columns is not None else None,
                         columns, self.at, s.error, s.null_cells if known else None))
        return self.spark.createDataFrame(rows, FILES_SCHEMA)

    # --- output ---------------------------------------------------------------------------------

    def cleaned(self, fmt: str = "csv") -> list[tuple[list[str], DataFrame]]:
        """Per group and category: its files and their cleaned rows, with ``file_category``, ready to write."""
        out = []
        for files, category, frame in self._by_category():
            rows = clean(frame, at=self.at, exclude=[SOURCE_FILE], extra={"file_category": F.lit(category)})
            out.append((files, sinks.prepare_for(rows, fmt)))
        return out

    def write_output(self, output_root: str, fmt: str = "csv") -> list[tuple[list[str], DataFrame]]:
        """Write every processed file's cleaned rows; returns (files, frame written) per write.

        Each group and category is its own write job, touching only its files'
        partitions; the jobs run concurrently. Once all are done, the manifest
        of current outputs is brought up to date.
        """
        written = self.cleaned(fmt)
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            list(pool.map(lambda part: sinks.write_categorized(part[1], output_root, fmt), written))
        outputs = []
        for files, frame in written:
            fields = frame.drop(*BOOKKEEPING).schema.json()
            for source_file in files:
                state = self.scan.states[source_file]
                # Rows whose every cell is null are cleaned away.
                has_rows = state.null_cells < state.row_count * len(state.columns)
                outputs.append((source_file, self.categories[source_file], has_rows, fields))
        record_outputs(self.spark, output_root, self.spark.createDataFrame(outputs, MANIFEST_SCHEMA), self.only)
        return written

    def close(self) -> None:
        if self._scan is not None:
            self._scan.release()


def run_summary(files: DataFrame, alerts: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row: processed files, their sorted categories, their rows and the high-severity alerts."""
    processed = files.filter(F.col("status") == "processed").agg(
        F.count(F.lit(1)).alias("total_files_processed"),
        F.sort_array(F.collect_set("file_category")).alias("categories_found"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows_processed"),
    )
    critical = alerts.agg(F.count_if(F.col("severity") == "high").alias("critical_alerts"))
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return processed.crossJoin(critical).select(
        stamp.alias("report_generated"), "total_files_processed", "categories_found", "total_rows_processed",
        "critical_alerts")


def category_reports(files: DataFrame, insights: DataFrame, alerts: DataFrame) -> DataFrame:
    """One nested record per processed file: its overview, insights in order and alerts.

    Insights and alerts are gathered per file (bounded by one file's figures),
    then joined to the file rows.
    """
    ins = insights.groupBy(SOURCE_FILE).agg(F.sort_array(F.collect_list(F.struct(
        "position", "metric", "value", "type", "column_name", "number"))).alias("insights"))
    alr = alerts.groupBy(SOURCE_FILE).agg(F.sort_array(F.collect_list(F.struct(
        "column_name", "type", "severity", "affected_rows", "message"))).alias("alerts"))
    processed = files.filter(F.col("status") == "processed").select(
        SOURCE_FILE, "file_category", "processed_time", "row_count", "column_count", "columns")
    return (processed.join(ins, SOURCE_FILE, "left").join(alr, SOURCE_FILE, "left")
            .withColumn("insights", F.coalesce("insights", F.array().cast(ins.schema["insights"].dataType)))
            .withColumn("alerts", F.coalesce("alerts", F.array().cast(alr.schema["alerts"].dataType))))


def publish_reports(files: DataFrame, insights: DataFrame, alerts: DataFrame, reports_root: str,
                    at: dt.datetime | None = None) -> DataFrame:
    """Write the run summary and the per-category reports from stored results; returns the summary."""
    summary = run_summary(files, alerts, at)
    sinks.write_summary_report(summary, f"{reports_root}/summary_report")
    sinks.write_category_reports(category_reports(files, insights, alerts), f"{reports_root}/category_reports")
    return summary


def process_folder(spark: SparkSession, input_root: str, output_root: str, reports_root: str,
                   rules: Iterable[CategoryRule] | None = None, mode: str = "cascade",
                   at: dt.datetime | None = None, fmt: str = "csv",
                   reader_options: dict[str, dict] | None = None, only: DataFrame | None = None,
                   metric_rules: Sequence[MetricRule] = ()) -> DataFrame:
    """The whole batch run; returns the ``files`` table as written.

    A file that cannot be read is recorded as 'failed' and the run goes on; a
    folder that cannot be listed stops it. ``reader_options`` maps 'csv',
    'json' or 'parquet' to extra reader options, for example
    ``{"json": {"multiLine": "true"}}`` for a folder where some files hold one JSON
    document over many lines. With ``inferSchema`` off, CSV columns are text and have no numeric
    figures. ``only`` (a DataFrame with ``source_file``) limits the run to
    those files, so a very large folder can be processed in slices; results
    stored for other files stay, and the reports describe all of them.
    ``metric_rules`` adds figures of the user's own to every file with a matching column.
    """
    run = FolderRun(spark, input_root, rules=rules, mode=mode, at=at, reader_options=reader_options, only=only,
                    metric_rules=metric_rules)

    def save(name: str, parts: list[DataFrame]) -> DataFrame:
        if only is None:
            return commit(spark, f"{reports_root}/{name}", parts)
        return replace_rows(spark, f"{reports_root}/{name}", parts, only, SOURCE_FILE)

    try:
        run.categories
        with ThreadPoolExecutor(max_workers=3) as pool:
            written = pool.submit(run.write_output, output_root, fmt)
            insights_job = pool.submit(lambda: save("insights", run.insight_parts()
                                                    or [spark.createDataFrame([], INSIGHTS_SCHEMA)]))
            alerts_job = pool.submit(lambda: save("alerts", run.alert_parts()
                                                  or [spark.createDataFrame([], ALERTS_SCHEMA)]))
            written.result()
            insights, alerts = insights_job.result(), alerts_job.result()
        files = save("files", [run.files()])
    finally:
        run.close()
    publish_reports(files, insights, alerts, reports_root, run.at)
    return files


def stored_results(spark: SparkSession, reports_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The latest committed ``files``, ``insights`` and ``alerts`` tables of a reports folder."""
    return tuple(read_current(spark, f"{reports_root}/{name}") for name in ("files", "insights", "alerts"))


def files_result(files: DataFrame) -> DataFrame:
    """The ``files`` table in the shape users query: status, category, counts, columns and time."""
    return files.select(SOURCE_FILE, "status", "file_category", "row_count", "column_count", "columns",
                        "processed_time")


def status_counts(files: DataFrame) -> DataFrame:
    """Files and data rows per status."""
    return files.groupBy("status").agg(F.count(F.lit(1)).alias("files"),
                                       F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("data_rows"))


def category_counts(files: DataFrame) -> DataFrame:
    """Processed files and data rows per category."""
    return files.filter(F.col("status") == "processed").groupBy("file_category").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("data_rows"))


def read_written(spark: SparkSession, output_root: str, fmt: str,
                 written: Sequence[tuple[list[str], DataFrame]]) -> DataFrame:
    """Read cleaned output back: rows and columns written per file.

    ``written`` pairs each group's files with the frame that was written for
    them. The output is listed and scanned once for all groups: counting rows
    needs none of the columns in which their files differ.
    """
    widths = [(source_file, len(frame.drop(*BOOKKEEPING).columns)) for files, frame in written for source_file in files]
    if not widths:
        return spark.createDataFrame([], "file_category string, source_file string, rows_written bigint, "
                                         "column_count int")
    counted = output_rows(spark, output_root, fmt).groupBy("file_category", SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_written"))
    return counted.join(spark.createDataFrame(widths, "source_file string, column_count int"), SOURCE_FILE).select(
        "file_category", SOURCE_FILE, "rows_written", "column_count")
