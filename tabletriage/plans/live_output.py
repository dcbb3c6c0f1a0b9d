"""Which cleaned output is current: a manifest beside the data that names one place per file.

A file that lands again in another category, or is no longer readable, leaves its old folder
behind. Runs don't delete such folders; they take them out of the manifest instead, and
``live_rows`` reads what it names. A run that stops midway leaves the manifest as it was.
The manifest also keeps the columns of each output, which a file without rows can't show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabletriage.plans.stores import commit, read_current, replace_rows
from tabletriage.sources.landing import few_listing_tasks

#: The manifest's folder under the output's; Spark's file readers skip names that start like this.
MANIFEST = "_live"
MANIFEST_SCHEMA = "source_file string, file_category string, has_rows boolean, fields string"
PLACE = ["file_category", "source_file"]


def record_outputs(spark: SparkSession, output_root: str, outputs: DataFrame, handled: DataFrame | None = None) -> None:
    """Make ``outputs`` the current ones: of the whole folder, or only of the ``handled`` files."""
    store = f"{output_root}/{MANIFEST}"
    if handled is None:
        commit(spark, store, outputs)
    else:
        replace_rows(spark, store, [outputs], handled, "source_file")


def live_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per file with current output: its category, whether it has rows, and their fields as JSON."""
    found = read_current(spark, f"{output_root}/{MANIFEST}")
    return spark.createDataFrame([], MANIFEST_SCHEMA) if found is None else found


def output_rows(spark: SparkSession, output_root: str, fmt: str = "csv", schema: StructType | None = None) -> DataFrame:
    """All rows under the output folder, outdated ones too, from one listing; columns as in ``live_rows``."""
    names = (schema or StructType().add("processed_date", "timestamp")).fields
    names = [StructField(f.name, StringType()) for f in names] if fmt == "csv" else names
    places = [StructField(name, StringType()) for name in PLACE]  # no file name is taken for a number
    reader = spark.read.schema(StructType([*names, *places]))
    with few_listing_tasks(spark):
        return reader.options(header="true", multiLine="true").csv(output_root) if fmt == "csv" else reader.parquet(output_root)


def live_rows(spark: SparkSession, output_root: str, fmt: str = "csv", schema: StructType | None = None) -> DataFrame:
    """The current output rows with the columns of ``schema`` (only ``processed_date`` without one), category and file.

    CSV columns are text and taken by position, so a schema has to be that of all files read with it.
    """
    live = live_outputs(spark, output_root).where("has_rows")
    if live.isEmpty():
        return spark.createDataFrame([], "file_category string, source_file string")
    return output_rows(spark, output_root, fmt, schema).join(live.select(*PLACE), PLACE, "left_semi")


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each file that one of two runs processed, by the runs' files tables.

    ``change`` is 'added', 'removed', 'moved' (to another category) or 'kept'.
    """

    def processed(files: DataFrame, category: str) -> DataFrame:
        return files.where("status = 'processed'").select("source_file", F.col("file_category").alias(category))

    old, new = F.col("previous_category"), F.col("file_category")
    return processed(before, "previous_category").join(processed(after, "file_category"), "source_file", "full").withColumn(
        "change", F.when(old.isNull(), "added").when(new.isNull(), "removed").when(old != new, "moved").otherwise("kept"))


def audit_outputs(spark: SparkSession, before: DataFrame, after: DataFrame, output_root: str, reports_root: str,
                  fmt: str = "csv") -> DataFrame:
    """``changed_files`` with each file's rows in the current output and its entries in the category reports."""
    rows = live_rows(spark, output_root, fmt).groupBy("source_file").agg(F.count("*").alias("rows_live"))
    entries = spark.read.schema("source_file string").json(f"{reports_root}/category_reports").groupBy("source_file").agg(
        F.count("*").alias("reports_live"))
    return changed_files(before, after).join(rows, "source_file", "left").join(entries, "source_file", "left").na.fill(
        0, ["rows_live", "reports_live"])
