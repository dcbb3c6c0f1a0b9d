"""Sinks: cleaned files under their category, the run summary and per-category reports.

Cleaned rows are written partitioned by ``file_category`` and ``source_file``
with dynamic partition overwrite: a run replaces the output of the files it
wrote and leaves every other file's output alone. Writes are parallel; no
``coalesce(1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS = ["file_category", "source_file"]


def csv_safe(df: DataFrame) -> DataFrame:
    """Columns CSV can hold: nested values become JSON text and bytes become base64."""
    out = []
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType, T.VariantType)):
            out.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            out.append(F.base64(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def write_categorized(df: DataFrame, root: str, fmt: str = "csv", one_file_per_source: bool = False) -> None:
    """Write rows (holding ``file_category`` and ``source_file``) under ``root/file_category=…/source_file=…``.

    ``fmt`` is 'csv' (header row; surrounding tabs and spaces kept) or
    'parquet' (types and nested values kept). ``one_file_per_source``
    shuffles each file's rows into one task so that each output folder gets a
    single part file; leave it off for large files, which then write in parallel.
    """
    data = df.repartition(*PARTITIONS) if one_file_per_source else df
    writer = data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS)
    if fmt == "csv":
        (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(root))
        return
    if fmt == "parquet":
        writer.parquet(root)
        return
    raise ValueError("fmt must be 'csv' or 'parquet'")


def prepare_for(df: DataFrame, fmt: str) -> DataFrame:
    return csv_safe(df) if fmt == "csv" else df


def write_summary_report(summary: DataFrame, folder: str) -> None:
    """Replace the summary folder with the one-row run summary as JSON."""
    summary.coalesce(1).write.mode("overwrite").json(folder)


def write_category_reports(reports: DataFrame, folder: str) -> None:
    """Replace the reports folder with one JSON record per file under ``folder/file_category=…``.

    ``reports`` has to hold all files, so that none stays under a category it has left.
    """
    reports.write.mode("overwrite").partitionBy("file_category").json(folder)
