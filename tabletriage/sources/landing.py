"""The landing folder: list every file at any depth and decide which reader applies.

Listing goes through Spark's ``binaryFile`` source without selecting the
``content`` column, so no file bytes are read; the listing itself is spread
over the cluster once a folder holds many directories.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
# Lower-cased file suffixes and the reader each one selects; any other suffix is unsupported.
READERS = {".csv": "csv", ".json": "json", ".parquet": "parquet"}


# How many tasks list the files of one read; Spark's own limit lets every path have a task.
LISTING_TASKS = 16
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# What opening a file counts for, in bytes, when Spark deals files to tasks; its own 4 MB give a task 32 files at most.
OPEN_COST = 256 << 10
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Reads run inside take many paths per task, to list and to open, so that thousands of files don't take a task each."""
    listing, opening = spark.conf.get(LISTING_SETTING), spark.conf.get(OPEN_COST_SETTING)
    spark.conf.set(LISTING_SETTING, str(min(int(listing), LISTING_TASKS)))
    spark.conf.set(OPEN_COST_SETTING, str(OPEN_COST))
    try:
        yield
    finally:
        spark.conf.set(LISTING_SETTING, listing)
        spark.conf.set(OPEN_COST_SETTING, opening)


def root_path(root: str) -> str:
    """The path part of a folder URI, absolute and without a trailing slash."""
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        path = parsed.path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/") or "/"


def decoded_path(c: Column) -> Column:
    """A file path as text, from the URL-encoded form Spark's file metadata gives.

    A literal '+' stays '+' (it is not encoded in a URI path), so it is
    protected before decoding, which would otherwise read it as a space.
    """
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def relative_path(c: Column, root: str) -> Column:
    """The part of a file path below ``root``, scheme and authority ignored."""
    bare = F.regexp_replace(c, SCHEME_PATTERN, "")
    quoted = "\\Q" + root_path(root).replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.regexp_extract(bare, "^" + quoted + "/(.*)$", 1)


def reader_for(source_file: Column) -> Column:
    """'csv', 'json' or 'parquet' from the lower-cased suffix; null for anything else."""
    lowered = F.lower(source_file)
    out = None
    for suffix, reader in READERS.items():
        test = lowered.endswith(suffix)
        out = F.when(test, F.lit(reader)) if out is None else out.when(test, F.lit(reader))
    return out


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` at any depth: relative path, size and modification time.

    Folders are not rows; an empty folder gives no rows, a missing one is an error. Spark's
    file listing leaves out names starting with '_' or '.', as it does for
    every file source.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load(root).select("path", "length", "modificationTime"))
    return listing.select(
        relative_path(F.col("path"), root).alias("source_file"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.col("path"),
    )


def glob_escape(path: str) -> str:
    """Escape glob characters so that a listed path is read as exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
