"""Current-state tables kept as committed Parquet versions.

A store is a folder with one uniquely named sub-folder per version and a
``commits`` table listing the versions that finished writing (with their
folder and, optionally, the input files each version applied). Readers take
the newest committed version, so a job that dies mid-write leaves the previous
state in place and simply runs again; its partial folder is never read and
never overwritten. Each upsert writes a full new version (copy on write);
older versions are left for the owner of the folder to expire.

A version may be written as several parts by concurrent jobs; each part goes
to its own sub-folder, so no two jobs share an output directory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.operators.business import latest_rows
from tabletriage.session import work_dir

COMMITS = "commits"
COMMIT_SCHEMA = "version bigint, folder string, committed_at timestamp, applied array<string>"
# Parts of one version written at once.
PART_THREADS = 8


def store_location(spark: SparkSession, name: str, store: str | None = None) -> str:
    return (store or work_dir(spark, name)).rstrip("/")


def _commits(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/{COMMITS}")
    except AnalysisException:
        return None


def _latest(spark: SparkSession, store: str):
    commits = _commits(spark, store)
    if commits is None:
        return None
    return commits.orderBy(F.col("version").desc()).select("version", "folder").first()


def latest_version(spark: SparkSession, store: str) -> int | None:
    row = _latest(spark, store)
    return None if row is None else int(row["version"])


def _read_version(spark: SparkSession, store: str, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/{folder}")


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest committed version, or None for a store never written."""
    row = _latest(spark, store)
    if row is None:
        return None
    return _read_version(spark, store, row["folder"])


def applied_inputs(spark: SparkSession, store: str) -> DataFrame:
    """One row per input name recorded by any commit (``applied``)."""
    commits = _commits(spark, store)
    if commits is None:
        return spark.createDataFrame([], "applied string")
    return commits.select(F.explode("applied").alias("applied")).distinct()


def commit(spark: SparkSession, store: str, data: DataFrame | Sequence[DataFrame],
           applied: Sequence[str] = ()) -> DataFrame:
    """Write ``data`` (one DataFrame, or parts with one schema) as the next version; return it read back."""
    parts = [data] if isinstance(data, DataFrame) else list(data)
    version = (latest_version(spark, store) or 0) + 1
    folder = f"version_{version:06d}_{uuid.uuid4().hex[:12]}"
    target = f"{store}/{folder}"
    if len(parts) == 1:
        parts[0].write.parquet(f"{target}/part_00000")
    else:
        with ThreadPoolExecutor(max_workers=PART_THREADS) as pool:
            list(pool.map(lambda ip: ip[1].write.parquet(f"{target}/part_{ip[0]:05d}"), enumerate(parts)))
    record = spark.createDataFrame([(version, folder, dt.datetime.now(dt.timezone.utc), list(applied))],
                                   COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{store}/{COMMITS}")
    return _read_version(spark, store, folder)


def replace_rows(spark: SparkSession, store: str, fresh: Sequence[DataFrame], handled: DataFrame, key: str) -> DataFrame:
    """Commit the stored rows whose ``key`` isn't in ``handled``, plus the ``fresh`` rows.

    Columns that the stored rows don't have yet are null in them.
    """
    current = read_current(spark, store)
    if current is None:
        return commit(spark, store, fresh)
    kept = current.join(handled.select(key).distinct(), key, "left_anti")
    fields = [F.col(f.name) if f.name in kept.columns else F.lit(None).cast(f.dataType).alias(f.name)
              for f in fresh[0].schema]
    return commit(spark, store, [kept.select(*fields), *fresh])


def upsert_latest(spark: SparkSession, updates: DataFrame, name: str, keys: Sequence[str], order: Sequence[str],
                  store: str | None = None, applied: Sequence[str] = ()) -> DataFrame:
    """Merge ``updates`` into the current table: per key, the row with the greatest ``order`` wins.

    Latest-wins merging is order-independent and idempotent, so replaying a
    batch, or merging rows already merged, leaves the table as it was.
    """
    location = store_location(spark, name, store)
    current = read_current(spark, location)
    combined = updates if current is None else current.select(*updates.columns).unionByName(updates)
    merged = latest_rows(combined, keys, [F.col(c) for c in order])
    return commit(spark, location, merged, applied)


def write_table(spark: SparkSession, df: DataFrame, name: str, store: str | None = None) -> DataFrame:
    """Write ``df`` as a new committed version of a plain table and return it read back."""
    return commit(spark, store_location(spark, name, store), df)
