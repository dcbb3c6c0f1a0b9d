"""Tables that a job writes half way, so that later steps neither recompute nor depend on lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabletriage.session import work_dir

#: Lets Spark delete the shuffle files of a query as soon as its result is written.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that Spark and a Python worker hand each other at once, and how many of them when they hold whole texts.
BATCH_SETTING, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 2048


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand Python workers few rows at once, since both sides hold a batch's texts in memory."""
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) < TEXT_ROWS:  # zero or less stands for no limit
        spark.conf.set(BATCH_SETTING, str(TEXT_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder and free its shuffle files at once."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own under the shared checkpoint folder, and read back."""
    spark = df.sparkSession
    path = work_dir(spark, f"corpus/{name}")
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Written tables that only one job needs; ``clear`` deletes those that it made."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def keep(self, df: DataFrame) -> DataFrame:
        path = work_dir(self.spark, f"corpus/{self.name}")
        self.paths.append(path)
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self, last: int = 0) -> None:
        """Delete the tables made so far, but for the ``last`` ones."""
        done = self.paths[:len(self.paths) - last]
        hadoop = self.spark._jsc.hadoopConfiguration()
        for path in done:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)
        self.paths = self.paths[len(done):]
