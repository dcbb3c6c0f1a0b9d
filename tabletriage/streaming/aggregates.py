"""Streaming views over arriving business rows, exact across late and re-sent rows and across restarts.

Each job is ``readStream`` -> de-duplication by row key -> keyed aggregation
-> a versioned result table. Progress lives in the checkpoint folder, so a
stopped job resumes where it left off: rows already counted are not counted
again and none are lost. Re-sent rows are dropped by key with streaming
de-duplication state, which keeps every key seen (no watermark: a copy may
arrive at any time and must still be dropped); use a RocksDB state store for
large key counts. Aggregates are emitted in complete mode; each micro-batch
commits the whole (small) result as a new table version, so a replayed batch
rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabletriage.functions.columns import field_types, is_missing, qcol, unpivot_structs
from tabletriage.operators.quality import classify_missing
from tabletriage.plans.stores import commit, read_current


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Rows of files arriving in ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def revenue_by_day(lines: DataFrame) -> DataFrame:
    """Per order date: distinct lines and revenue (each line_id counted once, however often it arrives)."""
    unique = lines.dropDuplicates(["line_id"]).filter(F.col("order_date").isNotNull())
    return unique.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("total_amount").cast("decimal(38,6)")).alias("revenue"),
    )


def revenue_by_day_result(table: DataFrame) -> DataFrame:
    return table.select("order_date", "lines", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def campaign_conversions(touches: DataFrame) -> DataFrame:
    """Per campaign (null left out): summed conversions and clicks, each touch_id counted once."""
    unique = touches.dropDuplicates(["touch_id"]).filter(F.col("campaign").isNotNull())
    return unique.groupBy("campaign").agg(F.sum("conversions").alias("conversions"), F.sum("clicks").alias("clicks"))


def campaign_conversions_result(table: DataFrame) -> DataFrame:
    conversions = F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint")
    return table.select("campaign", conversions.alias("conversions"), clicks.alias("clicks"),
                        F.try_divide(conversions.cast("double"), clicks.cast("double")).alias("conversion_rate"))


def missing_counts_by_file(rows: DataFrame, source: str = "drop_path") -> DataFrame:
    """Per source file: rows and missing values of every other column, kept current as rows arrive."""
    cols = field_types(rows, exclude=[source])
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(name, dtype)).alias(f"m_{i}") for i, (name, dtype) in enumerate(cols)]
    return rows.groupBy(qcol(source).alias(source)).agg(*aggs)


def missing_alerts_result(table: DataFrame, columns: Sequence[str], source: str = "drop_path",
                          warn: float = 25.0, critical: float = 50.0) -> DataFrame:
    """Alerts from the per-file missing counts: one row per file and column above ``warn`` percent."""
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"m_{i}").alias("missing"))
               for i, name in enumerate(columns)]
    long = unpivot_structs(table, [source, "rows"], entries)
    pct = F.try_divide(F.col("missing").cast("double") * F.lit(100.0), F.col("rows").cast("double"))
    alert_type, severity = classify_missing(pct, warn, critical)
    return (long.select(source, "column_name", pct.alias("missing_pct"), alert_type.alias("type"),
                        severity.alias("severity")).filter(F.col("type").isNotNull()))


def _writer(aggregate: DataFrame, checkpoint: str, store: str):
    """Complete-mode output where each micro-batch commits the whole result as a new version."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit(batch.sparkSession, store, batch)

    return aggregate.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)


def start(aggregate: DataFrame, checkpoint: str, store: str, every: str = "1 minute") -> StreamingQuery:
    """Keep the result current: a micro-batch every ``every`` commits a new result version.

    Returns the running query; stop it with ``query.stop()``, and start it
    again on the same checkpoint to resume.
    """
    return _writer(aggregate, checkpoint, store).trigger(processingTime=every).start()


def run_available(spark: SparkSession, aggregate: DataFrame, checkpoint: str, store: str) -> DataFrame | None:
    """Process everything that has arrived, commit the result after each micro-batch, then stop.

    Returns the latest committed result table (None if nothing was ever committed).
    """

    query = _writer(aggregate, checkpoint, store).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_current(spark, store)
