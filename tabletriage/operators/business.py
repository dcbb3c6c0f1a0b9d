"""Business views over the domain tables: current state, totals, trends and rankings.

Re-sent copies are dropped with a whole-row ``distinct`` over the needed
columns (a hash aggregate that combines copies map-side); status changes are
resolved with a keyed ``max_by`` aggregate that keeps one row per key and task
before the shuffle. Rankings limit per task before any single-partition step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletriage.functions.columns import double_sum, qcol, utc_wall_clock

# Lower-cased, trimmed status value that marks an invoice as overdue.
OVERDUE_STATUS = "overdue"


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    Planned as an aggregate with a partial ``max_by``: each task keeps one row
    per key before the shuffle, so a key with many versions costs one row per
    task. The kept row is a struct, which Spark aggregates sort-based (it
    spills rather than fails on large inputs); pass only the columns needed,
    because fields inside the struct are not pruned afterwards.
    """
    others = [c for c in df.columns if c not in set(keys)]
    best = F.max_by(F.struct(*[qcol(c) for c in others]), F.struct(*order)).alias("__best")
    return df.groupBy(*[qcol(k) for k in keys]).agg(best).select(
        *[qcol(k) for k in keys], *[F.col("__best").getField(c).alias(c) for c in others])


def dedupe_by_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for inputs whose rows with equal keys are identical copies.

    Because copies agree on every column, de-duplicating whole rows of the
    key plus the ``columns`` needed (default: all) gives the same rows as
    keeping one row per key. It plans as a hash aggregate on the row, with
    map-side combining of copies, where keeping "any row per key" needs a
    sort-based aggregate for text columns; and choosing the columns first
    lets the scan read only those.
    """
    wanted = list(keys) + [c for c in (columns if columns is not None else df.columns) if c not in set(keys)]
    return df.select(*wanted).distinct()


def is_overdue(status: Column) -> Column:
    return F.lower(F.trim(status)) == F.lit(OVERDUE_STATUS)


def overdue_totals(current: DataFrame, status: str = "status", amount: str = "amount",
                   by: Sequence[str] = ()) -> DataFrame:
    """Count and amount of overdue rows (null status is not overdue); amount null if none."""
    rows = current.filter(is_overdue(qcol(status)))
    return rows.groupBy(*[qcol(b) for b in by]).agg(
        F.count(F.lit(1)).alias("overdue_invoices"), double_sum(qcol(amount)).alias("overdue_amount"))


def period_trend(df: DataFrame, date: str, value: str, grain: str = "month",
                 extra: dict[str, Column] | None = None, value_name: str = "revenue") -> DataFrame:
    """Sum of ``value`` per calendar period with the change from the previous period that has data.

    Rows with a null date are left out; a period's sum is 0 when all its values
    are null. The window that finds the previous period runs over the grouped
    periods (a few per year of data), never over input rows.
    """
    dtype = df.schema[date].dataType
    period = F.trunc(F.to_date(utc_wall_clock(qcol(date), dtype)), grain).alias("period")
    aggs = [F.coalesce(double_sum(qcol(value)), F.lit(0.0)).alias(value_name)]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    grouped = df.filter(qcol(date).isNotNull()).groupBy(period).agg(*aggs)
    previous = F.lag(value_name).over(Window.orderBy("period"))
    prev_name = f"previous_{value_name}"
    return grouped.withColumn(prev_name, previous).withColumn("change", F.col(value_name) - F.col(prev_name))


def campaign_performance(touches: DataFrame, campaign: str = "campaign", conversions: str = "conversions",
                         base: str = "clicks") -> DataFrame:
    """Per campaign (null left out): summed conversions and base (0 when all null), touches and rate.

    ``conversion_rate`` is conversions / base, null when the base is 0.
    """
    grouped = touches.filter(qcol(campaign).isNotNull()).groupBy(qcol(campaign).alias("campaign")).agg(
        F.coalesce(F.sum(qcol(conversions)), F.lit(0)).alias("conversions"),
        F.coalesce(F.sum(qcol(base)), F.lit(0)).alias(base),
        F.count(F.lit(1)).alias("touches"),
    )
    return grouped.withColumn("conversion_rate",
                              F.try_divide(F.col("conversions").cast("double"), F.col(base).cast("double")))


def rank_top(df: DataFrame, metric: str, name: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``name`` ascending, numbered from 1.

    ``orderBy().limit()`` is planned as a top-k that keeps ``k`` rows per task;
    only those reach the final numbering.
    """
    top = df.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)
    window = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(name).asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(window))


def rep_performance(lines: DataFrame, rep: str = "sales_rep", amount: str = "total_amount",
                    order_id: str = "order_id") -> DataFrame:
    """Per trimmed sales rep (null left out): revenue, distinct orders and lines."""
    return lines.filter(qcol(rep).isNotNull()).groupBy(F.trim(qcol(rep)).alias("sales_rep")).agg(
        F.coalesce(double_sum(qcol(amount)), F.lit(0.0)).alias("revenue"),
        F.count_distinct(qcol(order_id)).alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def arrival_lateness(lines: DataFrame, ordered: str = "ordered_at", ingested: str = "ingested_at",
                     late_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival day: lines, lines later than ``late_hours`` and the largest delay in hours."""
    delay = (F.unix_micros(qcol(ingested)) - F.unix_micros(qcol(ordered))).cast("double") / F.lit(3.6e9)
    dtype = lines.schema[ingested].dataType
    day = F.to_date(utc_wall_clock(qcol(ingested), dtype)).alias("ingest_date")
    return lines.filter(qcol(ordered).isNotNull()).groupBy(day).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > F.lit(late_hours)).alias("late_lines"),
        F.max(delay).alias("max_delay_hours"),
    )
