"""Column profiles: completeness, uniqueness and table overviews.

All profiles take ``by`` so one scan serves many files or tables at once: pass
``by=["source_file"]`` to profile every file of a group in a single pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.functions.columns import field_types, is_missing, qcol, unpivot_structs, value_key, value_keys
from tabletriage.operators.cleaning import run_time


def _columns(df: DataFrame, by: Sequence[str], columns: Iterable[str] | None) -> list[tuple[str, T.DataType]]:
    types = field_types(df, exclude=by)
    if columns is None:
        return types
    wanted = list(columns)
    lookup = dict(types)
    return [(name, lookup[name]) for name in wanted]


def _pct(part, whole):
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def missing_counts(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """Rows and missing values (null, or '' for text) of each column, in one aggregate.

    Returns ``by..., column_name, rows, missing``. The aggregate is a single
    pass with map-side partial aggregation, so its shuffle is one row per group.
    """
    cols = _columns(df, by, columns)
    if not cols:
        raise ValueError("no columns to profile")
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(name, dtype)).alias(f"__m{i}") for i, (name, dtype) in enumerate(cols)]
    wide = df.groupBy(*[qcol(b) for b in by]).agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
               for i, (name, _) in enumerate(cols)]
    return unpivot_structs(wide, list(by) + ["rows"], entries)


def completeness(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """Share of present values per column: ``(rows - missing) / rows * 100``."""
    counts = missing_counts(df, by, columns)
    return counts.withColumn("completeness_pct", _pct(F.col("rows") - F.col("missing"), F.col("rows")))


def column_profile(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """Rows, missing values and exact distinct values (null counting as one) per column.

    Returns ``by..., column_name, rows, missing, distinct_values``. Every row is
    unpivoted into one ``(column, value)`` entry per column, the entries are
    de-duplicated with map-side combining, and the distinct entries are counted.
    This costs one shuffle of distinct values however many columns there are,
    and each entry carries one value, not the whole row.
    """
    cols = _columns(df, by, columns)
    if not cols:
        raise ValueError("no columns to profile")
    entries = []
    for name, dtype in cols:
        text, number = value_keys(name, dtype)
        entries.append(F.struct(F.lit(name).alias("column_name"), text.alias("value"), number.alias("number"),
                                is_missing(name, dtype).alias("missing")))
    long = unpivot_structs(df, list(by), entries)
    keys = [qcol(b) for b in by]
    per_value = long.groupBy(*keys, "column_name", "value", "number", "missing").agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy(*keys, "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("missing"), F.col("n")).otherwise(F.lit(0))).alias("missing"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def uniqueness(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """Share of distinct values per column, null counting as one value: ``distinct / rows * 100``."""
    prof = column_profile(df, by, columns)
    return prof.select(*[qcol(b) for b in by], "column_name", "rows", "distinct_values",
                       _pct(F.col("distinct_values"), F.col("rows")).alias("uniqueness_pct"))


def profile_with_shares(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None) -> DataFrame:
    """``column_profile`` plus ``completeness_pct`` and ``uniqueness_pct``."""
    prof = column_profile(df, by, columns)
    return prof.withColumns({
        "completeness_pct": _pct(F.col("rows") - F.col("missing"), F.col("rows")),
        "uniqueness_pct": _pct(F.col("distinct_values"), F.col("rows")),
    })


def approx_distinct(c, lg_k: int = 14):
    """Estimated distinct non-null values of ``c`` from an HLL sketch with 2**lg_k buckets.

    The sketch is a compact object buffer merged map-side, whatever the column
    count. Relative standard error is about 1.04 / sqrt(2**lg_k) (0.8% at the
    default); small counts are exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_uniqueness(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None,
                      lg_k: int = 14) -> DataFrame:
    """Estimated distinct values per column (null counting as one) with exact row counts.

    One aggregate with a fixed-size sketch per column and group: no Expand and
    no shuffle of values, so it suits very wide or very large tables. At the
    default size the estimate stays well inside 5% of the exact count.
    """
    cols = _columns(df, by, columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, dtype) in enumerate(cols):
        aggs.append((approx_distinct(value_key(name, dtype), lg_k)
                     + F.max(qcol(name).isNull().cast("long"))).alias(f"__d{i}"))
    wide = df.groupBy(*[qcol(b) for b in by]).agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"__d{i}").alias("distinct_values"))
               for i, (name, _) in enumerate(cols)]
    long = unpivot_structs(wide.withColumnRenamed("__rows", "rows"), list(by) + ["rows"], entries)
    return long.select(*[qcol(b) for b in by], "column_name", "rows", "distinct_values",
                       _pct(F.col("distinct_values"), F.col("rows")).alias("uniqueness_pct"))


def dataset_overview(df: DataFrame, by: Sequence[str] = (), at: dt.datetime | None = None) -> DataFrame:
    """Row count, column count, column names and processing time.

    Column names come from the schema; only the row count needs a scan.
    """
    names = [name for name, _ in field_types(df, exclude=by)]
    return df.groupBy(*[qcol(b) for b in by]).agg(F.count(F.lit(1)).alias("row_count")).select(
        *[qcol(b) for b in by],
        "row_count",
        F.lit(len(names)).alias("column_count"),
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("columns"),
        run_time(at).alias("processed_time"),
    )


def distinct_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows and distinct rows (over all columns, null equal to null) per group."""
    per_row = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(*[qcol(b) for b in by]).agg(
        F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
