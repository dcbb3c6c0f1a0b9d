"""Data-quality and business alerts.

Missing-value alerts cover every column; business alerts depend on the file's
category: negative amounts for financial data, zero stock for inventory. All
counts come from one fused aggregate per input, grouped by ``by``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletriage.functions.columns import field_types, is_numeric, qcol, role_columns, unpivot_structs
from tabletriage.operators.profile import missing_counts

ALERT_COLUMNS = ["column_name", "type", "severity", "affected_rows", "message"]


def classify_missing(pct_col, warn: float = 25.0, critical: float = 50.0):
    """(type, severity) for a missing share; both bounds are strict."""
    alert_type = F.when(pct_col > F.lit(critical), F.lit("CRITICAL")).when(pct_col > F.lit(warn), F.lit("WARNING"))
    severity = F.when(pct_col > F.lit(critical), F.lit("high")).when(pct_col > F.lit(warn), F.lit("medium"))
    return alert_type, severity


def missing_value_alerts(df: DataFrame, by: Sequence[str] = (), columns: Iterable[str] | None = None,
                         warn: float = 25.0, critical: float = 50.0) -> DataFrame:
    """Columns whose missing share (null, or '' for text) is above ``warn`` or ``critical`` percent.

    Returns ``by..., column_name, missing_pct, type, severity, affected_rows,
    message``; columns below both bounds give no row.
    """
    counts = missing_counts(df, by, columns)
    pct = F.try_divide(F.col("missing").cast("double") * F.lit(100.0), F.col("rows").cast("double"))
    alert_type, severity = classify_missing(pct, warn, critical)
    # One projection and one filter: the bounds are tested on the share directly.
    return counts.filter(pct > F.lit(min(warn, critical))).select(
        *[qcol(b) for b in by], "column_name", pct.alias("missing_pct"), alert_type.alias("type"),
        severity.alias("severity"), F.col("missing").alias("affected_rows"),
        F.format_string("Column %s has %s%% missing values", F.col("column_name"),
                        F.format_number(pct, 1)).alias("message"),
    )


def _count_alerts(df: DataFrame, names: list[str], predicate, severity: str, message: str,
                  by: Sequence[str]) -> DataFrame:
    """One BUSINESS alert per column and group where ``predicate`` holds on at least one row."""
    if not names:
        spark = df.sparkSession
        fields = ", ".join(f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by)
        schema = "column_name string, type string, severity string, affected_rows bigint, message string"
        return spark.createDataFrame([], f"{fields}, {schema}" if fields else schema)
    aggs = [F.count_if(predicate(qcol(n))).alias(f"__n{i}") for i, n in enumerate(names)]
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(f"__n{i}").alias("affected_rows"))
               for i, n in enumerate(names)]
    long = unpivot_structs(df.groupBy(*[qcol(b) for b in by]).agg(*aggs), list(by), entries)
    return long.filter(F.col("affected_rows") > 0).select(
        *[qcol(b) for b in by], "column_name", F.lit("BUSINESS").alias("type"), F.lit(severity).alias("severity"),
        "affected_rows", F.format_string(message, F.col("affected_rows"), F.col("column_name")).alias("message"))


def numeric_role_columns(df: DataFrame, role: str, by: Sequence[str] = ()) -> list[str]:
    types = dict(field_types(df))
    return [n for n in role_columns(df, role, exclude=by) if is_numeric(types[n])]


def negative_amount_alerts(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Medium-severity alert per numeric amount column with any value below 0.

    Text amounts are not parsed here, so '-$5' raises nothing by itself.
    """
    names = list(cols) if cols is not None else numeric_role_columns(df, "alert_amount", by)
    return _count_alerts(df, names, lambda c: c < F.lit(0), "medium", "%d negative values found in %s", by)


def out_of_stock_alerts(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """High-severity alert per numeric stock column with any value equal to 0."""
    names = list(cols) if cols is not None else numeric_role_columns(df, "alert_stock", by)
    return _count_alerts(df, names, lambda c: c == F.lit(0), "high", "%d items are out of stock (%s)", by)


def generate_alerts(df: DataFrame, category: str, by: Sequence[str] = (),
                    warn: float = 25.0, critical: float = 50.0) -> DataFrame:
    """Missing-value alerts on every column, plus the category's business alerts.

    Returns ``by..., column_name, type, severity, affected_rows, message``.
    """
    keys = [qcol(b) for b in by]
    out = missing_value_alerts(df, by, warn=warn, critical=critical).select(*keys, *ALERT_COLUMNS)
    if category == "financial":
        out = out.unionByName(negative_amount_alerts(df, by=by).select(*keys, *ALERT_COLUMNS))
    elif category == "inventory":
        out = out.unionByName(out_of_stock_alerts(df, by=by).select(*keys, *ALERT_COLUMNS))
    return out
