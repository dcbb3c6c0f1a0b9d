"""Category metrics: the key figures computed for each kind of business file.

Each function takes a DataFrame, the columns to measure (``None`` finds them by
role from the column names) and ``by`` grouping columns, and returns one tidy
row per group and column. Scalar figures of several columns are fused into a
single aggregate; grouped figures (months, domains, locations) use one
``groupBy`` with map-side combining, so hot values collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.functions.columns import (
    common_numeric_type,
    double_sum,
    field_types,
    is_integral,
    is_numeric,
    is_string,
    is_temporal,
    qcol,
    role_columns,
    unpivot_structs,
    utc_wall_clock,
    value_key,
)
from tabletriage.functions.text import email_domain, parse_amount


def _pick(df: DataFrame, cols: Sequence[str] | None, role: str, by: Sequence[str],
          accept=lambda dtype: True) -> list[tuple[str, T.DataType]]:
    names = list(cols) if cols is not None else role_columns(df, role, exclude=by)
    types = dict(field_types(df))
    return [(n, types[n]) for n in names if accept(types[n])]


def _keys(by: Sequence[str]) -> list[Column]:
    return [qcol(b) for b in by]


def _empty_like(df: DataFrame, by: Sequence[str], schema: str) -> DataFrame:
    spark = df.sparkSession
    fields = ", ".join(f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by)
    full = f"{fields}, {schema}" if fields else schema
    return spark.createDataFrame([], full)


def _sum_of(c: Column, dtype: T.DataType) -> Column:
    return F.sum(c.cast("long")) if is_integral(dtype) else double_sum(c)


def amount_stats(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Total, average, minimum, maximum and non-null count of each amount column.

    Text columns are parsed first (``parse_amount``); numbers are used as they
    are. Average is total / non_null. A group without values gives null
    figures and ``non_null`` 0. Returns ``by..., column_name, total, average,
    minimum, maximum, non_null``.
    """
    picked = _pick(df, cols, "amount", by,
                   accept=lambda d: is_numeric(d) or is_string(d))
    if not picked:
        return _empty_like(df, by, "column_name string, total double, average double, minimum double, "
                                   "maximum double, non_null bigint")
    aggs = []
    entries = []
    for i, (name, dtype) in enumerate(picked):
        value = parse_amount(qcol(name), dtype)
        aggs += [double_sum(value).alias(f"__t{i}"), F.min(value).alias(f"__lo{i}"),
                 F.max(value).alias(f"__hi{i}"), F.count(value).alias(f"__n{i}")]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"__t{i}").alias("total"),
            F.try_divide(F.col(f"__t{i}"), F.col(f"__n{i}").cast("double")).alias("average"),
            F.col(f"__lo{i}").alias("minimum"),
            F.col(f"__hi{i}").alias("maximum"),
            F.col(f"__n{i}").alias("non_null"),
        ))
    wide = df.groupBy(*_keys(by)).agg(*aggs)
    return unpivot_structs(wide, list(by), entries)


def monthly_distribution(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Rows per month of year (1-12) for each date column; years merge and null is a group.

    Timestamps are taken in UTC. Text columns are read as dates where they
    parse. Returns ``by..., column_name, month, rows``.
    """
    picked = _pick(df, cols, "date", by, accept=lambda d: is_temporal(d) or is_string(d))
    if not picked:
        return _empty_like(df, by, "column_name string, month int, rows bigint")
    entries = []
    for name, dtype in picked:
        if is_string(dtype):
            as_time = F.coalesce(qcol(name).try_cast("timestamp_ntz"),
                                 qcol(name).try_cast("date").cast("timestamp_ntz"))
            month = F.month(as_time)
        else:
            month = F.month(utc_wall_clock(qcol(name), dtype))
        entries.append(F.struct(F.lit(name).alias("column_name"), month.alias("month")))
    long = unpivot_structs(df, list(by), entries)
    return long.groupBy(*_keys(by), "column_name", "month").agg(F.count(F.lit(1)).alias("rows"))


def top_values(long: DataFrame, partition: Sequence[str], value: str, k: int,
               nulls_last: bool = True) -> DataFrame:
    """Top ``k`` values by ``rows`` within each partition, ties by value ascending.

    ``long`` must already be aggregated to one row per (partition, value). The
    row_number filter is planned as a per-partition group limit before the
    window's shuffle, so each task forwards at most ``k`` rows per partition key.
    """
    order_value = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    window = Window.partitionBy(*[qcol(p) for p in partition]).orderBy(F.col("rows").desc(), order_value)
    return long.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def top_email_domains(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5,
                      by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent e-mail domains of each e-mail column.

    Domains compare exactly (case and spaces matter); '' and null are left out.
    Ties go to the smaller domain. Returns ``by..., column_name, rank, domain, rows``.
    """
    picked = _pick(df, cols, "email", by, accept=is_string)
    if not picked:
        return _empty_like(df, by, "column_name string, rank int, domain string, rows bigint")
    entries = [F.struct(F.lit(name).alias("column_name"), email_domain(qcol(name)).alias("domain"))
               for name, _ in picked]
    long = unpivot_structs(df, list(by), entries).filter(F.col("domain") != F.lit(""))
    counted = long.groupBy(*_keys(by), "column_name", "domain").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_values(counted, list(by) + ["column_name"], "domain", k)
    return ranked.select(*_keys(by), "column_name", "rank", "domain", "rows")


def top_locations(df: DataFrame, cols: Sequence[str] | None = None, k: int = 10,
                  by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent values of each location column, with the true distinct count.

    Null is a group and sorts last among ties. ``distinct_values`` counts all
    groups of the column, null included. Returns ``by..., column_name, rank,
    value, rows, distinct_values``.
    """
    picked = _pick(df, cols, "location", by)
    if not picked:
        return _empty_like(df, by, "column_name string, rank int, value string, rows bigint, distinct_values bigint")
    entries = [F.struct(F.lit(name).alias("column_name"), value_key(name, dtype).alias("value"))
               for name, dtype in picked]
    long = unpivot_structs(df, list(by), entries)
    counted = long.groupBy(*_keys(by), "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Using ``rows`` keeps this branch's plan equal to the ranking's, so that both share one scan and shuffle.
    distinct = counted.groupBy(*_keys(by), "column_name").agg(F.count_if(F.col("rows") > 0).alias("distinct_values"))
    ranked = top_values(counted, list(by) + ["column_name"], "value", k)
    # One row per (group, column) on the right: bounded by files x columns, never by rows.
    return ranked.join(distinct, on=list(by) + ["column_name"]).select(
        *_keys(by), "column_name", "rank", "value", "rows", "distinct_values")


def quantity_stats(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Total, average and maximum of each numeric quantity column, nulls ignored.

    Average is total / non-null count. Integer totals stay integers. Returns
    ``by..., column_name, total, average, maximum``.
    """
    picked = _pick(df, cols, "quantity", by, accept=is_numeric)
    if not picked:
        return _empty_like(df, by, "column_name string, total bigint, average double, maximum bigint")
    total_type = common_numeric_type([T.LongType() if is_integral(d) else T.DoubleType() for _, d in picked])
    max_type = common_numeric_type([d for _, d in picked])
    aggs, entries = [], []
    for i, (name, dtype) in enumerate(picked):
        c = qcol(name)
        aggs += [_sum_of(c, dtype).alias(f"__t{i}"), F.count(c).alias(f"__n{i}"), F.max(c).alias(f"__hi{i}")]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"__t{i}").cast(total_type).alias("total"),
            F.try_divide(F.col(f"__t{i}").cast("double"), F.col(f"__n{i}").cast("double")).alias("average"),
            F.col(f"__hi{i}").cast(max_type).alias("maximum"),
        ))
    wide = df.groupBy(*_keys(by)).agg(*aggs)
    return unpivot_structs(wide, list(by), entries)


def unique_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct values of each column, compared exactly, null counting as one value.

    Returns ``by..., column_name, distinct_values``.
    """
    types = dict(field_types(df))
    if not cols:
        return _empty_like(df, by, "column_name string, distinct_values bigint")
    entries = [F.struct(F.lit(name).alias("column_name"), value_key(name, types[name]).alias("value"))
               for name in cols]
    long = unpivot_structs(df, list(by), entries)
    distinct = long.groupBy(*_keys(by), "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    return distinct.groupBy(*_keys(by), "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def unique_products(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of each product column (null counts as one)."""
    return unique_values(df, [n for n, _ in _pick(df, cols, "product", by)], by)


def unique_campaigns(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values of each campaign attribute column (null counts as one)."""
    return unique_values(df, [n for n, _ in _pick(df, cols, "campaign", by)], by)


def stock_stats(df: DataFrame, cols: Sequence[str] | None = None, threshold: int = 10,
                by: Sequence[str] = ()) -> DataFrame:
    """Low, out-of-stock and total rows plus the mean of each numeric stock column.

    ``low`` counts values below ``threshold`` (zero and negative included, null
    not); ``out`` counts values equal to 0; ``rows`` counts every row;
    ``average`` is the mean of non-null values. Returns ``by..., column_name,
    threshold, low, out, rows, average``.
    """
    picked = _pick(df, cols, "stock", by, accept=is_numeric)
    if not picked:
        return _empty_like(df, by, "column_name string, threshold int, low bigint, out bigint, rows bigint, "
                                   "average double")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    entries = []
    for i, (name, dtype) in enumerate(picked):
        c = qcol(name)
        aggs += [F.count_if(c < F.lit(threshold)).alias(f"__low{i}"), F.count_if(c == F.lit(0)).alias(f"__out{i}"),
                 _sum_of(c, dtype).alias(f"__t{i}"), F.count(c).alias(f"__n{i}")]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(threshold).alias("threshold"),
            F.col(f"__low{i}").alias("low"),
            F.col(f"__out{i}").alias("out"),
            F.col("__rows").alias("rows"),
            F.try_divide(F.col(f"__t{i}").cast("double"), F.col(f"__n{i}").cast("double")).alias("average"),
        ))
    wide = df.groupBy(*_keys(by)).agg(*aggs)
    return unpivot_structs(wide, list(by), entries)


def group_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per exact value of ``col`` (null is a group), ranked largest first, ties by value, null last.

    Returns ``by..., rank, value, rows``. The ranking runs on the grouped
    counts, one row per distinct value, not on the input rows; every group is
    ranked, so each ``by`` group's values meet in one task. Meant for
    low-cardinality columns such as departments; use ``top_values`` for a
    bounded top-k over high-cardinality ones.
    """
    counted = df.groupBy(*_keys(by), qcol(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    window = Window.partitionBy(*_keys(by)).orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return counted.select(*_keys(by), F.row_number().over(window).alias("rank"), "value", "rows")


def department_headcount(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Rows per department value for each department column, largest first.

    Returns ``by..., column_name, rank, department, headcount``.
    """
    picked = _pick(df, cols, "department", by)
    parts = [group_counts(df, name, by).select(*_keys(by), F.lit(name).alias("column_name"), "rank",
                                                 F.col("value").cast("string").alias("department"),
                                                 F.col("rows").alias("headcount"))
             for name, _ in picked]
    if not parts:
        return _empty_like(df, by, "column_name string, rank int, department string, headcount bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def salary_stats(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Average, minimum and maximum of each numeric salary column, nulls ignored.

    Returns ``by..., column_name, average, minimum, maximum``.
    """
    picked = _pick(df, cols, "salary", by, accept=is_numeric)
    if not picked:
        return _empty_like(df, by, "column_name string, average double, minimum double, maximum double")
    aggs, entries = [], []
    for i, (name, dtype) in enumerate(picked):
        c = qcol(name)
        aggs += [_sum_of(c, dtype).alias(f"__t{i}"), F.count(c).alias(f"__n{i}"),
                 F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}")]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.try_divide(F.col(f"__t{i}").cast("double"), F.col(f"__n{i}").cast("double")).alias("average"),
            F.col(f"__lo{i}").cast("double").alias("minimum"),
            F.col(f"__hi{i}").cast("double").alias("maximum"),
        ))
    wide = df.groupBy(*_keys(by)).agg(*aggs)
    return unpivot_structs(wide, list(by), entries)


def conversion_totals(df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sum of each numeric engagement counter (conversions, clicks, impressions, views); 0 when all null.

    Returns ``by..., column_name, total``.
    """
    picked = _pick(df, cols, "conversion", by, accept=is_numeric)
    if not picked:
        return _empty_like(df, by, "column_name string, total bigint")
    total_type = common_numeric_type([T.LongType() if is_integral(d) else T.DoubleType() for _, d in picked])
    aggs = [F.coalesce(_sum_of(qcol(name), dtype), F.lit(0)).cast(total_type).alias(f"__t{i}")
            for i, (name, dtype) in enumerate(picked)]
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"__t{i}").alias("total"))
               for i, (name, _) in enumerate(picked)]
    return unpivot_structs(df.groupBy(*_keys(by)).agg(*aggs), list(by), entries)
