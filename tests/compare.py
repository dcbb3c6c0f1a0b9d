"""Order-free comparison of Spark results with DuckDB results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tabletriage.plans.catalog import table_path

ALL_TABLES = ("order_lines", "invoice_records", "contact_records", "stock_levels", "staff_roster",
              "campaign_touches", "file_drops", "category_rules", "metric_rules")


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}")
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in rel.fetchall()]


def diff(spark_df, con, sql, columns=None, limit=5):
    """Rows only in Spark and rows only in DuckDB (as Counters); empty when equal."""
    columns = columns or spark_df.columns
    left = Counter(map(repr, spark_rows(spark_df, columns)))
    right = Counter(map(repr, duck_rows(con, sql, columns)))
    only_left = left - right
    only_right = right - left
    return (list(only_left.elements())[:limit], list(only_right.elements())[:limit],
            sum(left.values()), sum(right.values()))
