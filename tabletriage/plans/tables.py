"""Queries across all business tables: overviews, profiles, column roles, alerts and custom metrics.

Each table is profiled with one fused aggregate (completeness, alerts) or one
unpivoted distinct pass (uniqueness); the per-table results are small and are
stacked with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.functions.columns import ROLE_KEYWORDS, roles_of
from tabletriage.operators import insights, profile, quality
from tabletriage.plans.catalog import DOMAIN_COLUMNS, DOMAIN_TABLES, SOURCE_COLUMN, read_table, sql_missing, union_all


def _tables(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    return [(name, read_table(spark, tables_dir, name)) for name in DOMAIN_TABLES]


def _with_table(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, column count and column names of each business table."""
    return union_all([_with_table(name, profile.dataset_overview(df)) for name, df in _tables(spark, tables_dir)])


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of present values in every column of every business table."""
    return union_all([_with_table(name, profile.completeness(df)) for name, df in _tables(spark, tables_dir)])


def _completeness_sql() -> str:
    parts = []
    for table, columns in DOMAIN_COLUMNS.items():
        for name, kind in columns.items():
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {sql_missing(name, kind)}) AS missing, "
                f"(count(*) - count(*) FILTER (WHERE {sql_missing(name, kind)})) * 100.0 / count(*) "
                f"AS completeness_pct FROM {table}")
    return "\nUNION ALL\n".join(parts)


COMPLETENESS_SQL = _completeness_sql()


def uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct values (null counting as one) in every column of every business table."""
    return union_all([_with_table(name, profile.uniqueness(df)) for name, df in _tables(spark, tables_dir)])


def _uniqueness_sql() -> str:
    parts = []
    for table, columns in DOMAIN_COLUMNS.items():
        for name in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                f"(SELECT count(*) FROM {table}) AS rows, count(*) AS distinct_values, "
                f"count(*) * 100.0 / (SELECT count(*) FROM {table}) AS uniqueness_pct "
                f"FROM (SELECT DISTINCT \"{name}\" FROM {table})")
    return "\nUNION ALL\n".join(parts)


UNIQUENESS_SQL = _uniqueness_sql()


def uniqueness_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated share of distinct values per column of the order lines, the largest table."""
    return _with_table("order_lines", profile.approx_uniqueness(read_table(spark, tables_dir, "order_lines")))


def detect_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric roles each column of each business table plays, from keywords in its name.

    Reads only the tables' schemas; no data rows are scanned.
    """
    rows = []
    for name, df in _tables(spark, tables_dir):
        for column in df.columns:
            if column == SOURCE_COLUMN:
                continue
            rows += [(name, column, role) for role in roles_of(column)]
    return spark.createDataFrame(rows, "table_name string, column_name string, role string")


def _roles_sql() -> str:
    pairs = ", ".join(f"('{role}', '{word}')" for role, words in ROLE_KEYWORDS.items() for word in words)
    tables = ", ".join(f"'{t}'" for t in DOMAIN_TABLES)
    return (f"WITH k(role, keyword) AS (VALUES {pairs}) "
            f"SELECT DISTINCT c.table_name, c.column_name, k.role FROM information_schema.columns c "
            f"JOIN k ON contains(lower(c.column_name), k.keyword) "
            f"WHERE c.table_name IN ({tables}) AND c.column_name <> '{SOURCE_COLUMN}'")


DETECT_COLUMN_ROLES_SQL = _roles_sql()


def missing_value_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each export file of each table missing more than 25% (warning) or 50% (critical)."""
    frames = []
    for name, df in _tables(spark, tables_dir):
        alerts = quality.missing_value_alerts(df, by=[SOURCE_COLUMN])
        frames.append(_with_table(name, alerts.select(SOURCE_COLUMN, "column_name", "missing_pct", "type",
                                                      "severity")))
    return union_all(frames)


def missing_alerts_sql(tables=DOMAIN_TABLES) -> str:
    parts = []
    for table in tables:
        for name, kind in DOMAIN_COLUMNS[table].items():
            if name == SOURCE_COLUMN:
                continue
            parts.append(
                f"SELECT '{table}' AS table_name, drop_path, '{name}' AS column_name, "
                f"count(*) FILTER (WHERE {sql_missing(name, kind)}) * 100.0 / count(*) AS missing_pct "
                f"FROM {table} GROUP BY drop_path")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH m AS ({body}) SELECT table_name, drop_path, column_name, missing_pct, "
            f"CASE WHEN missing_pct > 50 THEN 'CRITICAL' ELSE 'WARNING' END AS type, "
            f"CASE WHEN missing_pct > 50 THEN 'high' ELSE 'medium' END AS severity FROM m WHERE missing_pct > 25")


MISSING_VALUE_ALERTS_SQL = missing_alerts_sql()


def file_overview_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows of each export file behind each business table."""
    return union_all([_with_table(name, profile.distinct_rows(df, by=[SOURCE_COLUMN]))
                      for name, df in _tables(spark, tables_dir)])


FILE_OVERVIEW_BY_DROP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, drop_path, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY drop_path" for t in DOMAIN_TABLES)


def custom_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-defined metrics from the metric rule table, over every matching column of every table."""
    rules_df = read_table(spark, tables_dir, "metric_rules")
    # The rule table is configuration: a list matched against column names when planning.
    rules = insights.rules_from_rows(rules_df.collect())
    frames = [out for name, df in _tables(spark, tables_dir)
              if (out := insights.custom_insights(df, rules, name, exclude=[SOURCE_COLUMN])) is not None]
    if not frames:
        return spark.createDataFrame([], "rule_id bigint, label string, insight_type string, table_name string, "
                                         "column_name string, number double, value string")
    return union_all(frames)
