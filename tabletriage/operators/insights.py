"""Insights: the labelled, formatted figures a report shows for each file.

``category_insights`` runs a category's metrics over a group of files at once
(``by=["source_file"]``) and turns them into display rows. ``custom_insights``
evaluates user-defined metric rules, kept as data, against any table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.functions.columns import (
    double_sum,
    field_types,
    is_missing,
    is_numeric,
    is_temporal,
    qcol,
    role_columns,
    unpivot_structs,
    utc_wall_clock,
    value_key,
)
from tabletriage.functions.text import grouped_text, money_text, percent_text
from tabletriage.operators import metrics
from tabletriage.operators.profile import profile_with_shares

INSIGHT_COLUMNS = ["position", "metric", "type", "column_name", "number", "value"]
AGGREGATES = ("sum", "avg", "min", "max", "count", "count_distinct", "missing_pct")


@dataclass(frozen=True)
class MetricRule:
    """A user-defined metric: aggregate every column whose name contains one of the keywords."""

    rule_id: int
    label: str
    column_keywords: tuple[str, ...]
    aggregate: str
    insight_type: str

    def matches(self, column: str) -> bool:
        lowered = column.lower()
        return any(k.lower() in lowered for k in self.column_keywords if k)


def rules_from_rows(rows) -> list[MetricRule]:
    return [MetricRule(int(r["rule_id"]), r["label"], tuple(r["column_keywords"] or ()), r["aggregate"],
                       r["insight_type"]) for r in rows]


def _rule_value(rule: MetricRule, name: str, dtype: T.DataType) -> tuple[Column, Column] | None:
    """(number, text) aggregate of one rule over one column, or None when the aggregate does not fit."""
    c = qcol(name)
    agg = rule.aggregate
    if agg in ("sum", "avg"):
        if not is_numeric(dtype):
            return None
        number = double_sum(c) if agg == "sum" else \
            F.try_divide(double_sum(c), F.count(c).cast("double"))
        return number, F.format_number(number, 2)
    if agg in ("min", "max"):
        fn = F.min if agg == "min" else F.max
        if is_numeric(dtype):
            number = fn(c).cast("double")
            return number, F.format_number(number, 2)
        if is_temporal(dtype):
            text = fn(utc_wall_clock(c, dtype)).cast("string")
            return F.lit(None).cast("double"), text
        return None
    if agg == "count":
        number = F.count(c).cast("double")
        return number, F.format_number(number, 0)
    if agg == "count_distinct":
        number = F.count_distinct(value_key(name, dtype)).cast("double")
        return number, F.format_number(number, 0)
    if agg == "missing_pct":
        number = F.try_divide(F.count_if(is_missing(name, dtype)).cast("double") * F.lit(100.0),
                              F.count(F.lit(1)).cast("double"))
        return number, percent_text(number)
    raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES}")


def custom_insights(df: DataFrame, rules: Sequence[MetricRule], table_name: str,
                    exclude: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame | None:
    """Evaluate every rule on every matching column of ``df`` in one aggregate.

    Returns ``by..., rule_id, label, insight_type, table_name, column_name,
    number, value``, or None when no rule matches any column.
    """
    aggs, entries = [], []
    for name, dtype in field_types(df, exclude=list(exclude) + list(by)):
        for rule in rules:
            if not rule.matches(name):
                continue
            pair = _rule_value(rule, name, dtype)
            if pair is None:
                continue
            i = len(aggs) // 2
            aggs += [pair[0].alias(f"__n{i}"), pair[1].alias(f"__v{i}")]
            entries.append(F.struct(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"), F.lit(rule.label).alias("label"),
                F.lit(rule.insight_type).alias("insight_type"), F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"), F.col(f"__n{i}").alias("number"),
                F.col(f"__v{i}").alias("value")))
    if not entries:
        return None
    wide = df.groupBy(*[qcol(b) for b in by]).agg(*aggs)
    return unpivot_structs(wide, list(by), entries)


# --- category insights -------------------------------------------------------------------------


def _rows(df: DataFrame, by: Sequence[str], *specs: tuple) -> DataFrame:
    """Display rows from one metric result, in a single projection.

    Each spec is ``(condition, position, metric, kind, column, number,
    value)``; a row is emitted for each input row and spec whose condition
    holds (``None`` means always).
    """
    entries = []
    for cond, position, metric, kind, column, number, value in specs:
        entry = F.struct(position.cast("int").alias("position"), metric.alias("metric"), F.lit(kind).alias("type"),
                         column.alias("column_name"), number.cast("double").alias("number"), value.alias("value"))
        entries.append(entry if cond is None else F.when(cond, entry))
    kept = F.filter(F.array(*entries), lambda e: e.isNotNull()) if any(s[0] is not None for s in specs) \
        else F.array(*entries)
    return df.select(*[qcol(b) for b in by], F.inline(kept))


def _ordinal(names: Sequence[str]) -> Column:
    """Position of each column name in ``names`` (its schema order)."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col("column_name"))


def _number_text(x: Column, integral: bool) -> Column:
    return F.format_number(x, 0) if integral else F.call_function("format_number", x, F.lit("#,##0.0###############"))


def _nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def financial_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    stats = metrics.amount_stats(df, by=by)
    base = _ordinal(names) * 100
    shown = _nonzero(F.col("total"))
    parts = [_rows(
        stats, by,
        (shown, base + 1, F.concat(F.lit("Total "), F.col("column_name")), "financial", F.col("column_name"),
         F.col("total"), money_text(F.col("total"))),
        (shown, base + 2, F.concat(F.lit("Average "), F.col("column_name")), "financial", F.col("column_name"),
         F.col("average"), money_text(F.col("average"))),
        (shown, base + 3, F.concat(F.lit("Highest "), F.col("column_name")), "financial", F.col("column_name"),
         F.col("maximum"), money_text(F.col("maximum"))),
    )]
    months = metrics.monthly_distribution(df, by=by).groupBy(*[qcol(b) for b in by], "column_name").agg(
        F.count(F.lit(1)).alias("groups"))
    parts.append(_rows(months, by, (None, 10000 + _ordinal(names),
                                    F.format_string("Monthly Distribution (%s)", "column_name"), "trend",
                                    F.col("column_name"), F.col("groups"),
                                    F.format_string("%d months with data", "groups"))))
    return _union(parts)


def customer_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    domains = metrics.top_email_domains(df, by=by)
    parts = [_rows(domains, by, (None, _ordinal(names) * 100 + F.col("rank"), F.lit("Top Email Domains"),
                                 "demographic", F.col("column_name"), F.col("rows"),
                                 F.format_string("%s: %d", "domain", "rows")))]
    locations = metrics.top_locations(df, by=by).filter(F.col("rank") == 1)
    # Labels use Python's title case ("billing_city" -> "Billing_City"), which initcap does not match.
    titles = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(n.title()))])
    titled = F.concat(F.lit("Top "), F.element_at(titles, F.col("column_name")), F.lit("s"))
    shown = F.col("distinct_values")
    parts.append(_rows(locations, by, (None, 10000 + _ordinal(names), titled, "geographic", F.col("column_name"),
                                       shown, F.format_string("%d unique locations", shown))))
    return _union(parts)


def sales_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    types = dict(field_types(df))
    qty = metrics.quantity_stats(df, by=by)
    integral = all(isinstance(types[n], T.IntegralType) for n in role_columns(df, "quantity", by)
                   if is_numeric(types[n]))
    shown = _nonzero(F.col("total"))
    parts = [_rows(
        qty, by,
        (shown, _ordinal(names) * 100 + 1, F.concat(F.lit("Total "), F.col("column_name")), "volume",
         F.col("column_name"), F.col("total"), _number_text(F.col("total"), integral)),
        (shown, _ordinal(names) * 100 + 2, F.concat(F.lit("Average "), F.col("column_name")), "volume",
         F.col("column_name"), F.col("average"), F.format_number(F.col("average"), 2)),
    )]
    products = metrics.unique_products(df, by=by)
    parts.append(_rows(products, by, (None, 10000 + _ordinal(names),
                                      F.concat(F.lit("Unique "), F.col("column_name"), F.lit("s")), "product",
                                      F.col("column_name"), F.col("distinct_values"),
                                      grouped_text(F.col("distinct_values")))))
    return _union(parts)


def inventory_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    stats = metrics.stock_stats(df, by=by)
    base = _ordinal(names) * 100
    return _rows(
        stats, by,
        (None, base + 1, F.format_string("Low Stock Items (%s)", "column_name"), "alert", F.col("column_name"),
         F.col("low"), F.format_string("%d out of %d items", "low", "rows")),
        (F.col("out") > 0, base + 2, F.format_string("Out of Stock Items (%s)", "column_name"), "critical",
         F.col("column_name"), F.col("out"), F.format_string("%d items", "out")),
        (_nonzero(F.col("average")), base + 3, F.format_string("Average Stock Level (%s)", "column_name"), "metric",
         F.col("column_name"), F.col("average"), F.concat(F.format_number(F.col("average"), 2), F.lit(" units"))),
    )


def hr_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    heads = metrics.department_headcount(df, by=by).groupBy(*[qcol(b) for b in by], "column_name").agg(
        F.count(F.lit(1)).alias("groups"))
    parts = [_rows(heads, by, (None, _ordinal(names), F.format_string("Departments (%s)", "column_name"),
                               "organizational", F.col("column_name"), F.col("groups"),
                               F.format_string("%d departments", "groups")))]
    salary = metrics.salary_stats(df, by=by)
    parts.append(_rows(salary, by, (_nonzero(F.col("average")), 10000 + _ordinal(names),
                                    F.concat(F.lit("Average "), F.col("column_name")), "compensation",
                                    F.col("column_name"), F.col("average"), money_text(F.col("average")))))
    return _union(parts)


def marketing_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    names = [n for n, _ in field_types(df, exclude=by)]
    campaigns = metrics.unique_campaigns(df, by=by)
    parts = [_rows(campaigns, by, (None, _ordinal(names),
                                   F.concat(F.lit("Unique "), F.col("column_name"), F.lit("s")), "campaign",
                                   F.col("column_name"), F.col("distinct_values"),
                                   grouped_text(F.col("distinct_values"))))]
    totals = metrics.conversion_totals(df, by=by)
    parts.append(_rows(totals, by, (F.col("total") != 0, 10000 + _ordinal(names),
                                    F.concat(F.lit("Total "), F.col("column_name"), F.lit("s")), "performance",
                                    F.col("column_name"), F.col("total"), grouped_text(F.col("total")))))
    return _union(parts)


def general_insights(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Completeness and uniqueness of every column."""
    names = [n for n, _ in field_types(df, exclude=by)]
    prof = profile_with_shares(df, by, names)
    return _rows(
        prof, by,
        (None, _ordinal(names) * 2 - 1, F.concat(F.lit("Data Completeness - "), F.col("column_name")), "quality",
         F.col("column_name"), F.col("completeness_pct"), percent_text(F.col("completeness_pct"))),
        (None, _ordinal(names) * 2, F.concat(F.lit("Uniqueness - "), F.col("column_name")), "quality",
         F.col("column_name"), F.col("uniqueness_pct"), percent_text(F.col("uniqueness_pct"))),
    )


CATEGORY_INSIGHTS = {
    "financial": financial_insights,
    "customer": customer_insights,
    "sales": sales_insights,
    "inventory": inventory_insights,
    "hr": hr_insights,
    "marketing": marketing_insights,
}


def category_insights(df: DataFrame, category: str, by: Sequence[str] = ()) -> DataFrame:
    """Display insights of a category for each group of ``by``; unknown categories get the general profile.

    Returns ``by..., position, metric, type, column_name, number, value``.
    """
    builder = CATEGORY_INSIGHTS.get(category, general_insights)
    return builder(df, by)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
