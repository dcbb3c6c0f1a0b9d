"""Edge cases of the operators on small rows built here (odd values included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.functions.columns import roles_of
from tabletriage.functions.text import email_domain, parse_amount
from tabletriage.operators import categorize, cleaning, insights, metrics, profile, quality


def test_missing_value_bounds_are_strict(spark):
    rows = []
    for i in range(100):
        rows.append((None if i < 25 else "x", None if i < 26 else "x", None if i < 50 else "x",
                     None if i < 51 else "x"))
    df = spark.createDataFrame(rows, "a25 string, a26 string, a50 string, a51 string")
    alerts = {r["column_name"]: (r["type"], r["severity"]) for r in quality.missing_value_alerts(df).collect()}
    assert alerts == {"a26": ("WARNING", "medium"), "a50": ("WARNING", "medium"), "a51": ("CRITICAL", "high")}


def test_missing_means_null_or_empty_text(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("a",)], "c string")
    row = profile.completeness(df).collect()[0]
    assert (row["missing"], row["completeness_pct"]) == (2, 50.0)


def test_distinct_counts_null_as_one_value(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "c int")
    row = profile.uniqueness(df).collect()[0]
    assert (row["distinct_values"], row["uniqueness_pct"]) == (2, 50.0)


def test_distinct_keys_keep_values_apart(spark):
    df = spark.createDataFrame([(0.0, ["a", "b"]), (-0.0, ["a, b"]), (float("nan"), ["b", "a"]),
                                (float("nan"), None)], "d double, l array<string>")
    got = {r["column_name"]: r["distinct_values"] for r in profile.uniqueness(df).collect()}
    assert got == {"d": 2, "l": 4}


def test_stock_figures(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (None,)], "stock_quantity int")
    row = metrics.stock_stats(df).collect()[0]
    assert (row["low"], row["out"], row["rows"], row["average"]) == (3, 1, 5, 4.5)
    alerts = quality.out_of_stock_alerts(df).collect()
    assert [(a["severity"], a["affected_rows"]) for a in alerts] == [("high", 1)]


def test_amount_text_parsing(spark):
    df = spark.createDataFrame([("$1,200.50",), ("-$5",), ("(75.00)",), ("n/a",), ("5-",), ("1.234,56 EUR",),
                                ("",), (None,), ("USD 45.00",), (".5",)], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"), T.StringType())).collect()]
    assert got == [1200.5, -5.0, 75.0, None, None, 1.23456, None, None, 45.0, 0.5]


def test_large_numbers_are_not_rewritten(spark):
    df = spark.createDataFrame([(12500000.0,)], "amount double")
    assert df.select(parse_amount(F.col("amount"), T.DoubleType())).first()[0] == 12500000.0


def test_zero_total_keeps_its_row_but_no_insight(spark):
    df = spark.createDataFrame([(5.0,), (-5.0,)], "amount double")
    row = metrics.amount_stats(df).collect()[0]
    assert (row["total"], row["non_null"]) == (0.0, 2)
    shown = insights.category_insights(df, "financial").filter(F.col("type") == "financial").count()
    assert shown == 0


def test_months_merge_years_and_null_is_a_group(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 5),), (dt.date(2024, 1, 9),), (None,)], "order_date date")
    got = sorted((r["month"] or 0, r["rows"]) for r in metrics.monthly_distribution(df).collect())
    assert got == [(0, 1), (1, 2)]


def test_timestamps_are_read_in_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "updated_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        month = metrics.monthly_distribution(df).collect()[0]["month"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert month == 1


def test_email_domains(spark):
    # Addresses made up for the test.
    df = spark.createDataFrame([("a@mail.example.org",), ("a@Example.COM",), ("a@localhost",), (None,),
                                ("b@mail.example.org",)], "email string")
    assert [r[0] for r in df.select(email_domain(F.col("email"))).collect()] == \
        ["mail.example", "Example.COM", "", None, "mail.example"]
    top = [(r["rank"], r["domain"], r["rows"]) for r in metrics.top_email_domains(df).orderBy("rank").collect()]
    assert top == [(1, "mail.example", 2), (2, "Example.COM", 1)]


def test_locations_rank_ten_and_count_all(spark):
    rows = [(f"City{i:02d}",) for i in range(12)] + [("City00",), (None,), (None,)]
    df = spark.createDataFrame(rows, "city string")
    out = metrics.top_locations(df).orderBy("rank").collect()
    assert len(out) == 10
    assert out[0]["value"] == "City00" and out[1]["value"] is None
    assert {r["distinct_values"] for r in out} == {13}


def test_cleaning_order(spark):
    df = spark.createDataFrame([(None, None), (None, " "), ("\tx ", "y")], "a string, b string")
    at = dt.datetime(2024, 5, 1, 12, 0)
    rows = cleaning.clean(df, at=at).collect()
    assert [(r["a"], r["b"]) for r in rows] == [(None, ""), ("\tx", "y")]
    assert {r["processed_date"] for r in rows} == {at}


def test_blank_strings_keep_a_row(spark):
    df = spark.createDataFrame([(None, None, "f1"), ("", None, "f1"), (None, 1.5, "f2")],
                               "a string, b double, drop_path string")
    assert cleaning.drop_empty_rows(df, exclude=["drop_path"]).count() == 2


def _category(spark, path, columns, rows, mode="cascade", rules=None):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    ordered = df.withColumn("source_file", F.lit(path)).withColumn("__o", F.monotonically_increasing_id())
    samples = categorize.sample_content(ordered, columns, "__o")
    return categorize.categorize(samples, rules, mode).first()["file_category"]


def test_path_keyword_is_a_substring(spark):
    assert _category(spark, "three.csv", ["a", "b"], [("1", "2")]) == "hr"


def test_earlier_content_beats_later_path(spark):
    assert _category(spark, "staff.csv", ["name", "x"], [("Ann", "1")]) == "customer"
    assert _category(spark, "staff.csv", ["name", "x"], [("Ann", "1")], mode="name_first") == "hr"


def test_only_first_five_rows_count(spark):
    rows = [("plain",)] * 5 + [("campaign",)]
    assert _category(spark, "misc.csv", ["note"], rows) == "general"
    assert _category(spark, "misc.csv", ["note"], rows[-1:] + rows[:5]) == "marketing"


def test_dollar_sign_is_literal(spark):
    assert _category(spark, "misc.csv", ["x"], [("$5",)]) == "financial"


def test_custom_rules_lowest_priority_then_name(spark):
    rules = [categorize.CategoryRule("zeta", 1, "content", " Device "),
             categorize.CategoryRule("alpha", 1, "content", "reading"),
             categorize.CategoryRule("early", 0, "path", "nothing-here"),
             categorize.CategoryRule("alpha", 1, "content", "reading"),
             categorize.CategoryRule("empty", 0, "content", "  ")]
    assert _category(spark, "log.csv", ["device", "reading"], [("d1", "2")], rules=rules) == "alpha"
    assert _category(spark, "log.csv", ["other"], [("x",)], rules=rules) == "general"


def test_table_rules_equal_built_in_rules(spark, sf001):
    from tabletriage.plans.catalog import read_table
    table = categorize.rules_from_table(read_table(spark, sf001, "category_rules"), "default")
    assert sorted(table, key=str) == sorted(categorize.default_rules(), key=str)


def test_column_roles():
    assert roles_of("stock_on_hand") == ["stock", "alert_stock"]
    assert set(roles_of("total_amount")) == {"amount", "alert_amount"}
    assert roles_of("capacity") == ["location"]
    assert roles_of("drop_id") == []


def test_general_insights_cover_every_column(spark):
    df = spark.createDataFrame([tuple(range(12))], ", ".join(f"c{i} int" for i in range(12)))
    shown = insights.category_insights(df, "general").collect()
    assert len(shown) == 24
    assert len(quality.missing_value_alerts(df).collect()) == 0


def test_distinct_counts_of_typed_columns(spark):
    t0 = dt.datetime(2024, 3, 10, 2, 30)
    rows = [(1, True, dt.date(2024, 1, 1), t0, t0), (1, True, dt.date(2024, 1, 1), t0, t0),
            (2, False, dt.date(2024, 1, 2), t0 + dt.timedelta(microseconds=1), t0 + dt.timedelta(hours=1)),
            (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "i long, b boolean, d date, ts timestamp, ntz timestamp_ntz")
    got = {r["column_name"]: (r["distinct_values"], r["missing"]) for r in profile.column_profile(df).collect()}
    assert got == {"i": (3, 1), "b": (3, 1), "d": (3, 1), "ts": (3, 1), "ntz": (3, 1)}
