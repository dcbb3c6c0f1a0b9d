"""Properties over generated rows: grouping by file equals per-file runs, and results ignore partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabletriage.operators import business, metrics, profile

SCHEMA = "f string, name string, qty int, price double"
FILES = st.sampled_from(["a.csv", "b.csv", "dir/c.json"])
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "x", "X", "x ", "é"]))
QTY = st.one_of(st.none(), st.integers(min_value=-5, max_value=20))
PRICE = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, -2.25, 1e7, float("nan")]))
ROWS = st.lists(st.tuples(FILES, TEXT, QTY, PRICE), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = "nan" if math.isnan(v) else round(v, 9)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@SETTINGS
@given(rows=ROWS)
def test_profile_by_file_equals_each_file_alone(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["column_name", "rows", "missing", "distinct_values"]
    grouped = _norm(tuple(r) for r in profile.column_profile(df, by=["f"]).select("f", *cols).collect())
    alone = []
    for name in {r[0] for r in rows}:
        part = df.filter(df.f == name).drop("f")
        alone += [(name, *r) for r in profile.column_profile(part).select(*cols).collect()]
    assert grouped == _norm(alone)


@SETTINGS
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=7))
def test_figures_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    for op in (lambda d: metrics.amount_stats(d, cols=["price"], by=["f"]),
               lambda d: metrics.stock_stats(d, cols=["qty"], by=["f"]),
               lambda d: profile.uniqueness(d, by=["f"])):
        one = _norm(tuple(r) for r in op(df.coalesce(1)).collect())
        many = _norm(tuple(r) for r in op(df.repartition(parts)).collect())
        assert one == many


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.integers(0, 99)),
                     min_size=1, max_size=30))
def test_latest_row_wins_whatever_the_order(spark, rows):
    df = spark.createDataFrame(rows, "k string, version int, v int")
    got = {r["k"]: (r["version"], r["v"]) for r in
           business.latest_rows(df.repartition(3), ["k"], [df.version, df.v]).collect()}
    want = {}
    for k, version, v in rows:
        if k not in want or (version, v) > want[k]:
            want[k] = (version, v)
    assert got == want
