"""Cleaning applied to every file before it is written: drop empty rows, trim text, stamp the run time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletriage.functions.columns import field_types, is_string, qcol

PROCESSED_DATE = "processed_date"


def drop_empty_rows(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Drop rows whose every column, apart from ``exclude``, is null.

    A row holding an empty or blank string anywhere is kept. Only SQL null
    counts; NaN is a value. Repeated rows are kept as they are.
    """
    names = [name for name, _ in field_types(df, exclude)]
    if not names:
        return df
    all_null = reduce(lambda a, b: a & b, [qcol(n).isNull() for n in names])
    return df.filter(~all_null)


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from every top-level text column, in one projection."""
    skip = set(exclude)
    return df.select(*[
        F.trim(qcol(f.name)).alias(f.name) if is_string(f.dataType) and f.name not in skip else qcol(f.name)
        for f in df.schema.fields
    ])


def run_time(at: dt.datetime | None = None) -> Column:
    """The run's timestamp: ``at`` when given, else the query's start time (one value for all rows)."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def add_processed_date(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add (or replace) ``processed_date``, equal on every row of the run."""
    return df.withColumn(PROCESSED_DATE, run_time(at))


def clean(df: DataFrame, at: dt.datetime | None = None, exclude: Iterable[str] = (),
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Drop empty rows, trim text and stamp the run time, in that order.

    ``exclude`` names bookkeeping columns (such as the source file) that neither
    count for emptiness nor get trimmed; ``extra`` adds more columns in the
    same projection. The result is one filter and one projection.
    """
    skip = set(exclude)
    kept = drop_empty_rows(df, skip)
    columns = [F.trim(qcol(f.name)).alias(f.name) if is_string(f.dataType) and f.name not in skip else qcol(f.name)
               for f in kept.schema.fields if f.name != PROCESSED_DATE]
    stamps = {PROCESSED_DATE: run_time(at), **(extra or {})}
    return kept.select(*columns, *[c.alias(name) for name, c in stamps.items()])
