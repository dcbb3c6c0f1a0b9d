"""Text expressions: amount parsing, e-mail domains and the report's number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletriage.functions.columns import is_numeric, is_string

# Characters an amount keeps: digits, the point and the minus sign.
AMOUNT_STRIP_PATTERN = r"[^0-9.-]"
# What must remain for the text to be a number: optional leading minus, digits, at most one point.
AMOUNT_NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Domain of an address: the first two dot-separated labels after the '@'.
EMAIL_DOMAIN_PATTERN = r"@([^.]+\.[^.]+)"


def parse_amount(c: Column, dtype: T.DataType) -> Column:
    """A money value as double.

    Numbers pass through unchanged. Text keeps only digits, '.' and '-' and is
    then read as a number when what is left is one; anything else gives null.
    So '$1,250.00' is 1250, '(75.00)' is 75 and '1.234,56 EUR' is 1.23456.
    """
    if is_numeric(dtype):
        return c.cast("double")
    text = c if is_string(dtype) else c.cast("string")
    kept = F.regexp_replace(text, AMOUNT_STRIP_PATTERN, "")
    return F.when(kept.rlike(AMOUNT_NUMBER_PATTERN), kept.try_cast("double"))


def email_domain(c: Column) -> Column:
    """The first two labels after the first usable '@'; '' without a match, null for null."""
    return F.regexp_extract(c, EMAIL_DOMAIN_PATTERN, 1)


def money_text(x: Column) -> Column:
    """Money as the report prints it: '$' then the number with thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(x, 2))


def grouped_text(x: Column, decimals: int | None = None) -> Column:
    """A number with thousands separators, and with the decimals it has unless asked for some."""
    if decimals is None:
        return F.call_function("format_number", x, F.lit("#,##0.################"))
    return F.format_number(x, decimals)


def percent_text(x: Column) -> Column:
    """A share as '12.3%'."""
    return F.concat(F.format_number(x, 1), F.lit("%"))
