"""Column helpers: safe references, type tests, column roles and shared expressions.

Everything here builds plain ``pyspark.sql.Column`` expressions, so the work
stays inside Spark's generated code; nothing runs per row in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keywords that give a column a role when its lower-cased name contains one of them.
# A column may hold several roles; its type is not looked at here.
ROLE_KEYWORDS: dict[str, tuple[str, ...]] = {
    "amount": ("amount", "total", "price", "cost", "value", "revenue", "expense"),
    "date": ("date", "time", "created", "updated"),
    "email": ("email",),
    "location": ("city", "state", "country", "location", "address"),
    "quantity": ("quantity", "qty", "units", "sold", "volume"),
    "product": ("product", "item", "sku", "name"),
    "stock": ("stock", "quantity", "inventory", "available", "on_hand"),
    "department": ("department", "dept", "division", "team"),
    "salary": ("salary", "wage", "pay", "compensation"),
    "campaign": ("campaign", "source", "medium", "channel"),
    "conversion": ("conversion", "click", "impression", "view"),
    "alert_amount": ("amount", "total", "price", "cost"),
    "alert_stock": ("stock", "quantity", "inventory"),
}

ROLE_ORDER: tuple[str, ...] = tuple(ROLE_KEYWORDS)


def qcol(name: str) -> Column:
    """Reference a top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_types(df: DataFrame, exclude: Iterable[str] = ()) -> list[tuple[str, T.DataType]]:
    """(name, type) of the top-level columns of ``df`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [(f.name, f.dataType) for f in df.schema.fields if f.name not in skip]


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def has_role(name: str, role: str) -> bool:
    lowered = name.lower()
    return any(word in lowered for word in ROLE_KEYWORDS[role])


def roles_of(name: str) -> list[str]:
    """All roles a column name plays, in role order."""
    return [role for role in ROLE_ORDER if has_role(name, role)]


def role_columns(df: DataFrame, role: str, exclude: Iterable[str] = ()) -> list[str]:
    """Columns of ``df`` whose name gives them ``role``, in schema order."""
    return [name for name, _ in field_types(df, exclude) if has_role(name, role)]


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where a value counts as missing: null, or exactly '' for text."""
    c = qcol(name)
    if is_string(dtype):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def value_key(name: str, dtype: T.DataType) -> Column:
    """A text key that is equal for two values exactly when the values are equal.

    Used to count distinct values of many columns in one unpivoted pass instead
    of one ``count(DISTINCT ...)`` per column, which Spark plans as an Expand that
    copies every row once per column and carries all columns in each copy.
    Null stays null so that it forms a group of its own.
    """
    c = qcol(name)
    if is_string(dtype):
        return c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Adding 0.0 turns -0.0 into 0.0, which compare equal.
        return (c + F.lit(0.0)).cast("string")
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def value_keys(name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """A (text, number) key pair equal for two values exactly when the values are equal.

    Integers, booleans, dates and timestamps (instants) key by an exact
    integer (day number, microseconds since the epoch), everything else by the
    text of ``value_key``; the other half of the pair is null. Grouping on the
    pair counts distinct values without turning numbers into text. Null stays
    null in both halves. Timestamps without a time zone keep the text key, as
    turning them into instants would depend on the session time zone.
    """
    c = qcol(name)
    none_text, none_number = F.lit(None).cast("string"), F.lit(None).cast("long")
    if isinstance(dtype, (T.IntegralType, T.BooleanType)):
        return none_text, c.cast("long")
    if isinstance(dtype, T.DateType):
        return none_text, F.unix_date(c).cast("long")
    if isinstance(dtype, T.TimestampType):
        return none_text, F.unix_micros(c)
    return value_key(name, dtype), none_number


def double_sum(c: Column) -> Column:
    """Sum of a column as double, whatever its values' size, to 15 digits: later ones depend on row order."""
    total = F.sum(c.cast("double"))
    return F.when(total.isNotNull(), F.format_string("%.14e", total).cast("double"))


def utc_wall_clock(c: Column, dtype: T.DataType) -> Column:
    """A timestamp rendered as UTC wall-clock time, whatever the session time zone.

    Month, day and date of the result are those of the instant in UTC.
    """
    if isinstance(dtype, T.TimestampType):
        return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    return c


def utc_date(c: Column, dtype: T.DataType) -> Column:
    """Calendar date of a date or timestamp, timestamps taken in UTC."""
    if isinstance(dtype, T.DateType):
        return c
    return F.to_date(utc_wall_clock(c, dtype))


def unpivot_structs(df: DataFrame, keep: Sequence[str], entries: Sequence[Column]) -> DataFrame:
    """Turn one row into one row per struct in ``entries``, keeping the ``keep`` columns."""
    return df.select(*[qcol(k) for k in keep], F.inline(F.array(*entries)))


def common_numeric_type(dtypes: Sequence[T.DataType]) -> T.DataType:
    """The type several numeric columns share once stacked: their own if equal, else long or double."""
    if dtypes and all(d == dtypes[0] for d in dtypes):
        return dtypes[0]
    if all(is_integral(d) for d in dtypes):
        return T.LongType()
    return T.DoubleType()


def check_reserved(df: DataFrame, reserved: Iterable[str]) -> None:
    """Refuse input that already holds a column the engine adds itself."""
    clash = [name for name in df.columns if name in set(reserved)]
    if clash:
        raise ValueError(f"input already has reserved column(s) {clash}")
