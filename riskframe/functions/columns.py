"""Schema-driven column selection and scalar column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType



def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Integer, floating and decimal columns in schema order; booleans do not count."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)
            and f.name not in skip]


def double_columns(df: DataFrame, exclude=()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in skip]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in skip]


def select_columns(df: DataFrame, kind: str | None = None, prefixes=(), exclude=()) -> DataFrame:
    """Keep columns by kind ('numeric' or 'string') and/or name prefix; drop ``exclude``.

    Names in ``exclude`` that are absent are ignored.
    """
    if kind == "numeric":
        names = numeric_columns(df)
    elif kind == "string":
        names = string_columns(df)
    else:
        names = list(df.columns)
    if prefixes:
        names = [c for c in names if any(c.startswith(p) for p in prefixes)]
    skip = set(exclude)
    return df.select(*[F.col(f"`{c}`") for c in names if c not in skip])


def col(name: str) -> Column:
    """A column reference that tolerates dots, spaces and commas in the name."""
    return F.col(f"`{name}`")


def uniform_draw(salt: str, key: Column | str) -> Column:
    """A reproducible number in [0, 1) from a salt and a row key.

    The first 8 hex digits of md5('<salt>:<key>') read as an integer over 2^32, so
    a draw depends only on the key, never on row order or partitioning.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null on a zero or null divisor or a null dividend."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


_NON_WORD = re.compile(r"[^\w]", re.UNICODE)


def sanitize_name(name: str) -> str:
    """Replace each character that is not a Unicode letter, digit or underscore by '_'."""
    return _NON_WORD.sub("_", name)


def sql_name(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A string literal for SQL expression text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(value)!r} AS DOUBLE)" if value == value else "CAST('NaN' AS DOUBLE)"
