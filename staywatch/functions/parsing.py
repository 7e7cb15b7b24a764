"""Strict parsing of string columns. Each conversion returns null for invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
)

# Matches a decimal number with an optional exponent, NaN or infinity.
_NUMBER_PATTERN = (
    r"(?i)\A\s*(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)|nan)\s*\z"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Handles names that contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quoted(name))


def parse_iso_date(name: str) -> Column:
    """Parse a string column as strict yyyy-MM-dd, accepting only valid dates in the years 0001 to 9999.

    Spark's cast also accepts padding, signs, single-digit months and trailing times. Checking the
    length and four of the bytes rejects those at a fraction of the cost of a regex.
    """
    identifier = quoted(name)
    fifth, eighth, last = (
        f"substring(binary({identifier}), {position}, 1)" for position in (5, 8, 10)
    )
    return F.expr(
        f"""CASE WHEN octet_length({identifier}) = 10 AND {identifier} >= '0001'
                  AND {fifth} = binary('-') AND {eighth} = binary('-')
                  AND {last} >= binary('0') AND {last} <= binary('9')
                 THEN try_cast({identifier} AS date) END"""
    )


def as_date(field: StructField) -> Column:
    """Convert a column to date, parsing strings strictly and casting other types."""
    return (
        parse_iso_date(field.name)
        if isinstance(field.dataType, StringType)
        else named(field.name).cast("date")
    )


def as_whole_number(field: StructField) -> Column:
    """Convert a column to long. Fractional values become null instead of being truncated."""
    value = named(field.name)
    if isinstance(field.dataType, LongType):
        return value
    long_value = value.try_cast("long")
    return (
        F.when(long_value == value, long_value)
        if isinstance(field.dataType, FractionalType)
        else long_value
    )


def as_number(field: StructField) -> Column:
    """Convert a column to double. Strings such as ``1f`` or ``0x1p3``, which the JVM would accept, become null."""
    value = named(field.name)
    if isinstance(field.dataType, DoubleType):
        return value
    double_value = value.try_cast("double")
    return (
        F.when(value.rlike(_NUMBER_PATTERN), double_value)
        if isinstance(field.dataType, StringType)
        else double_value
    )
