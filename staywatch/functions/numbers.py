"""Numeric column expressions shared by features and reports."""

from __future__ import annotations

import json
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, and null for null. Relies on Spark ordering NaN above every number."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def relative_difference(value: Column, base: Column) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is zero or null."""
    return F.try_divide(value - base, base)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def nearest_rank_index(count: Column, quantile: float) -> Column:
    """Return the 0-based index of a quantile among ``count`` sorted values.

    The quantile is never interpolated: the median of 1, 2, 3, 4 is 3.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, got {quantile}.")
    return F.floor((count - 1) * float(quantile) + 0.5)


def decile(position: Column, count: Column | int) -> Column:
    """Return the decile (1 to 10) of a 0-based ``position`` among ``count`` rows."""
    return (F.floor(position * 10 / count) + 1).cast("int")


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested list or dict. ``lit`` would send it to the JVM element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bisect_right(bounds: list[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = nested_literal(bounds, "array<bigint>")
    strides = nested_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
