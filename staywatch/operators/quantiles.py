"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nearest_rank_index
from staywatch.operators.ranking import add_running_totals


def value_counts(
    df: DataFrame, by: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Count ``n_rows`` per group and distinct ``value``, so duplicates are collapsed before any sort."""
    return df.groupBy(*by, value.alias("value")).agg(
        F.count("*").alias("n_rows"), *extra_aggs
    )


def add_cumulative_counts(
    counts: DataFrame,
    by: Sequence[str],
    census: DataFrame | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add each group's cumulative and total counts of non-null values to the output of :func:`value_counts`.

    The new columns are ``n_values`` and ``n_values_total``. Group the result by ``by`` and aggregate it
    with :func:`value_at`, :func:`nearest_quantile` or :func:`exact_median`. Any extra ``amounts`` are
    accumulated in the same way.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0)
    return add_running_totals(
        counts, ["value"], {"n_values": non_null_count, **amounts}, by, census
    )


def value_at(position: Column) -> Column:
    """Return an aggregate for the value at a 0-based position in ascending order, or null if there are no values."""
    return F.min(F.when(F.col("n_values") > position, F.col("value")))


def nearest_quantile(quantile: float) -> Column:
    """Return an aggregate for the value nearest to the quantile. Ties resolve to the higher value."""
    return value_at(nearest_rank_index(F.col("n_values_total"), quantile))


def exact_median() -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    count = F.col("n_values_total")
    return value_at(F.floor((count - 1) / 2)) / 2 + value_at(F.floor(count / 2)) / 2


def explode_quantiles(
    quantiles: Sequence[float], values: Sequence[Column], name: str
) -> Column:
    """Return a generator expression that unpivots one column per quantile into rows of ``quantile`` and ``name``."""
    pairs = [
        F.struct(F.lit(float(q)).alias("quantile"), value.alias(name))
        for q, value in zip(quantiles, values)
    ]
    return F.inline(F.array(*pairs))
