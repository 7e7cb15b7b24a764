"""Grouped aggregations that supply the data for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from staywatch.functions.numbers import sum_where
from staywatch.functions.parsing import named
from staywatch.operators.quantiles import exact_median, add_cumulative_counts
from staywatch.sources.files import require_columns

AGGREGATES = ("count", "n_unique", "sum", "mean", "min", "max", "median", "var", "std")

# Aggregates that need no arithmetic and therefore accept any column type.
ANY_TYPE_AGGREGATES = ("count", "n_unique", "min", "max")

# Log2 of the number of HyperLogLog registers, giving a standard error of about 1%.
SKETCH_BITS = 13

GROUP_KEYS = ["x_column", "x_value", "y_column"]


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of global aggregates, computed in a single pass, even if ``df`` is empty."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )


def compute_grouped_metrics(
    df: DataFrame,
    x: str | Sequence[str],
    y: str | Sequence[str],
    aggregates: str | Sequence[str] = "mean",
) -> DataFrame:
    """Return one row per ``x`` column, ``x`` value and ``y`` column, with a ``y_<name>`` column per aggregate.

    All :data:`AGGREGATES` are exact and ignore nulls. The median of an even count is the mean of the
    two middle values, and the variance is the sample variance. The input is scanned once and reduced
    to distinct values, so groups of any size are supported.

    Values are deduplicated and compared in their original type. If only :data:`ANY_TYPE_AGGREGATES` are
    requested, min and max keep that type, or are cast to string if the ``y`` columns differ in type. With
    any other aggregate, the columns must be numeric, and min and max are doubles.
    """
    x, y, aggregates = (
        [names] if isinstance(names, str) else list(names)
        for names in (x, y, aggregates)
    )
    if unknown := [name for name in aggregates if name not in AGGREGATES]:
        raise ValueError(
            f"Unknown aggregate {', '.join(unknown)}. Choose from {', '.join(AGGREGATES)}."
        )
    require_columns(df, [*x, *y], "table to summarise")
    if set(aggregates) <= set(ANY_TYPE_AGGREGATES):
        return _summarize_by_type(df, x, y, aggregates)
    if non_numeric := [
        name
        for name in y
        if not isinstance(df.schema[name].dataType, (NumericType, BooleanType))
    ]:
        raise ValueError(
            f"Not numeric: {', '.join(non_numeric)}. Such columns allow only {', '.join(ANY_TYPE_AGGREGATES)}."
        )

    value, weight = F.col("value"), F.col("n_rows")
    count = sum_where(value.isNotNull(), weight)
    total = F.sum(value * weight)
    # Two-pass variance: subtract the mean first, as squaring the raw values risks catastrophic cancellation.
    deviation = value - F.try_divide("amount_total", "n_values_total")
    sum_squares = F.sum(deviation * deviation * weight) - F.try_divide(
        F.pow(F.sum(deviation * weight), 2), count
    )
    variance = F.when(
        count > 1, F.try_divide(F.greatest(sum_squares, F.lit(0.0)), count - 1)
    )
    agg_exprs = {
        "count": count,
        "n_unique": sum_where(value.isNotNull(), F.col("n_distinct")),
        "sum": total,
        "mean": F.try_divide(total, count),
        "min": F.min(value),
        "max": F.max(value),
        "median": exact_median(),
        "var": variance,
        "std": F.sqrt(variance),
    }

    counts = count_distinct_values(df, x, y)
    if {"median", "var", "std"} & set(aggregates):
        counts = add_cumulative_counts(counts, GROUP_KEYS, amount=value * weight)
    aggregated = counts.groupBy(*GROUP_KEYS).agg(
        *[agg_exprs[name].alias(f"y_{name}") for name in aggregates]
    )
    return resolve_column_names(aggregated, x, y)


def approx_active_clients(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct clients per branch and month, per branch, per month and overall.

    Only the finest grain scans the lines. The rollups merge its HLL sketches, so no client is double-counted.
    """
    sketches = lines.groupBy(
        "branch_id", F.trunc("date_order", "month").alias("order_month")
    ).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
    )
    rollups = sketches.cube("branch_id", "order_month").agg(
        F.lit(["branch_month", "branch", "month", "all"])[F.grouping_id()].alias(
            "level"
        ),
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("active_clients"),
    )
    return rollups.select(
        "level", "branch_id", "order_month", "n_lines", "active_clients"
    )


def count_distinct_values(
    df: DataFrame, x: Sequence[str], y: Sequence[str]
) -> DataFrame:
    """Count ``n_rows`` per group and double ``value``, and the ``n_distinct`` original values that round to it."""
    counts, value_cols = _count_values_by_type(df, x, y)
    value = F.coalesce(*[F.col(name).cast("double") for name in value_cols]).alias(
        "value"
    )
    # Partition by the double value so that both aggregations share one shuffle.
    partitioned = counts.select("*", value).repartition(*GROUP_KEYS, "value")
    exact = partitioned.groupBy(*GROUP_KEYS, "value", *value_cols).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return exact.groupBy(*GROUP_KEYS, "value").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct")
    )


def resolve_column_names(
    df: DataFrame, x: Sequence[str], y: Sequence[str]
) -> DataFrame:
    """Replace the indices in ``x_column`` and ``y_column`` with column names."""
    names_by_key = {"x_column": x, "y_column": y}
    return df.withColumns(
        {key: F.lit(list(names))[F.col(key)] for key, names in names_by_key.items()}
    )


def _summarize_by_type(
    df: DataFrame, x: list[str], y: list[str], aggregates: list[str]
) -> DataFrame:
    partial_counts, value_cols = _count_values_by_type(df, x, y)
    counts = partial_counts.groupBy(*GROUP_KEYS, *value_cols).agg(
        F.sum("n_rows").alias("n_rows")
    )
    has_value = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in value_cols))
    agg_exprs = {
        "count": sum_where(has_value, F.col("n_rows")),
        "n_unique": F.count_if(has_value),
    }
    for name, agg_func in {"min": F.min, "max": F.max}.items():
        as_string = F.coalesce(
            *[agg_func(column).cast("string") for column in value_cols]
        )
        agg_exprs[name] = agg_func(value_cols[0]) if len(value_cols) == 1 else as_string
    aggregated = counts.groupBy(*GROUP_KEYS).agg(
        *[agg_exprs[name].alias(f"y_{name}") for name in aggregates]
    )
    return resolve_column_names(aggregated, x, y)


def _count_values_by_type(
    df: DataFrame, x: Sequence[str], y: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return partial ``n_rows`` per group and value, and the value column names (one per data type in ``y``).

    Columns are identified by index, and the ``x`` columns are exploded only after a pre-aggregation.
    """
    x_aliases = [f"x_{i}" for i in range(len(x))]
    dtypes = list(dict.fromkeys(df.schema[name].dataType for name in y))
    value_cols = [f"value_{i}" for i in range(len(dtypes))]
    stack_args = []
    for i, name in enumerate(y):
        col_type = df.schema[name].dataType
        stack_args += [
            F.lit(i),
            *[
                named(name) if dtype == col_type else F.lit(None).cast(dtype)
                for dtype in dtypes
            ],
        ]
    unpivoted = df.select(
        *[named(name).cast("string").alias(alias) for name, alias in zip(x, x_aliases)],
        F.stack(F.lit(len(y)), *stack_args).alias("y_column", *value_cols),
    )
    counts = unpivoted.groupBy(*x_aliases, "y_column", *value_cols).agg(
        F.count("*").alias("n_rows")
    )
    return (
        counts.select(
            F.posexplode(F.array(*x_aliases)).alias(*GROUP_KEYS[:2]),
            "y_column",
            *value_cols,
            "n_rows",
        ),
        value_cols,
    )
