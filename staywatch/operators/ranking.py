"""Distributed row numbers and running totals for data too large to sort in a single task.

A window function sends each group, or the whole table, to one task. This module range-partitions the
rows by sort order instead, processes each partition independently, and offsets it by the totals of the
preceding partitions. The partitions are materialized because Spark resamples range bounds on every evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.functions.parsing import named
from staywatch.operators.skew import (
    get_shuffle_partitions,
    join_group_summary,
    keys_larger_than,
    split_by_hot_keys,
)
from staywatch.workspace import stage

# Maximum number of rows in a group that is sorted by a single task.
WINDOW_ROWS = 1_000_000

SortOrder = Sequence[Column | str]


def add_row_numbers(
    rows: DataFrame, order: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add contiguous, 0-based row numbers within each group, and the group size as ``<name>_total``.

    Rows that tie in ``order`` get consecutive numbers.
    """
    partitioned = _range_partition(rows, by, order).sortWithinPartitions(*by, *order)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    staged = stage(partitioned.withColumns(id_cols), "ranges")
    sizes = staged.groupBy(*by, "_range").agg(
        F.count("*").alias(name), F.min("_place").alias(f"_{name}_origin")
    )
    with_offsets = _add_partition_offsets(staged, sizes, by, [name])
    row_number = F.col("_place") + F.col(f"_{name}_shift")
    return with_offsets.select(
        *map(named, rows.columns), row_number.alias(name), f"{name}_total"
    )


def add_running_totals(
    rows: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Add an inclusive running total for each named amount, and its group total as ``<name>_total``.

    Groups of at most :data:`WINDOW_ROWS` rows use a regular window. To detect larger groups, ``rows`` is
    materialized and counted. ``census`` is an optional, cheap-to-scan DataFrame whose group sizes are an
    upper bound on those of ``rows``. If it has no oversized group, that step is skipped.
    """
    if not by:
        return _add_running_totals_by_range(rows, order, amounts, by)
    small_groups, large_groups = rows, None
    if census is None or keys_larger_than(census, by, WINDOW_ROWS) is not None:
        rows = stage(rows, "groups")
        small_groups, large_groups = split_by_hot_keys(
            rows, keys_larger_than(rows, by, WINDOW_ROWS)
        )
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = small_groups.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
        | {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
    )
    return (
        result
        if large_groups is None
        else result.unionByName(
            _add_running_totals_by_range(large_groups, order, amounts, by)
        )
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, count: int, name: str
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= count)


def _range_partition(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    # Grouped input only reaches this point when the groups are large. Break ties by input partition
    # id, so that even heavily duplicated rows spread across several range partitions.
    partition_args = [get_shuffle_partitions(rows)] if by else []
    with_partition_id = rows.withColumn("_source", F.spark_partition_id())
    return with_partition_id.repartitionByRange(
        *partition_args, *by, *order, "_source"
    ).drop("_source")


def _add_running_totals_by_range(
    rows: DataFrame, order: SortOrder, amounts: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    staged = stage(
        _range_partition(rows, by, order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    sums = staged.groupBy(*by, "_range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    sums = sums.withColumns({f"_{name}_origin": F.lit(0) for name in amounts})
    window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (F.col(f"_{name}_shift") + F.sum(amount).over(window)).alias(name)
        for name, amount in amounts.items()
    ]
    num_partitions = max(
        len(staged.inputFiles()), rows.sparkSession.sparkContext.defaultParallelism
    )
    with_offsets = _add_partition_offsets(
        staged, sums, by, list(amounts)
    ).repartitionById(num_partitions, "_range")
    return with_offsets.select(
        *map(named, rows.columns),
        *running_totals,
        *[f"{name}_total" for name in amounts],
    )


def _add_partition_offsets(
    df: DataFrame, sums: DataFrame, by: Sequence[str], names: list[str]
) -> DataFrame:
    """Add the group total and the offset that converts a partition-local running value to a group-wide one."""
    new_cols: dict[str, Column] = {}
    if by:
        window = Window.partitionBy(*by).orderBy("_range")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        for name in names:
            new_cols[f"_{name}_shift"] = F.coalesce(
                F.sum(name).over(preceding_window), F.lit(0)
            ) - F.col(f"_{name}_origin")
            new_cols[f"{name}_total"] = F.sum(name).over(full_window)
        offsets = stage(
            sums.withColumns(new_cols).select(*by, "_range", *new_cols), "shifts"
        )
        return join_group_summary(df, offsets, [*by, "_range"])

    # Without grouping keys there is one row per shuffle partition, few enough to collect and inline as literals.
    sums_by_partition = {row["_range"]: row.asDict() for row in sums.collect()}
    partition_sums = [
        sums_by_partition.get(i, {})
        for i in range(max(sums_by_partition, default=0) + 1)
    ]
    for name in names:
        dtype = sums.schema[name].dataType.simpleString()
        *prefix_sums, total = accumulate(
            (row.get(name) or 0 for row in partition_sums), initial=0
        )
        offsets = [
            prefix_sum - row.get(f"_{name}_origin", 0)
            for prefix_sum, row in zip(prefix_sums, partition_sums)
        ]
        new_cols[f"_{name}_shift"] = nested_literal(offsets, f"array<{dtype}>")[
            F.col("_range")
        ]
        new_cols[f"{name}_total"] = F.lit(total).cast(dtype)
    return df.withColumns(new_cols)
