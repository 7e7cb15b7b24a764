"""Bootstrap confidence intervals for the group means shown in bar charts, using all rows regardless of group size.

Each resample of a group is a multinomial draw over its distinct values. It is distributed in two stages
with no approximation: draws are first allocated to blocks of values, then sampled within each block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.defaults import SEED
from staywatch.operators.metrics import (
    GROUP_KEYS,
    count_distinct_values,
    resolve_column_names,
)
from staywatch.operators.skew import get_shuffle_partitions, join_group_summary
from staywatch.sources.files import require_columns
from staywatch.workspace import stage

# Approximate number of distinct values per block, the unit of work for resampling.
BLOCK_VALUES = 10_000


def mean_confidence_intervals(
    rows: DataFrame,
    x: Sequence[str],
    y: Sequence[str],
    level: float = 0.95,
    num_resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``y_count``, ``y_mean``, ``ci_low`` and ``ci_high`` per ``x`` column, ``x`` value and numeric ``y`` column.

    The bounds are percentiles of the means of ``num_resamples`` seeded resamples. Nulls in ``y`` are ignored,
    and groups with no non-null values are omitted.
    """
    require_columns(rows, [*x, *y], "table to summarise")
    value_counts_df = stage(
        count_distinct_values(rows, x, y).dropna(subset="value"), "values"
    )
    count = F.sum("n_rows")
    min_value = F.min("value")
    max_value = F.max("value")
    groups_df = value_counts_df.groupBy(*GROUP_KEYS).agg(
        count.alias("y_count"),
        F.least(
            F.greatest(F.sum(F.col("value") * F.col("n_rows")) / count, min_value),
            max_value,
        ).alias("y_mean"),
        F.array(min_value, max_value).alias("range"),
        F.ceil(F.count("*") / BLOCK_VALUES).alias("blocks"),
    )
    groups_df = stage(
        groups_df.withColumn("group", F.md5(F.to_json(F.struct(*GROUP_KEYS)))), "groups"
    )
    block = F.pmod(F.xxhash64("value"), "blocks").alias("block")
    block_values_df = join_group_summary(value_counts_df, groups_df, GROUP_KEYS).select(
        "group", block, "value", "n_rows"
    )

    def allocate_draws(block_sizes: pa.Table) -> pa.Table:
        block_sizes = block_sizes.sort_by("block")
        counts = block_sizes["size"].to_numpy()
        rng = np.random.default_rng([seed, int(block_sizes["group"][0].as_py(), 16)])
        draws = rng.multinomial(counts.sum(), counts / counts.sum(), num_resamples)
        return block_sizes.select(["group", "block"]).append_column(
            "draws", pa.array(draws.T.tolist())
        )

    def resample_block(allocations: pa.Table, block_values: pa.Table) -> pa.Table:
        (allocation,), block_values = allocations.to_pylist(), block_values.sort_by(
            "value"
        )
        values = block_values["value"].to_numpy()
        counts = block_values["n_rows"].to_numpy()
        rng = np.random.default_rng(
            [seed, int(allocation["group"], 16), allocation["block"] + 1]
        )
        totals = [
            rng.multinomial(draws, counts / counts.sum()) @ values
            for draws in allocation["draws"]
        ]
        return pa.table(
            {
                "group": [allocation["group"]] * num_resamples,
                "resample": np.arange(num_resamples),
                "total": totals,
            }
        )

    sizes_by_group = (
        block_values_df.groupBy("group", "block")
        .agg(F.sum("n_rows").alias("size"))
        .groupBy("group")
    )
    allocations_df = sizes_by_group.applyInArrow(
        allocate_draws, "group string, block bigint, draws array<bigint>"
    )
    allocations_df, block_values_df = (
        df.repartition(get_shuffle_partitions(rows), "group", "block")
        for df in (allocations_df, block_values_df)
    )
    cogrouped = allocations_df.groupBy("group", "block").cogroup(
        block_values_df.groupBy("group", "block")
    )
    partial_sums_df = cogrouped.applyInArrow(
        resample_block, "group string, resample bigint, total double"
    )
    totals_df = partial_sums_df.groupBy("group", "resample").agg(
        F.sum("total").alias("total")
    )
    percentiles_df = totals_df.groupBy("group").agg(
        F.percentile("total", [(1 - level) / 2, (1 + level) / 2]).alias("ends")
    )
    bounds = [
        F.expr(f"least(greatest(ends[{index}] / y_count, range[0]), range[1])")
        for index in (0, 1)
    ]
    intervals_df = groups_df.join(percentiles_df, "group").withColumns(
        dict(zip(["ci_low", "ci_high"], bounds))
    )
    return resolve_column_names(
        intervals_df.select(*GROUP_KEYS, "y_count", "y_mean", "ci_low", "ci_high"), x, y
    )
