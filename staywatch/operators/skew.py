"""Skew-aware joins and splits for data where a single key may account for a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.parsing import quoted
from staywatch.sources.files import create_small_df
from staywatch.workspace import stage

# Maximum number of hot keys to inline in the query plan. Larger sets are staged as a table.
MAX_HOT_KEYS = 1_000

# A key with more rows than this is too large for a single join task.
HOT_ROWS = 5_000_000


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's ``summary`` using null-safe equality on ``keys``.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise
    splits skewed partitions. It only splits them when both sides read directly from a shuffle and
    no downstream operator relies on the join's output partitioning. The null-safe join condition
    ensures the former, and projecting the keys as new columns ensures the latter.
    """
    prefix = make_unique_prefix("_summary_", rows.columns)
    key_aliases = {key: prefix + key for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        summary.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    reprojected_keys = {
        key: F.expr(f"nvl2({quoted(key)}, {quoted(key)}, NULL)") for key in keys
    }
    return joined.withColumns(reprojected_keys).drop(*key_aliases.values())


def get_hot_key_hashes(
    summary: DataFrame, keys: Sequence[str], count: str, threshold: int | None = None
) -> list[int]:
    """Return the hashes of keys with more than :data:`HOT_ROWS` rows, limited to the :data:`MAX_HOT_KEYS` largest.

    ``threshold`` overrides :data:`HOT_ROWS`, so that joins producing wide rows can use a lower cutoff.
    """
    hot_groups = (
        summary.filter(F.col(count) > (threshold or HOT_ROWS))
        .orderBy(F.desc(count), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in hot_groups.select(F.xxhash64(*keys)).collect()]


def scan_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Compute :func:`get_hot_key_hashes` without a materialized summary, in a single scan of the key columns."""
    return get_hot_key_hashes(
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows"
    )


def join_salted(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run :func:`join_group_summary`, salting the keys from :func:`get_hot_key_hashes` by input partition ID.

    AQE detects skew by compressed size, so it misses hot keys whose rows are duplicates of each other.
    """
    if not hot_key_hashes:
        return join_group_summary(rows, summary, keys, how)
    salt_col = make_unique_prefix("_salt", [*rows.columns, *summary.columns])
    num_salts = F.when(
        F.xxhash64(*keys).isin(list(hot_key_hashes)), get_shuffle_partitions(rows)
    ).otherwise(1)
    salted_summary = summary.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_group_summary(
        rows.withColumn(salt_col, F.spark_partition_id() % num_salts),
        salted_summary,
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def join_salted_by_count(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Run :func:`join_salted` on a materialized ``summary``, using its ``count`` column only to detect hot keys."""
    return join_salted(
        rows, summary.drop(count), keys, get_hot_key_hashes(summary, keys, count)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly to a shuffle prevents coalescing.

    Spark coalesces partitions by compressed size, and large numbers of duplicate rows compress to almost nothing.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def get_largest_groups(
    summary: DataFrame, count: str, max_groups: int
) -> DataFrame | None:
    """Return up to ``max_groups`` rows of a materialized ``summary`` with the highest ``count``.

    Returns ``None`` if no groups or all groups would be selected. Groups of equal size are included
    or excluded together. Only the distinct group sizes are collected to the driver, and a table of
    n rows has fewer than sqrt(2n) of them.
    """
    n_selected = 0
    for size, n_groups in sorted(
        summary.groupBy(count).agg(F.count("*")).collect(), reverse=True
    ):
        if n_selected + n_groups > max_groups:
            return summary.filter(F.col(count) > size) if n_selected else None
        n_selected += n_groups
    return None


def materialize_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Materialize the hot keys for reuse. Return ``None`` if there are none, so callers can skip skew handling."""
    key_rows = hot_keys.take(MAX_HOT_KEYS + 1)
    if len(key_rows) > MAX_HOT_KEYS:
        return stage(hot_keys, "hot-keys")
    return (
        create_small_df(hot_keys.sparkSession, key_rows, hot_keys.schema.toDDL())
        if key_rows
        else None
    )


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into (non-hot rows, hot rows). The second element is ``None`` if ``hot_keys`` is ``None``."""
    if hot_keys is None:
        return rows, None
    keys = hot_keys.columns
    return join_group_summary(rows, hot_keys, keys, "left_anti"), join_group_summary(
        rows, hot_keys, keys, "left_semi"
    )


def keys_larger_than(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or ``None`` if there are none."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return materialize_hot_keys(
        key_counts.filter(F.col("_rows") > threshold).drop("_rows")
    )


def make_unique_prefix(prefix: str, columns: Sequence[str]) -> str:
    while any(name.lower().startswith(prefix) for name in columns):
        prefix += "_"
    return prefix
