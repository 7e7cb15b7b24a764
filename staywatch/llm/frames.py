"""DataFrame helpers shared by the corpus operators. They avoid shuffling document text where possible."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.operators.skew import join_group_summary, join_salted
from staywatch.workspace import stage

# Maximum row count at which a narrow numeric table is broadcast to avoid shuffling document text.
BROADCAST_ROWS = 2_000_000

# Number of buckets the remaining key range is split into on each iteration of the cutoff search.
CUTOFF_BUCKETS = 512

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def add_struct_fields(
    rows: DataFrame, result: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns called ``names``, replacing any existing columns with those names.

    Using a generator expression stops Spark from re-evaluating the struct for a downstream filter.
    """
    rename_map = {unique_column_name(rows, name): name for name in names}
    return (
        rows.select("*", F.inline(F.array(result)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def filter_by_derived_columns(
    docs: DataFrame,
    derive_columns: Callable[[DataFrame], DataFrame],
    condition: Column | str,
) -> DataFrame:
    """Filter by a ``condition`` on the columns that ``derive_columns`` computes from ``text``, leaving the rows unchanged."""
    return (
        derive_columns(docs.select(F.struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )


def join_narrow_table(
    docs: DataFrame, narrow_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized numeric table to the documents, broadcasting up to :data:`BROADCAST_ROWS` rows and shuffling otherwise."""
    return join_group_summary(
        docs,
        F.broadcast(narrow_df) if narrow_df.count() <= BROADCAST_ROWS else narrow_df,
        keys,
        how,
    )


def sample_per_label(examples: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``text`` values per ``label``, keeping those with the smallest hash (``draw``)."""
    hashed = examples.select(
        "label", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    )
    label_counts = stage(
        hashed.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts")),
        "label-sizes",
    )
    prefiltered = join_group_summary(hashed, label_counts, ["label"]).filter(
        F.col("draw") / 2.0**63 * F.col("texts") <= 1.25 * limit + 32
    )
    candidates = stage(prefiltered.drop("texts").distinct(), "examples")
    cutoff_hash = F.array_max(F.slice(F.array_sort(F.collect_list("draw")), 1, limit))
    cutoffs = stage(
        candidates.groupBy("label").agg(cutoff_hash.alias("last")), "label-cutoffs"
    )
    return (
        join_group_summary(candidates, cutoffs, ["label"])
        .filter("draw <= last")
        .drop("last")
    )


def find_cumulative_cutoffs(
    rows: DataFrame, targets: DataFrame, hot_key_hashes: Sequence[int] = ()
) -> DataFrame:
    """For each ``group``, find the smallest ``key`` at which the running total of ``weight`` reaches its positive ``goal``.

    Returns ``group``, ``goal``, ``key``, and the running total excluding (``before``) and including (``through``) that key.
    The rows are never sorted: each iteration sums the weights by bucket and keeps the bucket containing the goal,
    so a group of any size costs a few partial aggregations. Keys must be whole numbers below 2**62. Groups in
    ``hot_key_hashes`` are salted, which matters once there are too many groups to broadcast.
    """
    agg_exprs = [
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("weight").alias("through"),
    ]
    group_totals = (
        rows.groupBy("group")
        .agg(*agg_exprs)
        .withColumn("before", F.lit(0).cast("long"))
    )
    search_ranges = stage(
        join_group_summary(targets, group_totals, ["group"]), "cutoffs"
    )
    bucket = F.expr(f"(key - low) div ((high - low) div {CUTOFF_BUCKETS} + 1)")
    running_total = F.col("before") + F.sum("through").over(
        Window.partitionBy("group").orderBy("low")
    )
    while not search_ranges.filter("low < high").isEmpty():
        rows_in_range = join_salted(
            rows, search_ranges, ["group"], hot_key_hashes
        ).filter("key BETWEEN low AND high")
        buckets = rows_in_range.groupBy(
            "group", "goal", "before", bucket.alias("bucket")
        ).agg(*agg_exprs)
        cumulative = buckets.withColumns(
            {"before": running_total - F.col("through"), "through": running_total}
        )
        search_ranges = stage(
            cumulative.filter("before < goal AND goal <= through").drop("bucket"),
            "cutoffs",
        )
    return search_ranges.select(
        "group", "goal", F.col("low").alias("key"), "before", "through"
    )


@contextmanager
def early_shuffle_release(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
