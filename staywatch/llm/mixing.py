"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import finite_or_null, sum_where
from staywatch.llm.frames import find_cumulative_cutoffs, unique_column_name
from staywatch.operators.skew import (
    scan_hot_key_hashes,
    join_group_summary,
    join_salted,
)
from staywatch.workspace import stage


def word_count(text: Column | str) -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate ``volume`` times the total ``source_size`` across the sources, as the ``target`` column.

    Targets are proportional to the weights, capped at ``max_epochs`` times each source's size. The
    excess from capped sources is iteratively redistributed by weight until no cap is exceeded. If every
    source is capped, the mix is smaller than requested. Each iteration collects four scalars to the driver.
    """
    if not (volume >= 0 and max_epochs >= 0):
        raise ValueError("The volume and the number of epochs cannot be negative.")
    max_weight = F.max(finite_or_null(F.col("weight").cast("double"))).alias("weight")
    weighted_df = join_group_summary(
        sizes, weights.groupBy("source").agg(max_weight), ["source"], "left"
    )
    sources_df = stage(
        weighted_df.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    water_level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * water_level > cap
        agg_exprs = [
            F.count_if(is_capped),
            F.sum(size),
            sum_where(is_capped, size),
            sum_where(~is_capped, weight),
        ]
        num_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            *agg_exprs
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.select(
                "source",
                "source_size",
                F.least(cap, weight * water_level).alias("target"),
            )
        water_level = max(
            water_level,
            (volume * total_size - max_epochs * capped_size) / uncapped_weight,
        )
        prev_num_capped = num_capped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the number of copies of each document in a mix. ``weights`` has columns ``source`` and ``weight``.

    Adds ``size`` (by default the word count of ``text``), the source's ``source_size`` and ``target`` (see
    :func:`compute_source_targets`), ``copies``, and ``taken`` (``copies`` times ``size``). Every
    document gets one copy per full epoch of its source. The remaining partial epoch is sampled in
    seeded hash order, so each source is within half a document of its target. The result is
    independent of row order and partitioning.

    A null source is treated as its own group. Null texts and null or negative sizes count as 0. Missing,
    null or negative weights count as 0, and duplicate weights resolve to the maximum. Rows with the same
    ``doc_id`` and size are all counted and are sampled together. Empty input gives empty output.
    """
    size_expr = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    sized_df = docs.withColumn("size", size_expr)
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 2)
    sample_keys_df = stage(
        sized_df.select(
            F.col("source").alias("group"),
            sample_key.alias("key"),
            F.col("size").alias("weight"),
        ),
        "lots",
    )
    sizes_df = sample_keys_df.groupBy(F.col("group").alias("source")).agg(
        F.sum("weight").alias("source_size")
    )
    targets_df = compute_source_targets(sizes_df, weights, volume, max_epochs)
    hot_key_hashes = scan_hot_key_hashes(sample_keys_df, ["group"])

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    remainders_df = targets_df.select(
        F.col("source").alias("group"), remainder.alias("goal")
    ).filter("goal > 0")
    cutoff_col = unique_column_name(sized_df, "cutoff")
    nearest_cutoff = F.expr("IF(through - goal <= goal - before, key, key - 1)")
    cutoffs_df = find_cumulative_cutoffs(
        sample_keys_df, remainders_df, hot_key_hashes
    ).select(F.col("group").alias("source"), nearest_cutoff.alias(cutoff_col))
    plan_df = stage(
        join_group_summary(targets_df, cutoffs_df, ["source"], "left"), "mix"
    )

    joined_df = join_salted(
        sized_df.drop("source_size", "target"),
        plan_df,
        ["source"],
        hot_key_hashes,
        "left",
    )
    copies = full_epochs + F.when(sample_key <= F.col(cutoff_col), 1).otherwise(0)
    return joined_df.withColumns(
        {"taken": copies * F.col("size"), "copies": copies}
    ).drop(cutoff_col)


def repeat_documents(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a 1-based ``epoch`` column."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )
