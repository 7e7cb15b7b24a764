"""Streaming jobs over raw sales lines. Each stores its table and checkpoint under ``output_dir``."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.functions.numbers import relative_difference
from staywatch.operators.cleaning import filter_valid_lines, join_clients
from staywatch.operators.incremental import (
    aggregate_client_activity,
    profile_from_activity,
)
from staywatch.operators.pricing import (
    PRODUCT_KEYS,
    PRODUCT_PRICE_COLUMN,
    unit_price,
    weighted_price,
)
from staywatch.operators.skew import join_group_summary, join_salted_by_count
from staywatch.sources.keyed_table import KeyedTable
from staywatch.sources.transactions import RAW_LINE_SCHEMA, validate_lines
from staywatch.streaming.feeds import (
    BATCH_BYTES,
    StreamingJob,
    build_append_job,
    read_parquet_stream,
    get_upsert_table,
    build_upsert_job,
)

# Alert when a unit price deviates from the baseline price by more than this fraction.
PRICE_TOLERANCE = 0.5


def read_lines_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the raw sales lines under ``path`` as a stream."""
    return read_parquet_stream(spark, path, RAW_LINE_SCHEMA, batch_bytes)


def _parse_valid_lines(raw_df: DataFrame) -> DataFrame:
    return filter_valid_lines(validate_lines(raw_df).accepted)


def build_valid_lines_job(
    raw_df: DataFrame, clients: DataFrame, output_dir: str
) -> StreamingJob:
    """Build a job that appends valid lines with their client's grade and quarantines malformed lines.

    Clients with a single order day are kept, since more orders may arrive later.
    """
    quarantine_job = build_append_job(
        validate_lines(raw_df).malformed, f"{output_dir}/quarantine"
    )
    return build_append_job(
        join_clients(_parse_valid_lines(raw_df), clients), output_dir
    ).along_with(quarantine_job)


def build_client_profile_job(
    raw_df: DataFrame,
    clients: DataFrame,
    output_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
) -> StreamingJob:
    """Build a job that upserts each client's cadence, recency and churn label. Lines may arrive out of order."""
    build_profile = partial(
        profile_from_activity, clients=clients, as_of=as_of, threshold=threshold
    )
    return build_upsert_job(
        aggregate_client_activity(validate_lines(raw_df).accepted),
        output_dir,
        ["client_id"],
        build_profile,
    )


def build_product_prices_job(raw_df: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that upserts each product's totals and its mean and quantity-weighted unit prices."""
    by_product = _parse_valid_lines(raw_df).groupBy(*PRODUCT_KEYS)
    prices_df = by_product.agg(
        F.count("*").alias("n_lines"),
        F.sum("sales_net").alias("revenue"),
        F.try_sum(F.coalesce("quantity", F.lit(0))).alias("units"),
        F.avg(unit_price()).alias("mean_item_price"),
        weighted_price().alias(PRODUCT_PRICE_COLUMN),
    )
    return build_upsert_job(prices_df, output_dir, PRODUCT_KEYS)


def build_daily_channel_revenue_job(raw_df: DataFrame, output_dir: str) -> StreamingJob:
    """Build a job that upserts the line count, exact distinct client count and revenue per order day and channel.

    The state has one row per day and channel, plus one per client within it, so a high-volume day
    never accumulates one large set. Each batch adds its newly seen clients to the stored count.
    """
    day_keys = ["date_order", "order_channel"]
    client_day_keys = [*day_keys, "client_id"]
    # The current timestamp is constant within a micro-batch and stays the same when the batch is replayed.
    lines_df = _parse_valid_lines(raw_df).withColumn(
        "batch_time", F.current_timestamp()
    )
    agg_df = lines_df.groupingSets([day_keys, client_day_keys], *client_day_keys).agg(
        (F.grouping("client_id") == 1).alias("is_whole_day"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        F.count("*").alias("n_lines"),
        F.sum("sales_net").alias("revenue"),
    )
    table = get_upsert_table(raw_df.sparkSession, output_dir, day_keys)

    def compute_daily_totals(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy(*day_keys).agg(
            F.max_by("n_lines", "is_whole_day").alias("n_lines"),
            F.count(F.when(F.col("is_new"), F.col("client_id"))).alias("n_clients"),
            F.max_by("revenue", "is_whole_day").alias("revenue"),
        )
        if not table.deliveries():
            return daily_df
        joined_df = join_group_summary(
            daily_df,
            table.read().select(*day_keys, F.col("n_clients").alias("known")),
            day_keys,
            "left",
        )
        return joined_df.withColumn(
            "n_clients", F.col("n_clients") + F.coalesce("known", F.lit(0))
        ).drop("known")

    return build_upsert_job(agg_df, output_dir, day_keys, compute_daily_totals)


def build_price_alerts_job(
    raw_df: DataFrame,
    raw_history_df: DataFrame,
    start: date,
    output_dir: str,
    tolerance: float = PRICE_TOLERANCE,
) -> StreamingJob:
    """Build a job that appends lines invoiced on or after ``start`` whose unit price is far from the baseline.

    Each product's baseline price is computed from ``raw_history_df`` on the first run and reused after a restart.
    """
    is_new = F.col("date_invoice") >= start.isoformat()
    history_df = _parse_valid_lines(raw_history_df.filter(~is_new))
    baseline_table = KeyedTable(
        raw_df.sparkSession, f"{output_dir}/usual-prices", PRODUCT_KEYS
    )
    prices_df = history_df.groupBy(*PRODUCT_KEYS).agg(
        weighted_price().alias("usual_price"), F.count("*").alias("n_lines")
    )
    baseline_table.upsert(prices_df.dropna(), f"before-{start}")

    joined_df = join_salted_by_count(
        _parse_valid_lines(raw_df.filter(is_new)),
        baseline_table.read(),
        PRODUCT_KEYS,
        "n_lines",
    )
    deviations_df = joined_df.withColumn(
        "relative_price", relative_difference(unit_price(), F.col("usual_price"))
    )
    return build_append_job(
        deviations_df.filter(F.abs(F.round("relative_price", 6)) > tolerance),
        output_dir,
    )
