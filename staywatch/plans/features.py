"""Jobs that derive prices, order cadence and the churn label from the clean lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.operators import cadence, pricing
from staywatch.operators.features import Preparation
from staywatch.operators.ordering import add_ranges_from_counts
from staywatch.plans.tables import load_sales_dataset, resolve_output_dir
from staywatch.sources.files import write_table
from staywatch.workspace import stage


def add_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
    clients: str | None = None,
) -> DataFrame:
    """Build and write the feature table: each clean line with its price, cadence and recency features and label."""
    features_df = Preparation(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of, threshold=threshold)
    ).feature_table()
    return write_table(features_df, resolve_output_dir(spark, output, "features"))


def client_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
    clients: str | None = None,
) -> DataFrame:
    """Return each client's order cadence, recency, churn label and row index range."""
    dataset = load_sales_dataset(
        spark, data_dir, clients, as_of=as_of, threshold=threshold
    )
    return add_ranges_from_counts(dataset.profile().drop("revenue"))


def uncleaned_client_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
    clients: str | None = None,
) -> DataFrame:
    """Build client profiles with cleaning disabled, so refunds and clients with a single order day are included."""
    dataset = load_sales_dataset(
        spark, data_dir, clients, as_of=as_of, threshold=threshold, clean=False
    )
    return dataset.profile().drop("revenue")


def quantile_order_freq(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 1.0),
    clients: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of the gaps between each client's order days."""
    return cadence.compute_gap_quantiles(
        load_sales_dataset(spark, data_dir, clients).order_days(), quantiles
    )


def product_price_profile(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Compute each product's unweighted mean, median and quantity-weighted mean unit price."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    return pricing.build_product_price_profile(dataset.clean_lines(), dataset.source)


def client_product_prices(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Compare each client's mean price for a product with the mean across all clients."""
    return pricing.compare_client_product_prices(
        load_sales_dataset(spark, data_dir, clients).totals("product_id")
    )


def quantile_item_price(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
    clients: str | None = None,
) -> DataFrame:
    """Compute exact unit-price quantiles per product, even when product keys are heavily skewed."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    return pricing.compute_price_quantiles(
        dataset.clean_lines(), quantiles, dataset.source
    )


def approx_item_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    clients: str | None = None,
) -> DataFrame:
    """Compute approximate unit-price quantiles per product using sketches."""
    return pricing.approx_price_quantiles(
        _load_clean_lines(spark, data_dir, clients), quantiles
    )


def item_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the unit price to each clean line."""
    return pricing.item_price(_load_clean_lines(spark, data_dir, clients))


def mean_item_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the product's unweighted mean unit price to each clean line."""
    return pricing.mean_item_price(_load_reusable_clean_lines(spark, data_dir, clients))


def weighted_mean_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the product's quantity-weighted mean unit price to each clean line."""
    return pricing.weighted_mean_price(
        _load_reusable_clean_lines(spark, data_dir, clients)
    )


def client_weighted_mean_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the quantity-weighted mean unit price per client and product to each clean line."""
    return pricing.client_weighted_mean_price(
        _load_reusable_clean_lines(spark, data_dir, clients)
    )


def relative_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the relative difference between each clean line's unit price and the product's weighted mean."""
    return pricing.relative_price(_load_reusable_clean_lines(spark, data_dir, clients))


def client_relative_price(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the relative difference between each clean line's unit price and the client-product weighted mean."""
    return pricing.client_relative_price(
        _load_reusable_clean_lines(spark, data_dir, clients)
    )


def mean_order_freq(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the client's mean number of days per order to each clean line."""
    return load_sales_dataset(spark, data_dir, clients).lines_with("mean_order_freq")


def days_with_order(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the client's number of distinct order days to each clean line."""
    return load_sales_dataset(spark, data_dir, clients).lines_with("days_with_order")


def order_count(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add the client's line count to each clean line."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    return dataset.clean_lines(members=dataset.sizes().drop("revenue"))


def days_since_last_order(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Add the number of days since the client's last order to each clean line."""
    return load_sales_dataset(spark, data_dir, clients, as_of=as_of).lines_with(
        "days_since_last_order"
    )


def churn_label(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
    clients: str | None = None,
) -> DataFrame:
    """Add the client's recency, longest order gap and churn label to each clean line."""
    dataset = load_sales_dataset(
        spark, data_dir, clients, as_of=as_of, threshold=threshold
    )
    return dataset.lines_with("days_since_last_order", "q100_order_freq", "churned")


def _load_clean_lines(
    spark: SparkSession, data_dir: str, clients: str | None
) -> DataFrame:
    return load_sales_dataset(spark, data_dir, clients).clean_lines()


def _load_reusable_clean_lines(
    spark: SparkSession, data_dir: str, clients: str | None
) -> DataFrame:
    """Load the clean lines with the eligible client IDs materialized up front, so each reuse costs a single scan."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    return dataset.clean_lines(
        stage(dataset.sizes().select("client_id"), "clean-clients")
    )
