"""Compute unit prices and compare each line's price with the product's typical price.

Lines with a null product id are treated as one product. A zero or null quantity gives a null price,
and each aggregate ignores nulls independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from staywatch.functions.numbers import relative_difference, sum_where
from staywatch.operators.quantiles import (
    nearest_quantile,
    explode_quantiles,
    add_cumulative_counts,
    value_counts,
)
from staywatch.operators.skew import join_group_summary, join_salted_by_count
from staywatch.workspace import stage

PRODUCT_KEYS = ["product_id"]
CLIENT_PRODUCT_KEYS = ["client_id", "product_id"]

# Column names for a product's quantity-weighted price, across all clients and per client.
PRODUCT_PRICE_COLUMN = "unbiased_mean_price"
CLIENT_PRICE_COLUMN = "unbiased_client_specific_mean_price"


def unit_price() -> Column:
    """Return a line's net sales per unit sold."""
    return F.try_divide("sales_net", "quantity")


def quantity_as_double() -> Column:
    """Cast the quantity to double to avoid integer overflow when it is summed."""
    return F.col("quantity").cast("double")


def weighted_price(window: WindowSpec | None = None) -> Column:
    """Return an aggregate for the quantity-weighted price: total net sales divided by total quantity."""
    amount = F.sum("sales_net")
    quantity = F.sum(quantity_as_double())
    return (
        F.try_divide(amount, quantity)
        if window is None
        else F.try_divide(amount.over(window), quantity.over(window))
    )


def build_product_price_profile(
    lines: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Return each product's unweighted mean, exact median and quantity-weighted unit price.

    All three come from a single pass that reduces the lines to each product's distinct prices.
    See :func:`staywatch.operators.ranking.add_running_totals` for ``census``.
    """
    totals = [
        F.sum("sales_net").alias("sales_net"),
        F.sum(quantity_as_double()).alias("quantity"),
    ]
    price_counts = add_cumulative_counts(
        value_counts(lines, PRODUCT_KEYS, unit_price(), *totals), PRODUCT_KEYS, census
    )
    n_priced = sum_where(F.col("value").isNotNull(), F.col("n_rows"))
    return price_counts.groupBy(*PRODUCT_KEYS).agg(
        F.sum("n_rows").alias("n_lines"),
        n_priced.alias("n_priced"),
        F.try_divide(F.sum(F.col("value") * F.col("n_rows")), n_priced).alias(
            "mean_item_price"
        ),
        nearest_quantile(0.5).alias("median_item_price"),
        weighted_price().alias(PRODUCT_PRICE_COLUMN),
    )


def compute_price_quantiles(
    lines: DataFrame, quantiles: Sequence[float], census: DataFrame | None = None
) -> DataFrame:
    """Return one row per product and quantile with ``n_priced`` and the exact ``item_price``."""
    price_counts = add_cumulative_counts(
        value_counts(lines, PRODUCT_KEYS, unit_price()), PRODUCT_KEYS, census
    )
    aggregated = price_counts.groupBy(*PRODUCT_KEYS).agg(
        F.max("n_values_total").alias("n_priced"),
        F.array(*map(nearest_quantile, quantiles)).alias("prices"),
    )
    return _explode_price_quantiles(aggregated, quantiles)


def approx_price_quantiles(
    lines: DataFrame, quantiles: Sequence[float], rank_error: float = 0.002
) -> DataFrame:
    """Approximate :func:`compute_price_quantiles` with mergeable sketches, to about ``rank_error`` in relative rank."""
    sketch = F.percentile_approx(
        unit_price(), [float(q) for q in quantiles], round(1 / rank_error)
    )
    aggregated = lines.groupBy(*PRODUCT_KEYS).agg(
        F.count(unit_price()).alias("n_priced"), sketch.alias("prices")
    )
    return _explode_price_quantiles(aggregated, quantiles)


def _explode_price_quantiles(df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    prices = [F.col("prices")[i] for i in range(len(quantiles))]
    exploded = df.select("*", explode_quantiles(quantiles, prices, "item_price"))
    return exploded.select(*PRODUCT_KEYS, "quantile", "n_priced", "item_price")


def compare_client_product_prices(totals: DataFrame) -> DataFrame:
    """Compare each client's weighted price for a product with the weighted price across all clients.

    ``totals`` holds ``n_lines``, ``sales_net`` and ``quantity`` per client and product.
    """
    product_prices = totals.groupBy(*PRODUCT_KEYS).agg(
        weighted_price().alias(PRODUCT_PRICE_COLUMN)
    )
    joined = join_group_summary(totals, product_prices, PRODUCT_KEYS).withColumn(
        CLIENT_PRICE_COLUMN, unit_price()
    )
    ratio = F.try_divide(CLIENT_PRICE_COLUMN, PRODUCT_PRICE_COLUMN).alias("price_ratio")
    return joined.select(
        *CLIENT_PRODUCT_KEYS,
        "n_lines",
        CLIENT_PRICE_COLUMN,
        PRODUCT_PRICE_COLUMN,
        ratio,
    )


def _add_group_aggregate(
    lines: DataFrame, keys: list[str], agg_expr: Column, name: str
) -> DataFrame:
    prices = stage(
        lines.groupBy(*keys).agg(agg_expr.alias(name), F.count("*").alias("n_lines")),
        "prices",
    )
    return join_salted_by_count(lines.drop(name), prices, keys, "n_lines")


def _ensure_item_price(lines: DataFrame) -> DataFrame:
    return lines if "item_price" in lines.columns else item_price(lines)


def item_price(lines: DataFrame) -> DataFrame:
    """Add ``item_price``: the line's net sales per unit."""
    return lines.withColumn("item_price", unit_price())


def mean_item_price(lines: DataFrame) -> DataFrame:
    """Add ``mean_item_price``: the unweighted mean of the product's unit prices."""
    return _add_group_aggregate(
        _ensure_item_price(lines), PRODUCT_KEYS, F.avg("item_price"), "mean_item_price"
    )


def quantile_item_price(
    lines: DataFrame, quantile: float = 0.5, name: str = "median_item_price"
) -> DataFrame:
    """Add an exact quantile of the product's unit prices."""
    prices = (
        compute_price_quantiles(lines, [quantile], census=lines)
        .drop("quantile")
        .withColumnRenamed("item_price", name)
    )
    return join_salted_by_count(
        _ensure_item_price(lines).drop(name),
        stage(prices, "prices"),
        PRODUCT_KEYS,
        "n_priced",
    )


def weighted_mean_price(lines: DataFrame) -> DataFrame:
    """Add ``unbiased_mean_price``: the product's total net sales divided by its total quantity."""
    return _add_group_aggregate(
        lines, PRODUCT_KEYS, weighted_price(), PRODUCT_PRICE_COLUMN
    )


def client_weighted_mean_price(lines: DataFrame) -> DataFrame:
    """Add ``unbiased_client_specific_mean_price``: the quantity-weighted price per client and product."""
    return _add_group_aggregate(
        lines, CLIENT_PRODUCT_KEYS, weighted_price(), CLIENT_PRICE_COLUMN
    )


def relative_price(lines: DataFrame) -> DataFrame:
    """Add ``relative_price``: the unit price's relative difference from the product's weighted price."""
    lines = _ensure_item_price(lines)
    if PRODUCT_PRICE_COLUMN not in lines.columns:
        lines = weighted_mean_price(lines)
    return lines.withColumn(
        "relative_price",
        relative_difference(F.col("item_price"), F.col(PRODUCT_PRICE_COLUMN)),
    )


def client_relative_price(lines: DataFrame) -> DataFrame:
    """Add ``client_specific_relative_price``: the unit price's relative difference from the client's weighted price."""
    lines = _ensure_item_price(lines)
    if CLIENT_PRICE_COLUMN not in lines.columns:
        lines = client_weighted_mean_price(lines)
    difference = relative_difference(F.col("item_price"), F.col(CLIENT_PRICE_COLUMN))
    return lines.withColumn("client_specific_relative_price", difference)
