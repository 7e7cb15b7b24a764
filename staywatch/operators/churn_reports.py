"""Churn reports by relationship quality, channel, branch, product, revenue decile and price band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.churn_rule import has_churned
from staywatch.functions.numbers import decile, relative_difference, sum_where
from staywatch.operators.ledger import Ledger
from staywatch.operators.pricing import PRODUCT_KEYS, unit_price, weighted_price
from staywatch.operators.ranking import add_row_numbers
from staywatch.operators.revenue import round_revenue_to_cents, revenue_desc_order
from staywatch.operators.skew import join_group_summary, join_salted_by_count
from staywatch.workspace import stage

# (band, exclusive upper bound) for a client's mean premium over weighted mean product prices. The first match applies.
PRICE_BANDS = (
    ("much_lower", -0.1),
    ("lower", -0.03),
    ("usual", 0.03),
    ("higher", 0.1),
    ("much_higher", float("inf")),
)


def churn_aggregates() -> list[Column]:
    """Return the ``n_clients``, ``n_churned`` and ``churn_rate`` aggregates, which expect one row per client."""
    return [
        F.count("*").alias("n_clients"),
        F.sum("churned").alias("n_churned"),
        F.avg("churned").alias("churn_rate"),
    ]


def _churned_revenue_agg() -> Column:
    return sum_where(F.col("churned") == 1, F.col("revenue")).alias("churned_revenue")


def add_home_branch(dataset: Ledger, clients: DataFrame) -> DataFrame:
    """Add ``home_branch_id`` to a per-client table: the branch with the most lines, with ties going to the lowest id."""
    # Duplicate client records scale the line counts of all branches equally, so the client table join can be skipped.
    branch_counts = (
        dataset.candidate_lines.dropna(subset="branch_id")
        .groupBy("client_id", "branch_id")
        .count()
    )
    home_branch = F.min_by("branch_id", F.struct(-F.col("count"), "branch_id")).alias(
        "home_branch_id"
    )
    return clients.join(
        branch_counts.groupBy("client_id").agg(home_branch), "client_id", "left"
    )


def churn_by_relationship(dataset: Ledger) -> DataFrame:
    """Aggregate churn by relationship quality. A client with records for two grades is counted under both."""
    client_grades = dataset.clients.select("client_id", "quali_relation").distinct()
    return (
        dataset.profile()
        .join(client_grades, "client_id")
        .groupBy("quali_relation")
        .agg(*churn_aggregates())
    )


def churn_by_channel(dataset: Ledger) -> DataFrame:
    """Compute line-, client- and revenue-weighted churn rates for each order channel."""
    channel_totals = dataset.totals(
        "order_channel", members=dataset.profile().select("client_id", "churned")
    )
    return channel_totals.groupBy("order_channel").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_clients"),
        (F.sum(F.col("n_lines") * F.col("churned")) / F.sum("n_lines")).alias(
            "line_churn_rate"
        ),
        F.avg("churned").alias("client_churn_rate"),
        F.try_divide(
            F.sum(F.col("sales_net") * F.col("churned")), F.sum("sales_net")
        ).alias("revenue_churn_rate"),
    )


def churn_by_home_branch(dataset: Ledger) -> DataFrame:
    """Aggregate churn by home branch, attributing all of a churned client's revenue to that branch."""
    return (
        add_home_branch(dataset, dataset.profile())
        .groupBy("home_branch_id")
        .agg(*churn_aggregates(), _churned_revenue_agg())
    )


def churn_by_product(dataset: Ledger) -> DataFrame:
    """Compute churn among each product's buyers and its ``lift`` over the overall churn rate."""
    labels = stage(dataset.profile().select("client_id", "churned"), "labels")
    purchases = join_group_summary(
        dataset.candidate_lines.select("client_id", "product_id").distinct(),
        labels,
        ["client_id"],
    )
    overall_rate = labels.agg(F.avg("churned")).scalar()
    return (
        purchases.groupBy("product_id")
        .agg(*churn_aggregates())
        .withColumn("lift", F.try_divide("churn_rate", overall_rate))
    )


def churn_by_revenue_decile(profile: DataFrame) -> DataFrame:
    """Aggregate churn and revenue by client revenue decile, numbered from highest revenue to lowest."""
    ranked = add_row_numbers(
        round_revenue_to_cents(profile.select("client_id", "revenue", "churned")),
        revenue_desc_order(),
        "place",
    )
    by_decile = ranked.groupBy(
        decile(F.col("place"), F.col("place_total")).alias("decile")
    )
    return by_decile.agg(
        *churn_aggregates(), F.sum("revenue").alias("revenue"), _churned_revenue_agg()
    )


def churn_by_price_paid(dataset: Ledger) -> DataFrame:
    """Aggregate churn by price band, using each client's average per-line premium over the product's weighted mean price."""
    labels = stage(dataset.profile().select("client_id", "churned"), "labels")
    by_product = dataset.clean_lines(labels.select("client_id")).groupBy(*PRODUCT_KEYS)
    mean_prices = stage(
        by_product.agg(weighted_price().alias("usual"), F.count("*").alias("n_lines")),
        "prices",
    )
    # A duplicate client record doubles every line without changing the mean, so the client table join can be skipped.
    premium = F.round(
        F.avg(relative_difference(unit_price(), F.col("usual"))), 6
    ).alias("premium")
    premiums = (
        join_salted_by_count(
            dataset.candidate_lines, mean_prices, PRODUCT_KEYS, "n_lines"
        )
        .groupBy("client_id")
        .agg(premium)
    )
    band_exprs = [
        F.when(F.col("premium") < upper_bound, band)
        for band, upper_bound in PRICE_BANDS
    ]
    by_band = labels.join(premiums, "client_id").groupBy(
        F.coalesce(*band_exprs, F.lit("unknown")).alias("price_band")
    )
    return by_band.agg(*churn_aggregates())


def churn_threshold_sweep(profile: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute churn and churned revenue for each candidate value in ``thresholds``."""
    exploded_df = profile.withColumn(
        "threshold", F.explode(F.lit([float(threshold) for threshold in thresholds]))
    )
    is_churned = has_churned(
        F.col("days_since_last_order"), F.col("q100_order_freq"), F.col("threshold")
    )
    labeled_df = exploded_df.withColumn("churned", is_churned.cast("int"))
    return labeled_df.groupBy("threshold").agg(
        *churn_aggregates(), _churned_revenue_agg()
    )
