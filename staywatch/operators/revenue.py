"""Measure revenue concentration across clients. Inputs must have ``client_id`` and ``revenue`` columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import sum_where
from staywatch.operators.metrics import aggregate_to_rows
from staywatch.operators.ranking import add_running_totals
from staywatch.workspace import stage


def revenue_desc_order() -> list[Column]:
    """Return the sort order for ranking clients: revenue descending, with ties broken by ascending id."""
    return [F.desc("revenue"), F.asc("client_id")]


def round_revenue_to_cents(clients: DataFrame) -> DataFrame:
    """Round ``revenue`` to cents, so that equal revenues tie regardless of floating-point summation order."""
    return clients.withColumn("revenue", F.round("revenue", 2))


def revenue_by_client(lines: DataFrame) -> DataFrame:
    """Sum ``sales_net`` per client as ``revenue``."""
    return lines.groupBy("client_id").agg(F.sum("sales_net").alias("revenue"))


def rank_clients_by_revenue(clients: DataFrame) -> DataFrame:
    """Rank clients by descending revenue and add the cumulative percentage of total revenue."""
    # Whole cents sum without rounding error, so the curve never decreases and ends at exactly 100.
    amounts = {"revenue_rank": F.lit(1), "cents": F.rint(F.col("revenue") * 100)}
    ranked = add_running_totals(
        round_revenue_to_cents(clients), revenue_desc_order(), amounts
    )
    percent = F.try_divide("cents", "cents_total") * 100
    return ranked.select(
        "client_id", "revenue", "revenue_rank", percent.alias("cumulative_percent")
    )


def clients_for_revenue_share(
    clients: DataFrame, quantiles: Sequence[float] = (0.8,)
) -> DataFrame:
    """Return the minimum number of clients needed to reach each revenue share, and their percentage of all clients.

    ``percent_of_clients`` excludes the client that reaches the share; ``percent_inclusive`` includes it.
    """
    aggregated = _aggregate_by_quantile(
        clients, quantiles, lambda quantile: [_clients_needed(quantile)]
    )
    percent_inclusive = F.col("clients_needed") / F.col("n_clients") * 100
    return aggregated.withColumns(
        {
            "percent_of_clients": _percent_of_clients(),
            "percent_inclusive": percent_inclusive,
        }
    )


def revenue_share_of_top_clients(
    clients: DataFrame, quantiles: Sequence[float] = (0.1,)
) -> DataFrame:
    """Return the percentage of revenue from each top fraction of clients, rounding the client count down."""

    def build_aggregates(quantile: float) -> list[Column]:
        is_top = F.col("rank") <= F.floor(F.col("rank_total") * quantile)
        return [F.count_if(is_top).alias("n_top"), _percent_of_revenue(is_top)]

    return _aggregate_by_quantile(clients, quantiles, build_aggregates)


def revenue_concentration(
    clients: DataFrame,
    by: Sequence[str],
    revenue_share: float = 0.8,
    n_tiles: int = 10,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return per group the clients needed for ``revenue_share`` and the revenue share of the top ``1 / n_tiles``."""
    cumulative = add_running_totals(
        clients, revenue_desc_order(), _revenue_curve_amounts(), by, census
    )
    aggregated = cumulative.groupBy(*by).agg(
        F.count("*").alias("n_clients"),
        F.sum("revenue").alias("revenue"),
        _clients_needed(revenue_share),
        _percent_of_revenue(F.col("rank") * n_tiles <= F.col("rank_total")),
    )
    percent = _percent_of_clients().alias("percent_of_clients")
    return aggregated.select(
        *by, "n_clients", "revenue", "clients_needed", percent, "percent_of_revenue"
    )


def approx_revenue_tiers(
    clients: DataFrame, top_percents: Sequence[int], rank_error: float = 0.0002
) -> DataFrame:
    """Estimate each top tier's revenue cutoff without sorting, then compute its exact client count and share."""
    clients = stage(round_revenue_to_cents(clients).select("revenue"), "revenues")
    sketch = F.percentile_approx(
        "revenue",
        [1 - percent / 100 for percent in top_percents],
        round(1 / rank_error),
    )
    cutoffs = clients.agg(sketch).first()[0] or [None] * len(top_percents)

    def build_tier(percent: int, cutoff: Column) -> Column:
        is_top = F.col("revenue") >= cutoff
        return F.struct(
            F.lit(percent).alias("top_percent"),
            F.count("*").alias("n_clients"),
            cutoff.alias("revenue_cutoff"),
            F.count_if(is_top).alias("n_top"),
            _percent_of_revenue(is_top),
        )

    tiers = [
        build_tier(percent, F.lit(cutoff).cast("double"))
        for percent, cutoff in zip(top_percents, cutoffs)
    ]
    return aggregate_to_rows(clients, tiers).filter(F.col("n_clients") > 0)


def _revenue_curve_amounts() -> dict[str, Column]:
    return {"rank": F.lit(1), "reached": F.col("revenue")}


def _aggregate_by_quantile(
    clients: DataFrame,
    quantiles: Sequence[float],
    build_aggregates: Callable[[float], list[Column]],
) -> DataFrame:
    # Materialize first: a sum recomputed on retry may differ in its last bit and land in another range partition.
    cumulative = add_running_totals(
        stage(clients, "revenues"), revenue_desc_order(), _revenue_curve_amounts()
    )
    agg_structs = [
        F.struct(
            F.lit(quantile).alias("quantile"),
            F.count("*").alias("n_clients"),
            *build_aggregates(quantile),
        )
        for quantile in map(float, quantiles)
    ]
    return aggregate_to_rows(cumulative, agg_structs).filter(F.col("n_clients") > 0)


def _clients_needed(share: float) -> Column:
    target = F.col("reached_total") * share
    meets_target = (F.col("reached") >= target) | (target <= 0)
    return F.coalesce(F.min(F.when(meets_target, F.col("rank"))), F.count("*")).alias(
        "clients_needed"
    )


def _percent_of_clients() -> Column:
    return (F.col("clients_needed") - 1) / F.col("n_clients") * 100


def _percent_of_revenue(is_top: Column) -> Column:
    return (
        F.try_divide(sum_where(is_top, F.col("revenue")), F.sum("revenue")) * 100
    ).alias("percent_of_revenue")
