"""Reporting jobs for revenue concentration and the churn rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staywatch.defaults import REPORTING_DATE
from staywatch.operators import (
    bootstrap,
    churn_history,
    churn_reports,
    metrics,
    pricing,
    revenue,
)
from staywatch.operators.features import Preparation
from staywatch.plans.tables import load_sales_dataset

BACKTEST_CUTOFFS = (date(2018, 9, 22), date(2018, 12, 22), date(2019, 3, 22))


def client_revenue(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Rank all clients by revenue and compute the cumulative revenue share."""
    return revenue.rank_clients_by_revenue(
        _load_client_revenue(spark, data_dir, clients)
    )


def clients_for_revenue_share(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.5, 0.8, 0.9, 0.99),
    clients: str | None = None,
) -> DataFrame:
    """Report the percentage of clients that accounts for each given share of revenue."""
    return revenue.clients_for_revenue_share(
        _load_client_revenue(spark, data_dir, clients), quantiles
    )


def revenue_share_of_top_clients(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.01, 0.1, 0.2, 0.5),
    clients: str | None = None,
) -> DataFrame:
    """Report the percentage of revenue generated by each top fraction of clients."""
    return revenue.revenue_share_of_top_clients(
        _load_client_revenue(spark, data_dir, clients), quantiles
    )


def approx_revenue_tiers(
    spark: SparkSession,
    data_dir: str,
    top_percents: Sequence[int] = (1, 10, 20, 50),
    clients: str | None = None,
) -> DataFrame:
    """Estimate the revenue threshold and revenue share of each top client tier."""
    return revenue.approx_revenue_tiers(
        _load_client_revenue(spark, data_dir, clients), top_percents
    )


def revenue_concentration_by_branch(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Measure how concentrated each branch's revenue is in its largest clients."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    totals_df = (
        dataset.totals("branch_id")
        .withColumnRenamed("sales_net", "revenue")
        .drop("n_lines", "quantity")
    )
    return revenue.revenue_concentration(
        totals_df, ["branch_id"], census=dataset.source
    )


def grouped_metric(
    spark: SparkSession,
    data_dir: str,
    x: Sequence[str] = ("order_channel", "quali_relation"),
    y: Sequence[str] = ("sales_net", "quantity", "item_price"),
    aggregates: Sequence[str] = metrics.AGGREGATES,
    clients: str | None = None,
) -> DataFrame:
    """Compute bar chart data: exact aggregates of the ``y`` columns, grouped by each ``x`` column."""
    lines_df = pricing.item_price(
        load_sales_dataset(spark, data_dir, clients).clean_lines()
    )
    return metrics.compute_grouped_metrics(lines_df, x, y, aggregates)


def grouped_value_summary(
    spark: SparkSession,
    data_dir: str,
    x: Sequence[str] = ("order_channel", "quali_relation"),
    y: Sequence[str] = (
        "client_id",
        "product_id",
        "date_order",
        "order_channel",
        "quali_relation",
    ),
    aggregates: Sequence[str] = metrics.ANY_TYPE_AGGREGATES,
    clients: str | None = None,
) -> DataFrame:
    """Summarize ID, date and string columns by group with the exact count, distinct count, min and max."""
    lines_df = load_sales_dataset(spark, data_dir, clients).clean_lines()
    return metrics.compute_grouped_metrics(lines_df, x, y, aggregates).filter(
        "x_column != y_column"
    )


def bar_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    x: Sequence[str] = ("order_channel", "quali_relation"),
    y: Sequence[str] = ("sales_net", "churned"),
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Compute error bars for bar charts: a 95% bootstrap confidence interval for each feature's mean per group."""
    pipeline = Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
    return bootstrap.mean_confidence_intervals(
        pipeline.feature_histories().rows(), x, y
    )


def approx_active_clients(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Estimate the distinct count of active clients by branch and month, with subtotals and a grand total."""
    return metrics.approx_active_clients(
        load_sales_dataset(spark, data_dir, clients).clean_lines()
    )


def churn_by_relationship(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report the client churn rate by relationship quality."""
    return churn_reports.churn_by_relationship(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_by_channel(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report the churn rate for each order channel, weighted by lines, by clients and by revenue."""
    return churn_reports.churn_by_channel(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_by_home_branch(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report churned clients and their revenue, grouped by each client's primary branch."""
    return churn_reports.churn_by_home_branch(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_by_product(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report the churn rate of each product's buyers and its lift over the overall churn rate."""
    return churn_reports.churn_by_product(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_by_revenue_decile(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report churn and revenue by client revenue decile, where decile 1 holds the largest clients."""
    return churn_reports.churn_by_revenue_decile(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of).profile()
    )


def churn_by_price_paid(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Report the churn rate by price band, relative to what other clients pay for the same products."""
    return churn_reports.churn_by_price_paid(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    thresholds: Sequence[float] = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0),
    clients: str | None = None,
) -> DataFrame:
    """Report the churn rate and churned revenue for each churn rule threshold."""
    return churn_reports.churn_threshold_sweep(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of).profile(), thresholds
    )


def monthly_churn_snapshots(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Apply the churn rule at every month end, using only the orders placed by then."""
    return churn_history.build_monthly_churn_snapshots(
        load_sales_dataset(spark, data_dir, clients)
    )


def churn_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """List every period in which a client met the churn rule, with the reactivation date if there is one."""
    return churn_history.find_churn_spells(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )


def churn_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    clients: str | None = None,
) -> DataFrame:
    """Backtest the churn rule at each cutoff date against the clients' subsequent inactivity."""
    return churn_history.backtest_churn_rule(
        load_sales_dataset(spark, data_dir, clients), cutoffs
    )


def _load_client_revenue(
    spark: SparkSession, data_dir: str, clients: str | None
) -> DataFrame:
    return (
        load_sales_dataset(spark, data_dir, clients)
        .sizes()
        .select("client_id", "revenue")
    )
