"""Incremental jobs that process new data since their last run. Rerunning a job with the same ``output`` resumes it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staywatch.defaults import REPORTING_DATE
from staywatch.operators.cadence import recompute_profiles_as_of
from staywatch.operators.incremental import ProfileStore
from staywatch.plans import tables
from staywatch.plans.tables import (
    LINES_TABLE,
    resolve_clients_path,
    load_sales_dataset,
    resolve_output_dir,
    read_table,
    table_path,
)
from staywatch.sources.clients import load_materialized_clients
from staywatch.streaming import requests, sales


def stream_valid_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clients: str | None = None,
) -> DataFrame:
    """Validate incoming sales lines, join the client's relationship quality and append them to the output table."""
    clients_df = load_materialized_clients(
        spark, resolve_clients_path(data_dir, clients)
    )
    output_dir = resolve_output_dir(spark, output, "valid-lines")
    return sales.build_valid_lines_job(
        _read_lines_stream(spark, data_dir), clients_df, output_dir
    ).catch_up()


def stream_client_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Incrementally update each client's cadence, recency and churn label from incoming sales lines."""
    clients_df = load_materialized_clients(
        spark, resolve_clients_path(data_dir, clients)
    )
    output_dir = resolve_output_dir(spark, output, "client-profile")
    return recompute_profiles_as_of(
        sales.build_client_profile_job(
            _read_lines_stream(spark, data_dir), clients_df, output_dir, as_of
        ).catch_up(),
        as_of,
    )


def stream_product_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each product's unweighted and quantity-weighted mean unit price."""
    output_dir = resolve_output_dir(spark, output, "product-prices")
    return sales.build_product_prices_job(
        _read_lines_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_daily_channel_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily revenue and client counts per channel, correcting past days for late-arriving lines."""
    output_dir = resolve_output_dir(spark, output, "daily-revenue")
    return sales.build_daily_channel_revenue_job(
        _read_lines_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = date(2019, 1, 1),
) -> DataFrame:
    """Flag incoming lines whose unit price is an outlier relative to the product's baseline price before ``start``."""
    history_df = read_table(spark, data_dir, LINES_TABLE)
    output_dir = resolve_output_dir(spark, output, "price-alerts")
    return sales.build_price_alerts_job(
        _read_lines_stream(spark, data_dir), history_df, start, output_dir
    ).catch_up()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Process incoming scoring requests using the exported network and a static purchase history."""
    requests_stream = requests.read_requests_stream(
        spark, table_path(data_dir, tables.REQUESTS_TABLE)
    )
    dataset = load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    model = tables.load_or_import_model(spark, data_dir)
    return requests.build_predictions_job(
        requests_stream, dataset, model, resolve_output_dir(spark, output, "answers")
    ).catch_up()


def merge_client_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_close: date = date(2019, 8, 31),
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Merge new sales line files into the stored client profiles, without rereading already processed files.

    The first run stores the profiles as of the last monthly close, and then merges the lines invoiced since.
    """
    store = ProfileStore(spark, resolve_output_dir(spark, output, "profiles"), as_of)
    store.merge_files(
        table_path(data_dir, LINES_TABLE),
        load_materialized_clients(spark, resolve_clients_path(data_dir, clients)),
        last_close,
    )
    return recompute_profiles_as_of(store.profiles.read_changes(), as_of)


def _read_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.read_lines_stream(spark, table_path(data_dir, LINES_TABLE))
