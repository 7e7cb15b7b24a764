"""Jobs that load, clean and index the sales lines, and audit the rows dropped by each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.functions.parsing import as_whole_number
from staywatch.operators import audits, cleaning, features, ordering
from staywatch.plans.tables import (
    LINES_TABLE,
    resolve_clients_path,
    load_sales_dataset,
    resolve_output_dir,
    read_requests,
    read_table,
    table_path,
)
from staywatch.sources import transactions
from staywatch.sources.clients import read_raw_clients
from staywatch.sources.files import write_table


def load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Read the sales lines, cast them to the declared schema and quarantine malformed rows."""
    quarantine_path = resolve_output_dir(spark, output, "quarantine") + "/lines"
    return transactions.load_transactions(
        spark,
        table_path(data_dir, LINES_TABLE),
        quarantine=quarantine_path,
        strict=strict,
    )


def load_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of the clients to score, one row per request."""
    return read_requests(spark, data_dir)


def join_clients(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Inner join the loaded lines to the client table to add the relationship quality."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    return cleaning.join_clients(dataset.lines, dataset.clients, dataset.hot_clients)


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the loaded lines that are actual sales and were invoiced on or after the order date."""
    return cleaning.filter_valid_lines(
        transactions.load_transactions(spark, table_path(data_dir, LINES_TABLE))
    )


def filter_repeat_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the valid lines of clients with at least two order days, whether or not they are in the client table."""
    return cleaning.filter_repeat_clients(
        filter_valid_lines(spark, data_dir).dropna(subset="client_id")
    )


def sort_transactions(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Sort the clean lines by client, order date and product."""
    return ordering.sort_transactions(
        load_sales_dataset(spark, data_dir, clients).clean_lines()
    )


def row_index(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add a zero-based row index to the clean lines, following their sort order."""
    return features.prepare_transactions(
        load_sales_dataset(spark, data_dir, clients), sort=False, ranges=False
    )


def client_row_range(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Add a row index and the client's first and last row index to each clean line."""
    return features.prepare_transactions(
        load_sales_dataset(spark, data_dir, clients), sort=False
    )


def client_ranges(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Return the first and last row index of each client's clean lines."""
    line_counts = (
        load_sales_dataset(spark, data_dir, clients)
        .sizes()
        .select("client_id", "order_count")
    )
    return ordering.add_ranges_from_counts(line_counts).drop("order_count")


def prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clients: str | None = None,
    clean: bool = True,
    sort: bool = True,
    number: bool = True,
    ranges: bool = True,
) -> DataFrame:
    """Load, join, clean, sort and index the sales lines. Malformed rows are quarantined under ``output``.

    ``clients`` is an optional path to a CSV file with a header row, used instead of the client table in ``data_dir``.
    """
    dataset = load_sales_dataset(
        spark,
        data_dir,
        clients,
        quarantine=resolve_output_dir(spark, output, "quarantine"),
        clean=clean,
    )
    return features.prepare_transactions(
        dataset, sort=sort, number=number, ranges=ranges
    )


def select_clients(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Return the prepared lines of the requested clients, preserving their row indices from the full table."""
    pipeline = features.Preparation(load_sales_dataset(spark, data_dir, clients))
    return pipeline.numbered_lines(only=read_requests(spark, data_dir))


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clients: str | None = None,
) -> DataFrame:
    """Write every line dropped during loading, joining or cleaning, partitioned by rejection reason."""
    rejected_df = audits.find_rejected_lines(
        *_read_raw_tables(spark, data_dir, clients)
    )
    return write_table(
        rejected_df,
        resolve_output_dir(spark, output, "rejected-lines"),
        partition_by=["reason"],
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Reconcile line counts, client counts and revenue across the preparation stages."""
    return audits.cleaning_funnel(*_read_raw_tables(spark, data_dir, clients))


def client_join_audit(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Report for each client whether the join to the client table drops or duplicates its lines."""
    return audits.audit_client_join(*_read_raw_tables(spark, data_dir, clients))


def score_request_status(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Report whether each requested client can be scored, with the reason if it cannot."""
    return audits.get_score_request_status(
        read_requests(spark, data_dir), *_read_raw_tables(spark, data_dir, clients)
    )


def _read_raw_tables(
    spark: SparkSession, data_dir: str, clients: str | None
) -> tuple[DataFrame, DataFrame]:
    clients_df = read_raw_clients(spark, resolve_clients_path(data_dir, clients))
    clients_df = clients_df.withColumn(
        "client_id", as_whole_number(clients_df.schema["client_id"])
    )
    return read_table(spark, data_dir, LINES_TABLE), clients_df
