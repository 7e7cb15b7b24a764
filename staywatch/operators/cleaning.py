"""Cleaning filters that keep the valid sales lines of known clients with more than one order day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.parsing import as_whole_number
from staywatch.operators.skew import (
    scan_hot_key_hashes,
    get_hot_key_hashes,
    join_salted,
)
from staywatch.sources.clients import ClientIds, client_ids_to_df
from staywatch.workspace import stage


def is_valid_line(prefix: str = "") -> Column:
    """Check for positive net sales and an invoice date on or after the order date. ``prefix`` is the path to a nested line."""
    return (F.col(f"{prefix}sales_net") > 0) & (
        F.col(f"{prefix}date_invoice") >= F.col(f"{prefix}date_order")
    )


def has_multiple_order_days(order_day: Column) -> Column:
    """Return an aggregate that is true if the group has at least two distinct order days."""
    return F.coalesce(F.min(order_day) < F.max(order_day), F.lit(False))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Drop refunds, free goods, lines invoiced before their order date, and lines with a null date or amount."""
    return lines.filter(is_valid_line())


def hot_clients(lines: DataFrame) -> list[int]:
    """Return the key hashes of clients with too many lines for a single join task. Accepts raw or typed lines."""
    return scan_hot_key_hashes(
        lines.select(as_whole_number(lines.schema["client_id"]).alias("client_id")),
        ["client_id"],
    )


def join_clients(
    lines: DataFrame, clients: DataFrame, hot_key_hashes: Sequence[int] = ()
) -> DataFrame:
    """Inner join the client table. Unmatched lines are dropped, and duplicate client records duplicate their lines.

    Lines matching ``hot_key_hashes`` (see :func:`hot_clients`) are salted to spread them across all tasks.
    """
    has_id = F.col("client_id").isNotNull()
    return join_salted(
        lines.filter(has_id), clients.filter(has_id), ["client_id"], hot_key_hashes
    )


def count_client_records(clients: DataFrame, *keys: str) -> DataFrame:
    """Count each client's records as ``n_listings``, the fan-out factor when joining to its lines."""
    non_null_clients = clients.filter(F.col("client_id").isNotNull())
    return non_null_clients.groupBy("client_id", *keys).agg(
        F.count("*").alias("n_listings")
    )


def get_repeat_client_ids(lines: DataFrame) -> DataFrame:
    """Return the ids of clients with at least two distinct order days."""
    return _aggregate_repeat_stats(lines).filter("repeated").select("client_id")


def filter_repeat_clients(lines: DataFrame) -> DataFrame:
    """Drop clients with a single order day, since they have no order cadence to measure. Expects valid lines."""
    repeat_stats = stage(_aggregate_repeat_stats(lines), "buyers")
    hot_key_hashes = get_hot_key_hashes(repeat_stats, ["client_id"], "n_lines")
    return join_salted(
        lines,
        repeat_stats.filter("repeated").select("client_id"),
        ["client_id"],
        hot_key_hashes,
    )


def filter_by_client_ids(df: DataFrame, client_ids: ClientIds) -> DataFrame:
    """Keep the rows matching a single client id, a list of ids or a DataFrame of ids. The ids are deduplicated."""
    return join_clients(df, client_ids_to_df(df.sparkSession, client_ids).distinct())


def filter_first_n_clients(df: DataFrame, n_clients: int | None) -> DataFrame:
    """Keep the rows of the ``n_clients`` lowest client ids, or all rows if it is ``None``."""
    if n_clients is None:
        return df
    client_ids = df.select("client_id").dropna().distinct()
    max_id = (
        client_ids.orderBy("client_id")
        .limit(n_clients)
        .agg(F.max("client_id"))
        .first()[0]
    )
    return df.filter(F.col("client_id") <= F.lit(max_id))


def _aggregate_repeat_stats(lines: DataFrame) -> DataFrame:
    is_repeat_client = has_multiple_order_days(F.col("date_order")).alias("repeated")
    return lines.groupBy("client_id").agg(
        is_repeat_client, F.count("*").alias("n_lines")
    )
