"""Sort sales lines, assign a global row index and compute each client's index range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from staywatch.functions.parsing import quoted
from staywatch.operators.ranking import add_row_numbers, add_running_totals
from staywatch.operators.skew import join_group_summary

# A client's history is sorted by order date and product. The other columns are tie-breakers
# that make the result independent of the input order.
HISTORY_SORT_COLUMNS = (
    "date_order",
    "product_id",
    "date_invoice",
    "branch_id",
    "quantity",
    "sales_net",
    "order_channel",
    "quali_relation",
)

_SORTABLE_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def get_history_sort_columns(*dfs: DataFrame) -> list[str]:
    """Return the per-client sort key for lines with the columns of ``dfs``. Extra columns are final tie-breakers."""
    sortable_cols = [
        field.name
        for df in dfs
        for field in df.schema
        if isinstance(field.dataType, _SORTABLE_TYPES)
    ]
    known_cols = [name for name in HISTORY_SORT_COLUMNS if name in sortable_cols]
    return known_cols + [
        quoted(name) for name in sortable_cols if name not in ("client_id", *known_cols)
    ]


def sort_transactions(lines: DataFrame) -> DataFrame:
    """Sort by client, order day and product, with nulls first."""
    # Break ties by input partition id, so a heavily duplicated line does not skew a single task.
    with_partition_id = lines.withColumn("_source", F.spark_partition_id())
    return with_partition_id.orderBy(
        "client_id", *get_history_sort_columns(lines), "_source"
    ).drop("_source")


def add_row_index(lines: DataFrame) -> DataFrame:
    """Add ``index``: each line's contiguous, 0-based position in the sorted table."""
    lines = lines.drop("index")
    return add_row_numbers(
        lines, ["client_id", *get_history_sort_columns(lines)], "index"
    ).drop("index_total")


def compute_client_ranges(lines: DataFrame) -> DataFrame:
    """Return each client's ``first`` and ``last`` index, computing ``index`` if it is missing."""
    indexed = lines if "index" in lines.columns else add_row_index(lines)
    return indexed.groupBy("client_id").agg(
        F.min("index").alias("first"), F.max("index").alias("last")
    )


def add_client_row_range(lines: DataFrame) -> DataFrame:
    """Add the client's ``first`` and ``last`` index to each line, along with ``index`` if it is missing."""
    indexed = lines if "index" in lines.columns else add_row_index(lines)
    return join_group_summary(
        indexed.drop("first", "last"), compute_client_ranges(indexed), ["client_id"]
    )


def add_ranges_from_counts(clients: DataFrame) -> DataFrame:
    """Derive ``first`` and ``last`` from ``order_count``, given one row per client, without sorting the lines."""
    cumulative = add_running_totals(
        clients, ["client_id"], {"lines": F.col("order_count")}
    )
    ranges = {
        "first": F.col("lines") - F.col("order_count"),
        "last": F.col("lines") - 1,
    }
    return cumulative.withColumns(ranges).drop("lines", "lines_total")
