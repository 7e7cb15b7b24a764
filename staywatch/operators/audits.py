"""Data quality audits that trace where raw sales lines and clients are dropped or duplicated during cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import finite_or_null, sum_where
from staywatch.functions.parsing import named
from staywatch.operators.cleaning import (
    filter_valid_lines,
    has_multiple_order_days,
    hot_clients,
    is_valid_line,
    count_client_records,
    get_repeat_client_ids,
)
from staywatch.operators.metrics import aggregate_to_rows
from staywatch.operators.skew import join_salted
from staywatch.sources.transactions import parse_lines, validate_lines


def find_rejected_lines(raw_df: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning rejects, unchanged, with the first applicable ``reason``."""
    repeat_clients_df = get_repeat_client_ids(
        filter_valid_lines(validate_lines(raw_df).accepted)
    ).withColumn("repeated", F.lit(True))
    client_status_df = (
        count_client_records(clients)
        .join(repeat_clients_df, "client_id", "left")
        .withColumnRenamed("client_id", "buyer")
    )
    line = F.col("typed")
    parsed_df = parse_lines(raw_df).withColumn("buyer", line["client_id"])
    joined_df = join_salted(
        parsed_df, client_status_df, ["buyer"], hot_clients(raw_df), "left"
    )
    reason = (
        F.when(F.col("offending_column").isNotNull(), "malformed")
        .when(F.col("n_listings").isNull(), "unknown_client")
        .when(
            line["sales_net"].isNull() | (line["sales_net"] <= 0), "no_positive_amount"
        )
        .when(
            line["date_order"].isNull() | line["date_invoice"].isNull(), "missing_date"
        )
        .when(line["date_invoice"] < line["date_order"], "invoice_before_order")
        .when(F.col("repeated").isNull(), "single_order_day")
    )
    return joined_df.select(*map(named, raw_df.columns), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def cleaning_funnel(raw_df: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute line count, client count and revenue at each cleaning stage, in one pass over the lines."""
    # Row-level validation result: 0 if the line is malformed, 1 if it parses, 2 if it is also valid.
    validation_level = (
        F.when(F.col("offending_column").isNotNull(), 0)
        .when(is_valid_line("typed."), 2)
        .otherwise(1)
    )
    lines_df = parse_lines(raw_df).select("typed.*", validation_level.alias("passed"))
    grouped_df = lines_df.groupBy("client_id", "passed").agg(
        F.count("*").alias("n_lines"),
        F.sum(finite_or_null(F.col("sales_net"))).alias("revenue"),
        has_multiple_order_days(F.col("date_order")).alias("repeated"),
    )
    is_max_level = F.col("passed") == F.max("passed").over(
        Window.partitionBy("client_id")
    )
    grouped_df = grouped_df.withColumn("is_furthest", is_max_level).join(
        count_client_records(clients), "client_id", "left"
    )

    def build_stage_metrics(name: str, min_level: int, fanout: Column) -> Column:
        is_included = (F.col("passed") >= min_level) & fanout.isNotNull()
        return F.struct(
            F.lit(name).alias("stage"),
            sum_where(is_included, F.col("n_lines") * fanout).alias("n_lines"),
            F.count(
                F.when(is_included & F.col("is_furthest"), F.col("client_id"))
            ).alias("n_clients"),
            sum_where(is_included, F.col("revenue") * fanout).alias("revenue"),
        )

    no_fanout = F.lit(1)
    join_fanout = F.col("n_listings")
    stages = [
        build_stage_metrics("raw", 0, no_fanout),
        build_stage_metrics("loaded", 1, no_fanout),
        build_stage_metrics("joined", 1, join_fanout),
        build_stage_metrics("valid", 2, join_fanout),
        build_stage_metrics("clean", 2, F.when(F.col("repeated"), join_fanout)),
    ]
    return aggregate_to_rows(grouped_df, stages)


def audit_client_join(raw_df: DataFrame, clients: DataFrame) -> DataFrame:
    """Report, for every client ID in either table, whether the join drops or duplicates its lines."""
    line_counts_df = (
        raw_df.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(F.count("*").alias("n_lines"))
    )
    client_counts = count_client_records(clients, "quali_relation").groupBy("client_id")
    client_counts = client_counts.agg(
        F.sum("n_listings").alias("n_client_rows"), F.count("*").alias("n_grades")
    )
    status = (
        F.when(F.col("n_client_rows") == 0, "not_listed")
        .when(F.col("n_grades") > 1, "conflicting")
        .when(F.col("n_client_rows") > 1, "repeated")
        .when(F.col("n_lines") == 0, "no_lines")
        .otherwise("ok")
    )
    joined_df = line_counts_df.join(client_counts, "client_id", "full").fillna(
        0, ["n_lines", "n_client_rows", "n_grades"]
    )
    return joined_df.withColumns(
        {"joined_lines": F.col("n_lines") * F.col("n_client_rows"), "status": status}
    )


def get_score_request_status(
    requests_df: DataFrame, raw_df: DataFrame, clients: DataFrame
) -> DataFrame:
    """Report whether each requested client ID can be scored, or the first reason it cannot."""
    request_counts_df = requests_df.groupBy("client_id").agg(
        F.count("*").alias("n_requests")
    )
    daily_counts_df = (
        filter_valid_lines(validate_lines(raw_df).accepted)
        .groupBy("client_id", "date_order")
        .count()
    )
    activity_df = daily_counts_df.groupBy("client_id").agg(
        F.sum("count").alias("n_valid_lines"),
        F.count("*").cast("int").alias("n_order_days"),
    )
    status = (
        F.when(F.col("client_id").isNull(), "null_id")
        .when(F.col("n_listings").isNull(), "unknown_client")
        .when(F.col("n_valid_lines") == 0, "no_valid_lines")
        .when(F.col("n_order_days") == 1, "single_order_day")
        .otherwise("scorable")
    )
    joined_df = request_counts_df.join(activity_df, "client_id", "left").join(
        count_client_records(clients), "client_id", "left"
    )
    return (
        joined_df.fillna(0, ["n_valid_lines", "n_order_days"])
        .withColumn("status", status)
        .drop("n_listings")
    )
