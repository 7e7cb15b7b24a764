"""Client order frequency, recency and the churn label derived from them.

Lines are first aggregated to one row per client and order day. Each client then has at most one row per
calendar day, however many lines it has, so per-client windows and collected lists are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.functions.churn_rule import days_until, has_churned
from staywatch.functions.numbers import nearest_rank_index
from staywatch.operators.quantiles import explode_quantiles
from staywatch.operators.skew import get_hot_key_hashes, join_salted
from staywatch.workspace import stage

PROFILE_COLUMNS = (
    "client_id",
    "first_order",
    "last_order",
    "order_count",
    "days_with_order",
    "mean_order_freq",
    "median_order_freq",
    "q100_order_freq",
    "days_since_last_order",
    "churned",
)


def client_day_window() -> WindowSpec:
    """Return a window partitioned by client and sorted by order date."""
    return Window.partitionBy("client_id").orderBy("date_order")


def order_days(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per client and order day with ``n_lines``, ``agg_exprs`` and the ``gap`` since the last one."""
    return with_order_gaps(
        lines.groupBy("client_id", "date_order").agg(
            F.count("*").alias("n_lines"), *agg_exprs
        )
    )


def with_order_gaps(days_df: DataFrame) -> DataFrame:
    """Add ``gap``, the days since the client's previous order day. Expects one row per client and order day."""
    return days_df.withColumn(
        "gap", F.datediff("date_order", F.lag("date_order").over(client_day_window()))
    )


def build_profile_from_days(
    days_df: DataFrame,
    as_of: date | str = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate :func:`order_days` output to one row per client with :data:`PROFILE_COLUMNS` and any ``agg_exprs``.

    ``order_count`` counts lines. The three ``*_order_freq`` columns are intervals in days. The mean
    divides the span from first to last order by the number of order days, not the number of gaps.
    """
    first_order = F.min("date_order")
    last_order = F.max("date_order")
    num_days = F.count("date_order")
    profiles_df = days_df.groupBy("client_id").agg(
        first_order.alias("first_order"),
        last_order.alias("last_order"),
        F.sum("n_lines").alias("order_count"),
        num_days.cast("int").alias("days_with_order"),
        F.try_divide(F.datediff(last_order, first_order), num_days).alias(
            "mean_order_freq"
        ),
        _gap_quantile(0.5).alias("median_order_freq"),
        _gap_quantile(1).alias("q100_order_freq"),
        days_until(as_of, last_order).alias("days_since_last_order"),
        *agg_exprs,
    )
    return churn_label(profiles_df, threshold)


def build_client_profile(
    lines: DataFrame,
    as_of: date | str = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Return one row per client with its order cadence, recency and churn label."""
    return build_profile_from_days(order_days(lines), as_of, threshold)


def recompute_profiles_as_of(
    profiles_df: DataFrame, as_of: date, threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Recompute the recency and churn label of stored profiles for ``as_of``, regardless of when each was stored."""
    return churn_label(
        profiles_df.withColumn(
            "days_since_last_order", days_until(as_of, F.col("last_order"))
        ),
        threshold,
    )


def compute_gap_quantiles(days_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return ``n_gaps`` and the exact ``gap_days`` per client and quantile, from :func:`order_days` output."""
    gap_stats_df = days_df.groupBy("client_id").agg(
        F.count("gap").cast("int").alias("n_gaps"),
        F.array(*map(_gap_quantile, quantiles)).alias("gaps"),
    )
    gap_cols = [F.col("gaps")[index] for index in range(len(quantiles))]
    exploded_df = gap_stats_df.select(
        "*", explode_quantiles(quantiles, gap_cols, "gap_days")
    )
    return exploded_df.select("client_id", "quantile", "n_gaps", "gap_days")


def _gap_quantile(quantile: float) -> Column:
    if quantile == 1:
        return F.max("gap")
    return F.get(
        F.sort_array(F.collect_list("gap")),
        nearest_rank_index(F.count("gap"), quantile).cast("int"),
    )


def _join_client_summary(
    lines: DataFrame, summary_df: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` of the per-client ``summary_df`` onto ``lines``, using ``order_count`` to find hot keys to salt."""
    staged_df = stage(
        summary_df.select(*dict.fromkeys(["client_id", "order_count", *columns])),
        "cadence",
    )
    hot_key_hashes = get_hot_key_hashes(staged_df, ["client_id"], "order_count")
    return join_salted(
        lines.drop(*columns),
        staged_df.select("client_id", *columns),
        ["client_id"],
        hot_key_hashes,
    )


def _aggregate_by_client(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    return lines.groupBy("client_id").agg(F.count("*").alias("order_count"), *agg_exprs)


def order_count(lines: DataFrame) -> DataFrame:
    """Add ``order_count``: the client's total number of lines."""
    return _join_client_summary(lines, _aggregate_by_client(lines), "order_count")


def days_with_order(lines: DataFrame) -> DataFrame:
    """Add ``days_with_order``: the number of distinct days on which the client ordered."""
    return _join_client_summary(lines, build_client_profile(lines), "days_with_order")


def mean_order_freq(lines: DataFrame) -> DataFrame:
    """Add ``mean_order_freq``: the days between the client's first and last order, divided by its order day count."""
    return _join_client_summary(lines, build_client_profile(lines), "mean_order_freq")


def quantile_order_freq(
    lines: DataFrame, quantile: float = 0.5, name: str = "median_order_freq"
) -> DataFrame:
    """Add an exact quantile of the client's gaps between order days. Null for clients with a single order day."""
    agg_exprs = [
        F.sum("n_lines").alias("order_count"),
        _gap_quantile(quantile).alias(name),
    ]
    return _join_client_summary(
        lines, order_days(lines).groupBy("client_id").agg(*agg_exprs), name
    )


def days_since_last_order(
    lines: DataFrame, as_of: date | str = REPORTING_DATE
) -> DataFrame:
    """Add ``days_since_last_order``, which is negative for a client that has ordered after ``as_of``."""
    recency = days_until(as_of, F.max("date_order")).alias("days_since_last_order")
    return _join_client_summary(
        lines, _aggregate_by_client(lines, recency), "days_since_last_order"
    )


def churn_label(
    rows: DataFrame,
    threshold: float = CHURN_THRESHOLD,
    as_of: date | str = REPORTING_DATE,
) -> DataFrame:
    """Add ``churned``: 1 if ``days_since_last_order`` exceeds ``threshold`` times ``q100_order_freq``, else 0.

    If either column is missing, ``rows`` is treated as sales lines and the column is computed first.
    """
    missing_cols = [
        name
        for name in ("days_since_last_order", "q100_order_freq")
        if name not in rows.columns
    ]
    if missing_cols:
        rows = _join_client_summary(
            rows, build_client_profile(rows, as_of), *missing_cols
        )
    is_churned = has_churned(
        F.col("days_since_last_order"), F.col("q100_order_freq"), threshold
    )
    return rows.withColumn("churned", is_churned.cast("int"))
