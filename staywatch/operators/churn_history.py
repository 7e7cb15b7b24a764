"""Point-in-time churn history, evaluating each date using only the orders placed up to that date.

A client's longest gap is constant between two orders, so the churn date can be derived from the
earlier order alone. This avoids cross joining clients with dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.defaults import INACTIVITY_DAYS
from staywatch.functions.churn_rule import first_churn_date
from staywatch.operators.cadence import client_day_window
from staywatch.operators.ledger import Ledger
from staywatch.operators.metrics import aggregate_to_rows


def build_inactivity_periods(dataset: Ledger) -> DataFrame:
    """Return one row per clean client and order day, describing the inactivity period that follows it.

    ``n_gaps`` and ``longest_gap`` are running aggregates of the client's order gaps. ``churned_from`` is the
    date the client would first count as churned, and ``returned_on`` is the next order day, if any.
    """
    running_window = client_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_stats = {
        "n_gaps": F.count("gap").over(running_window),
        "longest_gap": F.max("gap").over(running_window),
    }
    order_days = dataset.order_days().withColumns(gap_stats)
    return order_days.select(
        "client_id",
        F.col("date_order").alias("last_order"),
        *gap_stats,
        first_churn_date(
            F.col("date_order"), F.col("longest_gap"), dataset.threshold
        ).alias("churned_from"),
        F.col("next_order").alias("returned_on"),
    )


def _is_inactive_on(day: Column) -> Column:
    return F.col("returned_on").isNull() | (day < F.col("returned_on"))


def find_churn_spells(dataset: Ledger) -> DataFrame:
    """Return each period in which a client was churned, starting on or before the reporting date."""
    has_started = F.col("churned_from") <= F.lit(dataset.as_of)
    return (
        build_inactivity_periods(dataset)
        .filter(has_started & _is_inactive_on(F.col("churned_from")))
        .drop("n_gaps")
    )


def build_monthly_churn_snapshots(dataset: Ledger) -> DataFrame:
    """Count eligible, churned, newly churned and returning clients at the end of each month with an order."""

    def build_event(
        event_date: Column, became_eligible: Column | bool, churn_delta: int
    ) -> Column:
        deltas = [
            F.lit(became_eligible).cast("int").alias("rated"),
            F.lit(churn_delta).alias("churned"),
        ]
        return F.struct(F.last_day(event_date).alias("month_end"), *deltas)

    spans_month_end = _is_inactive_on(F.last_day("churned_from"))
    events = F.array(
        build_event(F.col("last_order"), F.col("n_gaps") == 1, 0),
        build_event(F.when(spans_month_end, F.col("churned_from")), False, 1),
        build_event(F.when(spans_month_end, F.col("returned_on")), False, -1),
    )
    events_df = (
        build_inactivity_periods(dataset)
        .select("client_id", F.inline(events))
        .dropna(subset="month_end")
    )
    # Net the events per client: one that returns and churns again within a month is churned at both its start and end.
    client_months = events_df.groupBy("client_id", "month_end").agg(
        F.sum("rated").alias("rated"),
        F.sum("churned").alias("net"),
        F.bool_or(F.col("churned") == 0).alias("ordered"),
    )
    monthly_df = client_months.groupBy("month_end").agg(
        F.sum("rated").alias("rated"),
        F.count_if(F.col("net") > 0).alias("n_newly_churned"),
        F.count_if(F.col("net") < 0).alias("n_returned"),
        F.bool_or("ordered").alias("ordered"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    running_window = Window.orderBy("month_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        "n_clients": F.sum("rated"),
        "n_churned": F.sum(F.col("n_newly_churned") - F.col("n_returned")),
    }
    monthly_df = monthly_df.withColumns(
        {name: total.over(running_window) for name, total in totals.items()}
    )
    return monthly_df.filter("ordered").select(
        "month_end", "n_clients", "n_churned", "n_newly_churned", "n_returned"
    )


def backtest_churn_rule(
    dataset: Ledger, cutoffs: Sequence[date], inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Compute the churn rule's precision and recall at each cutoff against the clients that then stayed inactive."""

    def count_outcomes(cutoff: Column) -> Column:
        is_eligible = (
            (F.col("n_gaps") > 0)
            & (F.col("last_order") <= cutoff)
            & _is_inactive_on(cutoff)
        )
        is_flagged = is_eligible & (F.col("churned_from") <= cutoff)
        is_inactive = is_eligible & _is_inactive_on(F.date_add(cutoff, inactivity_days))
        conditions = {
            "n_clients": is_eligible,
            "n_flagged": is_flagged,
            "n_silent": is_inactive,
            "n_both": is_flagged & is_inactive,
        }
        return F.struct(
            cutoff.alias("cutoff"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )

    counts_df = aggregate_to_rows(
        build_inactivity_periods(dataset),
        [count_outcomes(F.lit(cutoff)) for cutoff in cutoffs],
    )
    return counts_df.withColumns(
        {
            "flag_precision": F.try_divide("n_both", "n_flagged"),
            "flag_recall": F.try_divide("n_both", "n_silent"),
        }
    )
