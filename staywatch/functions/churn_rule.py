"""Churn labelling rule: a client has churned when it has been inactive for much longer than its longest order gap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_until(end_date: date | str, start_date: Column) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, negative if ``start_date`` is later."""
    return F.datediff(F.lit(end_date).cast("date"), start_date)


def has_churned(
    days_inactive: Column, longest_gap: Column, threshold: Column | float
) -> Column:
    """Return whether ``days_inactive`` strictly exceeds ``threshold * longest_gap``, or false if either is null."""
    return F.coalesce(days_inactive > longest_gap * threshold, F.lit(False))


def first_churn_date(
    last_order_date: Column, longest_gap: Column, threshold: float
) -> Column:
    """Return the first date on which the client counts as churned, assuming no further orders."""
    return F.date_add(
        last_order_date, (F.floor(longest_gap * threshold) + 1).cast("int")
    )
