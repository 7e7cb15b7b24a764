"""Ordered per-client line histories, with the few very large clients processed separately to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.operators.cleaning import join_clients
from staywatch.operators.encoding import FeatureEncoder
from staywatch.operators.ranking import add_row_numbers
from staywatch.workspace import stage

# Maximum number of lines of one client that are sent to a single task.
SHORT_HISTORY = 100_000


def is_short_history(n_lines: str = "n_steps") -> Column:
    """Check whether the line count in column ``n_lines`` is at most :data:`SHORT_HISTORY`."""
    return F.col(n_lines) <= SHORT_HISTORY


@dataclass(frozen=True)
class Histories:
    """Client histories with one row per client and ``step``, including the client's ``n_steps``.

    ``short`` holds the clients whose full history fits in one task. ``long`` holds the rest, has
    at most ``long_steps`` rows, and is ``None`` if there are none. ``order`` lists the sort columns
    that give the same order as ``step`` within a client. ``vector``, once set, is the expression
    for a step's model input.
    """

    short: DataFrame
    long: DataFrame | None
    long_steps: int
    order: Sequence[str] = ("step",)
    vector: Column | None = None

    @classmethod
    def from_steps(cls, steps: DataFrame) -> Histories:
        """Create histories from a materialized table of ``client_id, step, n_steps, features``."""
        long_df = steps.filter(~is_short_history())
        long_steps = long_df.count()
        return cls(
            steps.filter(is_short_history()),
            long_df if long_steps else None,
            long_steps,
            vector=F.col("features"),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Histories:
        """Apply ``func`` to the short and long histories. It may add columns or filter out entire clients."""
        return replace(
            self,
            short=func(self.short),
            long=None if self.long is None else func(self.long),
        )

    def join(self, client_df: DataFrame, count_col: str = "order_count") -> Histories:
        """Inner join the histories to a table with one row per client.

        ``count_col`` holds each client's line count, and is used to join the long histories to only their own few rows.
        """
        long_df = self.long
        if long_df is not None:
            long_df = join_clients(
                long_df,
                stage(client_df.filter(~is_short_history(count_col)), "large-profiles"),
            )
        return replace(
            self, short=self.short.join(client_df, "client_id"), long=long_df
        )

    def encoded(self, encoder: FeatureEncoder) -> Histories:
        """Return a copy of these histories with ``vector`` set from ``encoder``."""
        return replace(self.transform(encoder.locate), vector=encoder.vector())

    def short_in_order(self, *columns: str) -> DataFrame:
        """Return ``client_id``, ``columns`` and ``features``, with each short history sorted within a single partition."""
        sorted_df = self.short.repartition("client_id").sortWithinPartitions(
            "client_id", *self.order
        )
        return sorted_df.select("client_id", *columns, self.vector.alias("features"))

    def rows(self) -> DataFrame:
        """Return the union of the short and long histories."""
        return self.short if self.long is None else self.short.unionByName(self.long)


def index_short_histories(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each line's zero-based ``step`` using a window partitioned by client."""
    client_window = Window.partitionBy("client_id").orderBy(*order)
    return lines.withColumn("step", F.row_number().over(client_window).cast("long") - 1)


def index_long_histories(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each line's ``step`` without shuffling a whole client to one task. The result is materialized."""
    return add_row_numbers(lines, order, "step", by=["client_id"]).drop("step_total")
