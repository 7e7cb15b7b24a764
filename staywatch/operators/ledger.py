"""The sales lines and client table that serve as the input to most jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.functions.parsing import as_whole_number
from staywatch.operators import cadence
from staywatch.operators.cleaning import (
    filter_valid_lines,
    has_multiple_order_days,
    hot_clients,
    join_clients,
    count_client_records,
    get_repeat_client_ids,
)
from staywatch.operators.pricing import quantity_as_double
from staywatch.operators.skew import (
    join_group_summary,
    split_by_hot_keys,
    make_unique_prefix,
)
from staywatch.sources.clients import load_materialized_clients
from staywatch.sources.transactions import validate_lines


@dataclass(frozen=True)
class Ledger:
    """Sales lines and the client table, not yet joined. ``source`` may hold raw or typed lines.

    The *clean lines* are the valid lines of clients with at least two order days, joined to the
    client table. Most queries avoid the row-level join: they pre-aggregate the lines per client and
    multiply the totals by the client's record count in the client table. All results are lazy.
    With ``clean=False`` the cleaning filters are skipped and only the join applies.
    """

    source: DataFrame
    clients: DataFrame
    as_of: date = REPORTING_DATE
    threshold: float = CHURN_THRESHOLD
    clean: bool = True

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        lines_path: str,
        clients_path: str,
        quarantine: str | None = None,
        multiline: bool = True,
        **kwargs: object,
    ) -> Ledger:
        """Load Parquet lines and a CSV or Parquet client table, writing malformed rows of both under ``quarantine``.

        CSV is parsed once and materialized. With ``multiline=False``, a file can be split across tasks.
        """
        raw_lines = spark.read.parquet(lines_path)
        if quarantine is not None:
            validate_lines(raw_lines).settle(f"{quarantine}/lines")
        clients = load_materialized_clients(
            spark, clients_path, quarantine and f"{quarantine}/clients", multiline
        )
        return cls(raw_lines, clients, **kwargs)

    def until(self, cutoff: date, date_col: str = "date_order") -> Ledger:
        """Return the dataset as of ``cutoff`` (inclusive), by order date or invoice date."""
        return replace(
            self, source=self.source.filter(~_is_after(cutoff, date_col)), as_of=cutoff
        )

    def after(self, cutoff: date, date_col: str = "date_order") -> Ledger:
        """Return the dataset filtered to lines dated after ``cutoff``."""
        return replace(self, source=self.source.filter(_is_after(cutoff, date_col)))

    @cached_property
    def lines(self) -> DataFrame:
        """The typed lines, excluding malformed rows."""
        return validate_lines(self.source).accepted

    @cached_property
    def candidate_lines(self) -> DataFrame:
        """The lines that pass all row-level checks."""
        lines = self.lines.filter(F.col("client_id").isNotNull())
        return filter_valid_lines(lines) if self.clean else lines

    def split(self, ids: DataFrame | None) -> tuple[Ledger, Ledger | None]:
        """Split into ``(unmatched, matched)`` datasets by ``ids``, a DataFrame with a single id column.

        The split happens before type conversion, so each part parses only its own dates.
        """
        if ids is None:
            return self, None
        (id_col,) = ids.columns
        join_key = make_unique_prefix("_id", self.source.columns)
        keyed = self.source.withColumn(
            join_key, as_whole_number(self.source.schema[id_col])
        )
        unmatched, matched = split_by_hot_keys(keyed, ids.toDF(join_key))
        return replace(self, source=unmatched.drop(join_key)), replace(
            self, source=matched.drop(join_key)
        )

    @cached_property
    def hot_clients(self) -> list[int]:
        """The skewed client ids, whose lines a join spreads across all tasks. Costs one scan of the lines' ids."""
        return hot_clients(self.source)

    def clean_lines(
        self, members: DataFrame | None = None, hot_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the clean lines.

        To avoid recomputing them, pass ``members`` (one row per clean client) and ``hot_ids`` (:attr:`hot_clients`).
        """
        clients = self._of_members(self.clients, members)
        return join_clients(
            self.candidate_lines,
            clients,
            self.hot_clients if hot_ids is None else hot_ids,
        )

    def lines_with(self, *features: str) -> DataFrame:
        """Return the clean lines with ``features`` from :meth:`profile`, which also supplies the clean clients."""
        return self.clean_lines(members=self.profile().select("client_id", *features))

    def order_days(self) -> DataFrame:
        """Return one row per clean client and order day, with the preceding ``gap`` and the ``next_order`` date."""
        days = cadence.order_days(self.candidate_lines).drop("n_lines")
        days = days.withColumn(
            "next_order", F.lead("date_order").over(cadence.client_day_window())
        )
        is_repeat = self._required(
            F.col("gap").isNotNull() | F.col("next_order").isNotNull()
        )
        return days.filter(is_repeat).join(
            count_client_records(self.clients), "client_id", "left_semi"
        )

    def buyers(self) -> DataFrame:
        """Return the :meth:`profile` of every client with candidate lines, plus an ``is_clean`` flag."""
        days = cadence.order_days(
            self.candidate_lines, F.sum("sales_net").alias("revenue")
        )
        profiles = cadence.build_profile_from_days(
            days, self.as_of, self.threshold, F.sum("revenue").alias("revenue")
        )
        record_count = F.coalesce("n_listings", F.lit(1))
        columns = {
            "order_count": F.col("order_count") * record_count,
            "revenue": F.col("revenue") * record_count,
            "is_clean": F.col("n_listings").isNotNull()
            & self._required(F.col("days_with_order") > 1),
        }
        return (
            profiles.join(count_client_records(self.clients), "client_id", "left")
            .withColumns(columns)
            .drop("n_listings")
        )

    def profile(self) -> DataFrame:
        """Return one row per clean client with its cadence, recency, churn label and ``revenue``."""
        return self.buyers().filter("is_clean").drop("is_clean")

    def sizes(self) -> DataFrame:
        """Return ``order_count`` and ``revenue`` per clean client. Cheaper than :meth:`profile`."""
        agg_exprs = {"order_count": F.count("*"), "revenue": F.sum("sales_net")}
        is_repeat = self._required(has_multiple_order_days(F.col("date_order"))).alias(
            "repeated"
        )
        grouped = self.candidate_lines.groupBy("client_id")
        aggregated = grouped.agg(
            is_repeat, *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        joined = aggregated.filter("repeated").join(
            count_client_records(self.clients), "client_id"
        )
        return joined.select(
            "client_id",
            *[(F.col(name) * F.col("n_listings")).alias(name) for name in agg_exprs],
        )

    def totals(self, *keys: str, members: DataFrame | None = None) -> DataFrame:
        """Aggregate the clean lines into ``n_lines``, ``sales_net`` and ``quantity`` per client and ``keys``.

        Keys may come from either table. ``members`` is as in :meth:`clean_lines`, and any extra
        columns it has are included in the result.
        """
        client_keys = [key for key in keys if key in self.clients.columns]
        agg_exprs = {
            "n_lines": F.count("*"),
            "sales_net": F.sum("sales_net"),
            "quantity": F.sum(quantity_as_double()),
        }
        grouped = self.candidate_lines.groupBy(
            "client_id", *[key for key in keys if key not in client_keys]
        )
        aggregated = grouped.agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        joined = join_group_summary(
            aggregated,
            self._of_members(count_client_records(self.clients, *client_keys), members),
            ["client_id"],
        )
        return joined.withColumns(
            {name: F.col(name) * F.col("n_listings") for name in agg_exprs}
        ).drop("n_listings")

    def _of_members(self, clients: DataFrame, members: DataFrame | None) -> DataFrame:
        if members is None and not self.clean:
            return clients
        members = (
            get_repeat_client_ids(self.candidate_lines) if members is None else members
        )
        # Prefer a semi join, so Spark's size estimate for the result is bounded by the client table.
        return join_group_summary(
            clients,
            members,
            ["client_id"],
            "left_semi" if members.columns == ["client_id"] else "inner",
        )

    def _required(self, cleaning_rule: Column) -> Column:
        return cleaning_rule if self.clean else F.lit(True)


def _is_after(cutoff: date, date_col: str) -> Column:
    # ISO dates sort lexicographically. Comparing them unparsed lets Parquet predicate pushdown skip row groups.
    return F.col(date_col) >= (cutoff + timedelta(days=1)).isoformat()
