"""Incrementally update client profiles from new sales lines without rereading earlier ones.

A late-arriving line can split a gap between orders, so a profile alone is not enough state for an update. The
stored state is each client's *activity*: its distinct order days (at most one per calendar day) and its line count.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import CHURN_THRESHOLD, REPORTING_DATE
from staywatch.operators.cadence import build_profile_from_days
from staywatch.operators.cleaning import filter_valid_lines, count_client_records
from staywatch.operators.ledger import Ledger
from staywatch.sources.files import (
    StoragePath,
    list_data_files,
    glob_escaped,
    write_table,
)
from staywatch.sources.keyed_table import KeyedTable

_FILE_BATCH_PREFIX = "files-"


def aggregate_client_activity(lines: DataFrame) -> DataFrame:
    """Aggregate the valid lines of a batch or stream into ``order_days`` and ``n_lines`` per client."""
    by_client = (
        filter_valid_lines(lines).dropna(subset="client_id").groupBy("client_id")
    )
    return by_client.agg(
        F.collect_set("date_order").alias("order_days"), F.count("*").alias("n_lines")
    )


def profile_from_activity(
    activity: DataFrame,
    clients: DataFrame,
    as_of: date = REPORTING_DATE,
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Build a profile for each client in ``clients`` that has at least two order days."""
    repeat_clients = activity.filter(F.size("order_days") > 1).withColumn(
        "order_days", F.sort_array("order_days")
    )
    days = repeat_clients.select(
        "*", F.posexplode("order_days").alias("place", "date_order")
    ).select(
        "client_id",
        "date_order",
        F.when(F.col("place") == 0, F.col("n_lines")).alias("n_lines"),
        F.datediff("date_order", F.get("order_days", F.col("place") - 1)).alias("gap"),
    )
    profiles = build_profile_from_days(days, as_of, threshold).join(
        count_client_records(clients), "client_id"
    )
    return profiles.withColumn(
        "order_count", F.col("order_count") * F.col("n_listings")
    ).drop("n_listings")


@dataclass(frozen=True)
class ProfileStore:
    """A directory holding the client profiles and the activity state that new batches are merged into."""

    spark: SparkSession
    path: str
    as_of: date = REPORTING_DATE
    threshold: float = CHURN_THRESHOLD

    @property
    def profiles(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/profiles", ["client_id"])

    @property
    def activity(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/activity", ["client_id"])

    def merge(self, lines: DataFrame, clients: DataFrame, batch_id: str) -> None:
        """Merge typed ``lines`` into the store. Idempotent per ``batch_id``; also completes an interrupted merge."""
        self._catch_up(clients)
        committed_batches = self.activity.deliveries()
        if batch_id in committed_batches:
            return
        updates = aggregate_client_activity(lines)
        if committed_batches:
            stored = self.activity.read().withColumnsRenamed(
                {"order_days": "stored_days", "n_lines": "stored_lines"}
            )
            updates = updates.join(stored, "client_id", "left").select(
                "client_id",
                F.array_union("order_days", F.coalesce("stored_days", F.array())).alias(
                    "order_days"
                ),
                (F.col("n_lines") + F.coalesce("stored_lines", F.lit(0))).alias(
                    "n_lines"
                ),
            )
        self.activity.upsert(updates, batch_id)
        self._catch_up(clients)

    def merge_files(
        self, lines_path: str, clients: DataFrame, initial_cutoff: date | None = None
    ) -> None:
        """Incrementally merge the Parquet table at ``lines_path``, reading only new files.

        If the store is empty, lines invoiced up to ``initial_cutoff`` are merged first as a separate batch.
        A merged file may be archived, but must not be rewritten under the same or a different name.
        """
        files = list_data_files(self.spark, lines_path)
        if initial_cutoff is not None and not self.activity.deliveries():
            self._merge_listed(
                files.withColumn("since", F.lit(None).cast("date")),
                lines_path,
                clients,
                initial_cutoff,
            )
        manifests = [
            self._listing(name)
            for name in self.activity.deliveries()
            if name.startswith(_FILE_BATCH_PREFIX)
        ]
        merged = (
            self.spark.read.parquet(*manifests)
            if manifests
            else files.limit(0).withColumn("until", F.lit(date.max))
        )
        progress = merged.groupBy("name").agg(
            F.max("until").alias("since"), F.max("length").alias("merged_length")
        )
        pending = files.join(progress, "name", "left").withColumn(
            "changed", F.col("length") != F.col("merged_length")
        )
        if (changed := pending.filter("changed").first()) is not None:
            raise ValueError(
                f"{changed['path']} has changed since it was merged. Deliver new lines as new files."
            )
        if not (
            pending := pending.filter(~F.col("since").eqNullSafe(date.max))
        ).isEmpty():
            self._merge_listed(pending, lines_path, clients, date.max)

    def _listing(self, batch_id: str) -> str:
        return f"{self.path}/merged-files/{batch_id}"

    def _merge_listed(
        self, files: DataFrame, lines_path: str, clients: DataFrame, until: date
    ) -> None:
        """Merge each file's lines invoiced after its ``since``. The manifest takes effect once its batch commits."""
        batch_id = f"{_FILE_BATCH_PREFIX}{len(self.activity.deliveries()) + 1}"
        manifest = files.select(
            "path", "name", "length", "since", F.lit(until).alias("until")
        )
        manifest = write_table(manifest, self._listing(batch_id))
        line_dfs = []
        read_options = (
            {}
            if StoragePath(self.spark, lines_path).is_file()
            else {"basePath": lines_path}
        )
        for since, paths in (
            manifest.groupBy("since").agg(F.collect_list("path")).collect()
        ):
            dataset = Ledger(
                self.spark.read.options(**read_options).parquet(
                    *map(glob_escaped, paths)
                ),
                clients,
            )
            dataset = dataset if since is None else dataset.after(since, "date_invoice")
            line_dfs.append(
                (
                    dataset
                    if until == date.max
                    else dataset.until(until, "date_invoice")
                ).lines
            )
        self.merge(reduce(DataFrame.unionByName, line_dfs), clients, batch_id)

    def _catch_up(self, clients: DataFrame) -> None:
        """Sync the profiles with the latest activity batch. They never lag by more than one batch."""
        batch_ids = self.activity.deliveries()
        if batch_ids[-1:] != self.profiles.deliveries()[-1:]:
            changed = self.activity.read_last_delivery()
            self.profiles.upsert(
                profile_from_activity(changed, clients, self.as_of, self.threshold),
                batch_ids[-1],
            )
