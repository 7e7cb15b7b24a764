"""Atomic, idempotent upserts into a Parquet table that stays readable if a job is interrupted."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.sources.files import StoragePath, write_table


class _BatchDir(NamedTuple):
    """The directory for one batch, containing either its changes or a full snapshot of the table."""

    version: int
    kind: str
    delivery: str

    @classmethod
    def parse(cls, name: str) -> _BatchDir:
        version, kind, batch_id = name.split("-", 2)
        return cls(int(version), kind, batch_id)

    @property
    def name(self) -> str:
        return f"{self.version:09d}-{self.kind}-{self.delivery}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as one versioned directory per batch.

    An upsert writes only its own rows and becomes visible once its commit marker exists. Readers
    take the latest row per key. Every ``snapshot_every`` batches a full snapshot is written
    instead. Directories older than the snapshot are never read again, and may be archived once
    their batches can no longer be replayed. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 20

    def deliveries(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [batch_dir.delivery for batch_dir in self._folders()]

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert ``df``, which must have unique keys. Does nothing if ``batch_id`` is already committed."""
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(
                f"A delivery's name holds only letters, digits, '_', '.' and '-', got {batch_id!r}."
            )
        batch_dirs = self._folders()
        if batch_id in (batch_dir.delivery for batch_dir in batch_dirs):
            return
        version = batch_dirs[-1].version + 1 if batch_dirs else 1
        kind = "changes"
        versioned_df = df.withColumns(
            {"_inserted": F.lit(version), "_updated": F.lit(version)}
        )
        if len(active_dirs := _dirs_since_snapshot(batch_dirs)) >= self.snapshot_every:
            versioned_df = self._newest(
                self._scan(active_dirs).unionByName(versioned_df)
            )
            kind = "snapshot"
        target_path = f"{self.path}/{_BatchDir(version, kind, batch_id).name}"
        write_table(versioned_df, target_path)
        StoragePath(self.spark, target_path).mark_finished()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_changes().drop("change")

    def read_changes(self) -> DataFrame:
        """Return the latest rows with the ``change`` made by the last batch: inserted, updated or kept."""
        active_dirs = _dirs_since_snapshot(self._folders())
        latest_df = (
            self._scan(active_dirs)
            if len(active_dirs) == 1
            else self._newest(self._scan(active_dirs))
        )
        change_type = (
            F.when(F.col("_inserted") == active_dirs[-1].version, "inserted")
            .when(F.col("_updated") == active_dirs[-1].version, "updated")
            .otherwise("kept")
        )
        return latest_df.withColumn("change", change_type).drop("_inserted", "_updated")

    def read_last_delivery(self) -> DataFrame:
        """Return the rows upserted by the last batch, scanning only its directory."""
        last_dirs = self._folders()[-1:]
        return (
            self._scan(last_dirs)
            .filter(F.col("_updated") == last_dirs[0].version)
            .drop("_inserted", "_updated")
        )

    def _folders(self) -> list[_BatchDir]:
        return [
            _BatchDir.parse(name)
            for name in StoragePath(self.spark, self.path).finished_folders()
        ]

    def _scan(self, batch_dirs: list[_BatchDir]) -> DataFrame:
        if not batch_dirs:
            raise FileNotFoundError(f"No finished delivery under {self.path}.")
        return self.spark.read.parquet(
            *[f"{self.path}/{batch_dir.name}" for batch_dir in batch_dirs]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "_inserted")
        ]
        latest_values = [
            F.max_by(name, "_updated").alias(name) for name in value_columns
        ]
        return (
            df.groupBy(*self.keys)
            .agg(F.min("_inserted").alias("_inserted"), *latest_values)
            .select(*df.columns)
        )


def _dirs_since_snapshot(batch_dirs: list[_BatchDir]) -> list[_BatchDir]:
    snapshot_indices = [
        index
        for index, batch_dir in enumerate(batch_dirs)
        if batch_dir.kind == "snapshot"
    ]
    return batch_dirs[max(snapshot_indices, default=0) :]
