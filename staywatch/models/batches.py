"""Utilities for passing rows to tasks as NumPy arrays and aggregating the vectors that the tasks produce."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.operators.skew import get_shuffle_partitions

# Approximate number of time steps per network batch, which keeps their states within a few tens of megabytes.
CHUNK_STEPS = 15_000

# Maximum number of vectors per name summed at a single node of the aggregation tree.
FAN_IN = 64

BLOCK_KEYS = ["task", "block"]
PARTIAL_SCHEMA = "name string, part bigint, vector binary"

Value = TypeVar("Value")


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value whose size has already been checked, and return a getter for tasks to call.

    Uses cloudpickle because a plain broadcast would pickle the value's classes by reference, without their code.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def partition_into_blocks(rows: DataFrame, hash_col: Column, count: int) -> DataFrame:
    """Hash-partition rows into ``count`` blocks. Once cached, grouping by :data:`BLOCK_KEYS` needs no shuffle.

    Block assignment is independent of the cluster configuration, which only affects the number of blocks per task.
    """
    n_tasks = min(
        count,
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            get_shuffle_partitions(rows),
        ),
    )
    block = F.pmod(hash_col, F.lit(count))
    bucketed_df = rows.withColumns(
        {"task": (block % n_tasks).cast("int"), "block": block}
    )
    return bucketed_df.repartitionById(n_tasks, "task").sortWithinPartitions(
        *BLOCK_KEYS
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix with one row per array."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive slices of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def run_ends(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the last row in each run of equal ``keys``."""
    columns = [np.asarray(rows[key]) for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.append(np.flatnonzero(key_changed), len(rows) - 1)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    min_runs: int = 1,
    min_bytes: int = 0,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch a partition sorted by ``keys`` without splitting a run, yielding each chunk with its run lengths.

    Every chunk but the last has at least ``min_runs`` runs and is buffered until ``min_bytes`` of new data have arrived.
    """
    buffer = []
    n_rows = 0
    n_complete_runs = 0
    n_bytes = 0
    for batch in batches:
        last_row = [buffer[-1].slice(len(buffer[-1]) - 1)] if buffer else []
        n_complete_runs += (
            len(run_ends(pa.Table.from_batches([*last_row, batch]), keys)) - 1
        )
        buffer.append(batch)
        n_rows += len(batch)
        n_bytes += batch.nbytes
        if (
            n_rows >= CHUNK_STEPS
            and n_complete_runs >= min_runs
            and n_bytes >= min_bytes
        ):
            table = pa.Table.from_batches(buffer)
            *run_lengths, n_rows = np.diff(run_ends(table, keys), prepend=-1).tolist()
            buffer = table.slice(len(table) - n_rows).to_batches()
            n_complete_runs = 0
            n_bytes = 0
            yield table.slice(0, len(table) - n_rows), np.array(run_lengths)
    if n_rows:
        table = pa.Table.from_batches(buffer)
        yield table, np.diff(run_ends(table, keys), prepend=-1)


def to_partial_sums_batch(
    part: int, vectors: Mapping[str, np.ndarray | Sequence[float]]
) -> pa.RecordBatch:
    """Serialize one task's partial sums as input for :func:`tree_sum`."""
    serialized = [np.asarray(vector, float).tobytes() for vector in vectors.values()]
    return pa.record_batch(
        {"name": list(vectors), "part": [part] * len(serialized), "vector": serialized}
    )


def tree_sum(partials: DataFrame, n_parts: int) -> dict[str, np.ndarray]:
    """Sum the vectors by name across parts numbered below ``n_parts``. Shorter vectors are zero-padded.

    Uses tree aggregation ordered by part number, so each node sums at most :data:`FAN_IN` vectors per
    name and floating-point rounding does not depend on task completion order.
    """

    def merge_partials(group: pa.Table) -> pa.Table:
        return pa.table(
            to_partial_sums_batch(group["parent"][0].as_py(), _sum_in_order(group))
        )

    while n_parts > FAN_IN:
        grouped = partials.withColumn(
            "parent", F.floor(F.col("part") / FAN_IN)
        ).groupBy("name", "parent")
        partials = grouped.applyInArrow(merge_partials, PARTIAL_SCHEMA)
        n_parts = math.ceil(n_parts / FAN_IN)
    return _sum_in_order(partials.toArrow())


def padded_sum(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two vectors, zero-padding the shorter one."""
    shorter, longer = sorted([first, second], key=len)
    return np.concatenate([longer[: len(shorter)] + shorter, longer[len(shorter) :]])


def _sum_in_order(partials: pa.Table) -> dict[str, np.ndarray]:
    sums: dict[str, np.ndarray] = {}
    for row in partials.sort_by("part").to_pylist():
        sums[row["name"]] = padded_sum(
            sums.get(row["name"], np.zeros(0)), np.frombuffer(row["vector"])
        )
    return sums
