"""Integer tables that are shuffled as compressed blocks.

One Spark row per n-gram would cost tens of bytes and a microsecond. Sorted by key and split into
byte planes, the same rows take about four bytes each, and Spark shuffles one block per task and shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.llm.arrays import run_starts, stream_groups
from staywatch.models.batches import FAN_IN

# Approximate number of rows a task buffers before sorting and aggregating them.
ROWS_AT_ONCE = 1 << 20

BLOCK_SCHEMA = "shard int, block binary"

Columns = tuple[np.ndarray, ...]


def pack_block(*arrays: np.ndarray) -> bytes:
    """Compress 64-bit integer columns into one block, omitting high bytes that are zero throughout a column."""
    columns = [np.ascontiguousarray(array, "<i8").view("<u8") for array in arrays]
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        len(arrays[0]) * sum(widths)
    )
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_block(block: bytes) -> Columns:
    """Decompress a block written by :func:`pack_block` into its original columns."""
    widths = block[1 : block[0] + 1]
    planes = iter(
        np.frombuffer(zstandard.decompress(block[len(widths) + 1 :]), np.uint8).reshape(
            sum(widths), -1
        )
    )
    columns = []
    for width in widths:
        columns.append(next(planes).astype("<i8"))
        for byte_index in range(1, width):
            columns[-1].view(np.uint8)[byte_index::8] = next(planes)
    return tuple(columns)


def encode_row_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row as one order-preserving integer key. Columns too wide to fit are replaced by their dense ranks."""

    def bit_width(values: np.ndarray) -> int:
        return int(values.view(np.uint64).max(initial=0)).bit_length()

    keys = columns[0]
    for column in columns[1:]:
        if bit_width(keys) + bit_width(column) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if bit_width(keys) + bit_width(column) > 63:
            column = np.unique(column, return_inverse=True)[1]
        keys = keys << bit_width(column) | column
    return keys


def count_distinct_rows(*columns: np.ndarray) -> Columns:
    """Return the distinct rows in sorted order, with their counts as the last column."""
    keys = encode_row_keys(*columns)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return *(column[order[starts]] for column in columns), np.diff(
        starts, append=len(keys)
    )


def merge_counts(*tables: Columns) -> Columns:
    """Merge tables whose last column is a count into one sorted table, summing the counts of equal keys."""
    *columns, counts = map(np.concatenate, zip(*tables))
    keys = encode_row_keys(*columns)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return *(column[order[starts]] for column in columns), np.add.reduceat(
        counts[order], starts
    )


def coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate consecutive chunks of columns until they reach :data:`ROWS_AT_ONCE` rows."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= ROWS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_rows = [], 0
    if n_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def split_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Yield each zero-based shard id with its rows, preserving row order."""
    # Downcast because NumPy uses radix sort for integers of up to 16 bits, which is several times faster.
    order = np.argsort(
        shards.astype(np.min_scalar_type(int(shards.max(initial=0)))), kind="stable"
    )
    for start, stop in pairwise([*run_starts(shards[order]), len(order)]):
        yield int(shards[order[start]]), tuple(
            column[order[start:stop]] for column in columns
        )


def to_block_row(shard: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into a single-row batch with :data:`BLOCK_SCHEMA`."""
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "block": [pack_block(*columns)]}
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the unpacked columns of each block in batches with :data:`BLOCK_SCHEMA`."""
    return (
        unpack_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def reshard_blocks(
    blocks: DataFrame, transform: Callable[..., Iterable[tuple[int, Columns]]]
) -> DataFrame:
    """Flat-map each block to new blocks. ``transform`` takes its columns and yields ``(shard, columns)`` pairs."""

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_block_row(shard, *output)
            for columns in iter_blocks(batches)
            for shard, output in transform(*columns)
        )

    return blocks.mapInArrow(apply_transform, BLOCK_SCHEMA)


def sum_counts_by_shard(blocks: DataFrame, shards: int) -> DataFrame:
    """Aggregate blocks of keys and counts into one block per shard, with its ``total`` count."""

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in stream_groups(batches, "shard"):
            merged = None
            for chunk in coalesce_chunks(iter_blocks(shard_batches)):
                merged = merge_counts(merged, chunk) if merged else merge_counts(chunk)
            if merged:
                yield to_block_row(shard, *merged).append_column(
                    "total", pa.array([merged[-1].sum()])
                )

    return blocks.repartitionById(max(shards, 1), "shard").mapInArrow(
        merge_blocks, f"{BLOCK_SCHEMA}, total bigint"
    )


def collect_totals(
    blocks: DataFrame, shards: int, blocks_each: int
) -> dict[int, Columns]:
    """Sum the counts by key, from up to ``blocks_each`` blocks per shard, and collect them to the driver.

    Intended for a few ``shards`` with bounded key cardinality. Uses tree aggregation, so a task reads
    about :data:`FAN_IN` blocks regardless of how many there are.
    """
    while blocks_each > FAN_IN:
        blocks_each = math.ceil(blocks_each / FAN_IN)
        salted_shard = F.col("shard") + shards * F.pmod(
            F.hash("block"), F.lit(blocks_each)
        )
        partial_sums = sum_counts_by_shard(
            blocks.withColumn("shard", salted_shard), shards * blocks_each
        )
        blocks = partial_sums.select((F.col("shard") % shards).alias("shard"), "block")
    return {
        row["shard"]: unpack_block(row["block"])
        for row in sum_counts_by_shard(blocks, shards).collect()
    }
