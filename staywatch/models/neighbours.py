"""Exact or approximate k-nearest-neighbour join that avoids a cross join.

Both sides are partitioned by feature-space cell (as in Lu et al., 2012): a query first searches its
home cell, which gives an upper bound on its neighbour distance, and then only the cells within that
radius. Cells are as large as a task can hold, so one shuffled query row covers many sub-cells. A task
keeps one cell's reference rows in memory at a time and streams the queries against them. For an exact
search over a small reference set, broadcasting it gives the same result faster.

Rows have a ``problem`` id and only match rows with the same id, so that all folds and parameter
settings of a cross-validation share one join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywatch.models.batches import lists, matrix, run_ends, broadcast_value
from staywatch.models.cells import SearchBlock, KDTreeCells, group_indices_by_key
from staywatch.operators.ranking import top_n_per_group
from staywatch.operators.skew import get_shuffle_partitions, join_group_summary
from staywatch.workspace import stage

# Maximum number of values (features, ids and labels) to broadcast: 32 MB.
BROADCAST_VALUES = 4_000_000

# Target maximum of reference values per cell, and maximum values from either side in one task.
CELL_VALUES = 8_000_000
GROUP_VALUES = 12_000_000

# Target maximum of rows per cell in an exact search. Narrow rows cost far more than their value count suggests.
CELL_ROWS = 200_000

# Rows that no split can separate may overfill a cell. Above this multiple of CELL_ROWS they are salted across tasks.
CELL_OVERFLOW_FACTOR = 1.5

# Maximum number of queries per task in a broadcast search.
QUERIES_PER_TASK = 100_000

# Sample size for fitting cell boundaries: rows per cell, and a cap on the total number of values.
SAMPLE_PER_CELL = 256
MAX_SAMPLE_VALUES = 16_000_000

_ROW_KEYS = ["problem", "row_id"]
_CELL_KEYS = ["problem", "cell"]
_GROUP_KEYS = [*_CELL_KEYS, "lane", "block"]
_SIDE_KEYS = [*_GROUP_KEYS, "asks"]
_NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<squared_distance: double, row_id: bigint, label: double>>"
)
_RESULT_COLUMNS = ["squared_distance", "overflow", "neighbour_id", "label"]


def nearest_neighbours(
    query_df: DataFrame, reference_df: DataFrame, k: int, probes: int | None = None
) -> DataFrame:
    """Replace each query's ``features`` with ``neighbours``: its ``k`` nearest reference rows, nearest first.

    Both inputs have ``row_id``, finite ``features`` and optionally ``problem``; ``reference_df`` also has
    ``target``, which becomes the neighbour's ``label``. Distance is Euclidean and ties are broken by the
    lower id. A squared distance that overflows a double is infinite, but still ordered correctly.

    With ``probes`` the search is approximate and uses the same algorithm regardless of input size: a query
    probes at most that many cells, and at most that many sub-cells in each.
    """
    if k < 1 or (probes is not None and probes < 1):
        raise ValueError(f"k and probes must be at least 1, got {k} and {probes}.")
    if "problem" not in reference_df.columns:
        query_df, reference_df = (
            df.withColumn("problem", F.lit(0)) for df in (query_df, reference_df)
        )
        return nearest_neighbours(query_df, reference_df, k, probes).drop("problem")

    reference_df = reference_df.select(
        *_ROW_KEYS, "features", F.col("target").cast("double")
    )
    n_queries, n_references, n_features = _get_input_sizes(query_df, reference_df)
    # Among duplicate points, only the k lowest ids can ever be neighbours. The hash speeds up the sort.
    hashed_df = reference_df.withColumn("hash", F.xxhash64("problem", "features"))
    reference_df = top_n_per_group(
        hashed_df, ["hash", "problem", "features"], ["row_id"], k, "copy"
    ).drop("hash", "copy")
    if not n_references or (
        probes is None and n_references * (n_features + 2) <= BROADCAST_VALUES
    ):
        return _search_broadcast(
            _repartition_queries(query_df, n_queries), reference_df, k
        )
    return _search_by_cell(query_df, reference_df, k, probes, n_features)


def _get_input_sizes(
    query_df: DataFrame, reference_df: DataFrame
) -> tuple[int, int, int]:
    """Return the query count, the reference row count and the number of features."""
    widths_df = query_df.select(F.lit(None).alias("width")).union(
        reference_df.select(F.size("features"))
    )
    return widths_df.agg(
        F.count_if(F.isnull("width")),
        F.count("width"),
        F.coalesce(F.max("width"), F.lit(0)),
    ).first()


def _repartition_queries(query_df: DataFrame, count: int) -> DataFrame:
    """Repartition queries by row count rather than byte size, since searching costs far more than reading a row."""
    min_tasks, max_tasks = (
        math.ceil(count / n_rows)
        for n_rows in (QUERIES_PER_TASK, SearchBlock.QUERIES_AT_ONCE)
    )
    n_tasks = max(
        1,
        min_tasks,
        min(max_tasks, query_df.sparkSession.sparkContext.defaultParallelism),
    )
    return query_df.repartition(n_tasks, "row_id").sortWithinPartitions("problem")


def _search_broadcast(
    query_df: DataFrame, reference_df: DataFrame, k: int
) -> DataFrame:
    get_blocks = broadcast_value(
        query_df.sparkSession,
        {
            problem: _block(rows)
            for problem, rows in _split_by_problem(reference_df.toArrow())
        },
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_problem = get_blocks()
        for batch in batches:
            for problem, queries in _split_by_problem(batch):
                query_idx, sq_distances, _, ids, labels = _search_block(
                    blocks_by_problem.get(problem), queries, k, None
                )
                neighbours = pa.StructArray.from_arrays(
                    [sq_distances, ids, labels], ["squared_distance", "row_id", "label"]
                )
                neighbours = lists(
                    neighbours, np.bincount(query_idx, minlength=len(queries))
                )
                yield queries.drop_columns("features").append_column(
                    "neighbours", neighbours
                )

    schema = StructType(
        [*query_df.drop("features").schema, *StructType.fromDDL(_NEIGHBOURS_SCHEMA)]
    )
    return query_df.mapInArrow(search_partition, schema)


def _search_by_cell(
    query_df: DataFrame,
    reference_df: DataFrame,
    k: int,
    probes: int | None,
    n_features: int,
) -> DataFrame:
    reference_df = stage(reference_df, "known")
    rows_per_cell = min(
        CELL_VALUES / n_features, CELL_ROWS if probes is None else math.inf
    )
    get_cells = broadcast_value(
        query_df.sparkSession, _fit_cells(reference_df, n_features, rows_per_cell)
    )
    reference_cells_df = stage(_assign_cells(reference_df, get_cells), "known-cells")

    def find_candidates(points_df: DataFrame) -> DataFrame:
        return _search_cells(
            points_df,
            reference_cells_df,
            get_cells,
            k,
            probes,
            max(GROUP_VALUES // n_features, 1),
        )

    points_df = query_df.select(*_ROW_KEYS, "features")
    home_matches_df = stage(
        top_n_per_group(
            find_candidates(points_df), _ROW_KEYS, _RESULT_COLUMNS, k, "rank"
        ),
        "neighbours",
    )
    radii_df = home_matches_df.filter(F.col("rank") == k).select(
        *_ROW_KEYS, F.sqrt("squared_distance").alias("radius")
    )
    nearby_matches_df = find_candidates(
        stage(
            points_df.join(radii_df, _ROW_KEYS, "left").fillna(math.inf, "radius"),
            "radii",
        )
    )

    top_k_df = top_n_per_group(
        home_matches_df.drop("rank").union(nearby_matches_df),
        _ROW_KEYS,
        _RESULT_COLUMNS,
        k,
        "rank",
    )
    neighbour = F.struct(
        "squared_distance", F.col("neighbour_id").alias("row_id"), "label"
    ).alias("neighbour")
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("rank", neighbour)))[
        "neighbour"
    ]
    neighbours_df = top_k_df.groupBy(*_ROW_KEYS).agg(
        sorted_neighbours.alias("neighbours")
    )
    result_df = query_df.drop("features").join(neighbours_df, _ROW_KEYS, "left")
    return result_df.withColumn("neighbours", F.coalesce("neighbours", F.array()))


def _fit_cells(
    reference_df: DataFrame, n_features: int, rows_per_cell: float
) -> dict[int, KDTreeCells]:
    """Fit cell boundaries on a size-limited sample. In an exact search they only affect load balancing."""
    row_counts = dict(reference_df.groupBy("problem").count().collect())
    max_sample_rows = MAX_SAMPLE_VALUES // n_features
    fraction = min(
        SAMPLE_PER_CELL / rows_per_cell, max_sample_rows / 2 / sum(row_counts.values())
    )
    sampled_df = reference_df.filter(
        F.pmod(F.xxhash64("row_id"), F.lit(2**40)) < fraction * 2**40
    )
    sample = (
        sampled_df.select(*_ROW_KEYS, "features")
        .limit(max_sample_rows)
        .toArrow()
        .sort_by("row_id")
    )
    return {
        problem: KDTreeCells(
            matrix(rows["features"]),
            min(row_counts[problem] / rows_per_cell, len(rows) / 8),
        )
        for problem, rows in _split_by_problem(sample)
    }


def _iter_cell_assignments(
    batches: Iterable[pa.RecordBatch],
    cells_by_problem: dict[int, KDTreeCells],
    probes: int | None,
) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Yield ``(rows, cell, indices)`` for each row's home cell or, given a ``radius``, every other cell within it."""
    for batch in batches:
        for problem, rows in _split_by_problem(batch):
            points = matrix(rows["features"])
            tree = cells_by_problem.get(problem) or KDTreeCells(points, 1)
            home_cells = tree.home(points)
            if "radius" not in rows.column_names:
                yield from (
                    (rows, cell, indices)
                    for cell, indices in group_indices_by_key(home_cells).items()
                )
                continue
            for cell, in_radius in tree.within(
                points, rows["radius"].to_numpy(), probes
            ):
                if len(indices := in_radius[home_cells[in_radius] != cell]):
                    yield rows, cell, indices


def _assign_cells(
    rows: DataFrame,
    get_cells: Callable[[], dict[int, KDTreeCells]],
    probes: int | None = None,
) -> DataFrame:
    """Return one copy of each row for every ``cell`` it is assigned to."""

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cell, indices in _iter_cell_assignments(
            batches, get_cells(), probes
        ):
            yield batch.take(indices).append_column(
                "cell", pa.array(np.full(len(indices), cell))
            )

    return rows.mapInArrow(
        assign_partition, StructType([*rows.schema, *StructType.fromDDL("cell bigint")])
    )


def _search_cells(
    points_df: DataFrame,
    reference_cells_df: DataFrame,
    get_cells: Callable[[], dict[int, KDTreeCells]],
    k: int,
    probes: int | None,
    rows: int,
) -> DataFrame:
    """Return the nearest candidates in each cell for the queries assigned to it.

    A cell with more than ``rows`` rows on either side is salted across tasks, as is an overfilled cell in
    an exact search. Query assignments are counted in a separate pass to avoid materialising them.
    """

    def count_assignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch, cell, indices in _iter_cell_assignments(
            batches, get_cells(), probes
        ):
            counts[batch["problem"][0].as_py(), cell] += len(indices)
        if counts:
            problems, cell_ids = zip(*counts)
            yield pa.record_batch(
                {
                    "problem": pa.array(problems, pa.int32()),
                    "cell": cell_ids,
                    "n": [*counts.values()],
                }
            )

    counts_by_cell = points_df.mapInArrow(
        count_assignments, "problem int, cell bigint, n bigint"
    ).groupBy(*_CELL_KEYS)
    query_buckets_df = counts_by_cell.agg(
        F.ceil(F.sum("n") / rows).cast("int").alias("lane")
    )
    max_block_rows = (
        min(rows, CELL_OVERFLOW_FACTOR * CELL_ROWS) if probes is None else rows
    )
    reference_buckets_df = reference_cells_df.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / max_block_rows).cast("int").alias("block")
    )
    bucket_counts_df = stage(
        query_buckets_df.join(reference_buckets_df, _CELL_KEYS), "cell-sizes"
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, is_query: int
    ) -> DataFrame:
        df = join_group_summary(df, bucket_counts_df, _CELL_KEYS).withColumn(
            salt_col, F.pmod(F.hash("row_id"), F.col(salt_col))
        )
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        ).withColumn("asks", F.lit(is_query))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_cache = {}
        for (*group_key, is_query), chunks in _stream_group_sides(batches):
            if not is_query:
                block_cache.clear()
                block_cache[tuple(group_key)] = _block(pa.Table.from_batches(chunks))
                continue
            for queries in chunks:
                query_idx, *result_arrays = _search_block(
                    block_cache.get(tuple(group_key)), queries, k, probes
                )
                yield pa.record_batch(
                    [
                        *queries.select(_ROW_KEYS).take(query_idx).columns,
                        *result_arrays,
                    ],
                    names=[*_ROW_KEYS, *_RESULT_COLUMNS],
                )

    salted_query_df = salt_and_replicate(
        _assign_cells(points_df, get_cells, probes), "lane", "block", is_query=1
    )
    combined_df = salt_and_replicate(
        reference_cells_df, "block", "lane", is_query=0
    ).unionByName(salted_query_df, allowMissingColumns=True)
    schema = "problem int, row_id bigint, squared_distance double, overflow double, neighbour_id bigint, label double"
    # Assign cells to partitions round-robin. There may be few cells, and hashing would put several in one partition.
    partition_id = F.pmod(
        F.hash("problem", "lane", "block") + F.col("cell"),
        F.lit(get_shuffle_partitions(combined_df)),
    ).cast("int")
    return (
        combined_df.repartitionById(get_shuffle_partitions(combined_df), partition_id)
        .sortWithinPartitions(*_SIDE_KEYS)
        .mapInArrow(search_partition, schema)
    )


def _stream_group_sides(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Stream each group's reference rows and then its queries, in chunks no larger than a batch."""
    chunks = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise([0, *(run_ends(batch, _SIDE_KEYS) + 1)])
    )
    return groupby(chunks, lambda chunk: [chunk[key][0].as_py() for key in _SIDE_KEYS])


def _split_by_problem(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for problem, indices in group_indices_by_key(rows["problem"].to_numpy()).items():
        yield problem, rows.take(indices)


def _block(rows: pa.Table) -> SearchBlock:
    rows = rows.select(["row_id", "features", "target"]).sort_by("row_id")
    return SearchBlock(
        matrix(rows["features"]), rows["row_id"].to_numpy(), rows["target"].to_numpy()
    )


def _search_block(
    block: SearchBlock | None,
    queries: pa.Table | pa.RecordBatch,
    k: int,
    probes: int | None,
) -> tuple[np.ndarray, ...]:
    """Return each match's index into ``queries``, followed by the arrays for :data:`_RESULT_COLUMNS`."""
    if block is None:
        return (
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(0),
            np.zeros(0, np.int64),
            np.zeros(0),
        )
    radius = (
        queries["radius"].to_numpy()
        if "radius" in queries.column_names
        else np.full(len(queries), np.inf)
    )
    query_idx, neighbour_idx, sq_distances, overflow = block.nearest(
        matrix(queries["features"]), k, radius, probes
    )
    return (
        query_idx,
        sq_distances,
        overflow,
        block.ids[neighbour_idx],
        block.labels[neighbour_idx],
    )
