"""Approximate nearest neighbour search by inner product over the posting lists of a vector index.

A query probes the lists whose centroid distance is within a given ratio of that of its nearest few centroids.
The lists are concatenated and split into equal-sized shards, so a skewed list is spread across several tasks
and is still scanned in full. Each query is sent once to every shard that it needs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.llm.arrays import concat_ranges, run_starts
from staywatch.llm.centroid_graph import (
    MAX_MATRIX_CELLS,
    CentroidGraph,
    cosine_to_euclidean,
    local_scale,
)
from staywatch.llm.packed_counts import split_by_shard
from staywatch.llm.shards import process_shard_requests
from staywatch.llm.vector_index import (
    GRAPH_SEARCH_BATCH_SIZE,
    SphereProjection,
    VectorIndex,
    filter_valid_vectors,
)
from staywatch.models.batches import lists, broadcast_value
from staywatch.operators.ranking import top_n_per_group
from staywatch.operators.skew import get_shuffle_partitions
from staywatch.sources.files import create_small_df

log = logging.getLogger(__name__)

# Maximum scalar values and minimum vectors per shard. The maximum takes precedence.
SHARD_NUMBERS, LEAST_SHARD_ROWS = 1 << 22, 1_024

# Number of expected queries to a shard for each additional lane (shard replica).
QUERIES_PER_LANE = 100_000

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    trial_queries: int = 256,
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding its own id: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The distance ratio is tuned to reach ``recall`` against brute-force results on a hash-based sample of
    up to ``trial_queries`` queries. Scores are double-precision inner products of the original vectors, with
    ties broken by the smaller id. A query gets fewer than ``k`` matches only if the index has no more.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the highest
    score. Other columns are ignored, and either the index or the queries may be empty.
    """
    spark = queries.sparkSession
    queries_df = filter_valid_vectors(queries, vector)
    sample = (
        queries_df.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(trial_queries)
        .toArrow()
    )
    if index is None or not len(sample):
        return create_small_df(
            spark, [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    sphere = index.sphere
    n_postings = int(index.sizes.sum())
    rows_per_partition = max(
        math.ceil(n_postings / get_shuffle_partitions(queries)), LEAST_SHARD_ROWS
    )
    shard_rows = min(rows_per_partition, math.ceil(SHARD_NUMBERS / sphere.width))
    ratio = _tune_distance_ratio(index, sample, k, recall)
    router = _QueryRouter(
        sphere, index.graph, index.sizes, index.residents, shard_rows, ratio, k
    )
    get_router = broadcast_value(spark, router)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route = get_router().visits
        return (
            route(batch[start : start + GRAPH_SEARCH_BATCH_SIZE])
            for batch in batches
            for start in range(0, len(batch), GRAPH_SEARCH_BATCH_SIZE)
        )

    def search_shard(
        shard_table: pa.Table, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        postings = _PostingLists(
            shard_table["vec_id"].to_numpy(),
            sphere.matrix(shard_table["vector"]),
            shard_table["list"].to_numpy(),
            k,
        )
        for batch in requests:
            ids = batch["vec_id"].to_numpy()
            probe_lists = batch["lists"]
            probe_rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(probe_lists)
            )
            vectors = sphere.matrix(batch["vector"])
            rows, posting_idx, scores = postings.best(
                ids, vectors, probe_rows, probe_lists.flatten().to_numpy()
            )
            yield pa.record_batch(
                {
                    "query_id": ids[rows],
                    "vec_id": postings.ids[posting_idx],
                    "score": scores,
                }
            )

    requests_per_shard = np.bincount(
        router.visits(sample)["shard"], minlength=math.ceil(n_postings / shard_rows)
    )
    lanes_per_shard = dict(
        enumerate(
            (
                requests_per_shard
                * queries_df.count()
                // (len(sample) * QUERIES_PER_LANE)
                + 1
            ).tolist()
        )
    )
    list_size, list_start = (
        nested_literal(values.tolist(), "array<bigint>")[F.col("list")]
        for values in (index.sizes, router.starts)
    )
    shard = F.floor(
        (list_start + F.pmod(F.xxhash64("vec_id", "vector"), list_size)) / shard_rows
    ).cast("int")
    postings_df = index.entries.select(
        "vec_id", "vector", F.explode("lists").alias("list")
    ).withColumn("shard", shard)
    request_schema = f"{queries_df.schema.toDDL()}, shard int, lists array<int>"
    requests_df = queries_df.mapInArrow(route_queries, request_schema).withColumn(
        "ticket", F.xxhash64("vec_id")
    )
    grouped_matches = process_shard_requests(
        postings_df, requests_df, lanes_per_shard, search_shard, _RESULT_SCHEMA
    ).groupBy("query_id", "vec_id")
    return _rank_top_k(grouped_matches.agg(F.max("score").alias("score")), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _tune_distance_ratio(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> float:
    """Estimate the smallest distance ratio at which the sample queries reach the target recall."""
    sphere, graph = index.sphere, index.graph
    sample_ids = sample["vec_id"].to_numpy()
    sample_vectors = sphere.matrix(sample["vector"])
    get_sample = broadcast_value(
        index.entries.sparkSession, (sample_ids, sample_vectors)
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, vectors = get_sample()
        for batch in batches:
            postings = _PostingLists(
                batch["vec_id"].to_numpy(),
                sphere.matrix(batch["vector"]),
                np.zeros(len(batch)),
                k,
            )
            rows, posting_idx, scores = postings.best(
                ids, vectors, np.arange(len(ids)), np.zeros(len(ids))
            )
            match_lists = batch["lists"].take(posting_idx)
            yield pa.record_batch(
                {
                    "query_id": rows,
                    "vec_id": postings.ids[posting_idx],
                    "score": scores,
                    "lists": match_lists,
                }
            )

    scored_df = index.entries.mapInArrow(
        brute_force_search, f"{_RESULT_SCHEMA}, lists array<int>"
    )
    ground_truth = _rank_top_k(scored_df, k).select("query_id", "lists").collect()
    if not ground_truth:
        return 1.0
    points = sphere.asked(sample_vectors)
    distances = cosine_to_euclidean(points @ graph.centroids.T)
    ratios = distances / local_scale(distances)[:, None]
    ratio = (
        float(
            np.quantile(
                [ratios[row, list_ids].min() for row, list_ids in ground_truth],
                recall,
                method="higher",
            )
        )
        * 1.0001
    )
    # Graph search can miss a centroid within the ratio, so measure recall on the actual search results.
    while True:
        probe_mask = graph.within(points, ratio)
        measured_recall = np.mean(
            [probe_mask[row, list_ids].any() for row, list_ids in ground_truth]
        )
        if measured_recall >= recall:
            log.info(
                "Distance ratio %.3f: trial recall %.3f, %.1f%% of lists read.",
                ratio,
                measured_recall,
                100 * probe_mask.mean(),
            )
            return ratio
        ratio += max(0.05 * (ratio - 1), 0.002)


@dataclass(frozen=True)
class _QueryRouter:
    """Selects the posting lists to probe for each query and maps them to shards."""

    sphere: SphereProjection
    graph: CentroidGraph
    sizes: np.ndarray
    residents: np.ndarray
    shard_rows: int
    ratio: float
    k: int

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def visits(self, queries: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
        """Return one row per query and target ``shard``, with the ``lists`` to probe in that shard."""
        points = self.sphere.asked(self.sphere.matrix(queries["vector"]))
        probe_mask = self.graph.within(points, self.ratio)
        for row in np.flatnonzero(probe_mask @ self.residents <= self.k):
            order = np.argsort(-(self.graph.centroids @ points[row]), kind="stable")
            probe_mask[
                row,
                order[
                    : np.searchsorted(np.cumsum(self.residents[order]), self.k + 1) + 1
                ],
            ] = True
        rows, list_ids = np.nonzero(probe_mask & (self.sizes > 0))
        first_shard = self.starts // self.shard_rows
        last_shard = (self.starts + self.sizes - 1) // self.shard_rows
        shard_spans = (last_shard - first_shard + 1)[list_ids]
        n_shards = last_shard.max() + 1
        request_keys = np.repeat(rows, shard_spans) * n_shards + concat_ranges(
            first_shard[list_ids], shard_spans
        )
        starts = run_starts(request_keys)
        probe_lists = lists(
            np.repeat(list_ids, shard_spans).astype(np.int32),
            np.diff(starts, append=len(request_keys)),
        )
        shards = pa.array(request_keys[starts] % n_shards, pa.int32())
        return (
            queries.take(request_keys[starts] // n_shards)
            .append_column("shard", shards)
            .append_column("lists", probe_lists)
        )


class _PostingLists:
    """Vectors grouped by posting list and searched by matrix multiplication."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, list_ids: np.ndarray, k: int
    ) -> None:
        self.ids = ids
        self.vectors = np.ascontiguousarray(vectors)
        self.k = k
        self.largest = np.abs(vectors).max(axis=1)
        # Among duplicate vectors in a list, only the k + 1 smallest ids can appear in any query's top k.
        _, vector_codes = np.unique(
            self.vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
        )
        candidate_idx = _top_k_per_group(
            list_ids.astype(np.int64) * len(ids) + vector_codes,
            ids,
            np.zeros(len(ids)),
            k + 1,
        )
        self.members = {
            list_id: indices
            for list_id, (indices,) in split_by_shard(
                list_ids[candidate_idx], candidate_idx
            )
        }

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        probe_rows: np.ndarray,
        list_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top k per query as (query row, posting, score). Query ``probe_rows[i]`` probes ``list_ids[i]``."""
        # Matrix product rounding varies by position, so use it only to select candidates, with an error margin.
        error_scale = (
            np.abs(queries).sum(axis=1) * queries.shape[1] * np.finfo(float).eps
        )
        lower_bounds = np.full(len(queries), -np.inf)
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for list_id, (query_rows,) in split_by_shard(list_ids, probe_rows):
            if (members := self.members.get(list_id)) is None:
                continue
            vectors = self.vectors[members].T
            cutoff_idx = len(set(self.ids[members].tolist())) - self.k - 1
            for rows in np.array_split(
                query_rows, len(query_rows) * len(members) // MAX_MATRIX_CELLS + 1
            ):
                scores = queries[rows] @ vectors
                margin = error_scale[rows] * self.largest[members].max()
                if cutoff_idx >= 0:
                    lower_bounds[rows] = np.maximum(
                        lower_bounds[rows],
                        np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx]
                        - margin,
                    )
                i, j = np.nonzero(scores >= (lower_bounds[rows] - margin)[:, None])
                candidates.append((rows[i], members[j], scores[i, j] + margin[i]))
        rows, posting_idx, upper_bounds = map(np.concatenate, zip(*candidates))
        is_candidate = (upper_bounds >= lower_bounds[rows]) & (
            self.ids[posting_idx] != query_ids[rows]
        )
        rows = rows[is_candidate]
        posting_idx = posting_idx[is_candidate]
        scores = np.zeros(len(rows))
        for query_component, posting_component in zip(queries.T, self.vectors.T):
            scores += query_component[rows] * posting_component[posting_idx]
        top_idx = _top_k_per_group(rows, self.ids[posting_idx], scores, self.k)
        return rows[top_idx], posting_idx[top_idx], scores[top_idx]


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` highest-scoring distinct ids per group, breaking ties by the smaller id."""
    order = np.lexsort((-scores, ids, groups))
    order = order[np.union1d(run_starts(groups[order]), run_starts(ids[order]))]
    order = order[np.lexsort((-scores[order], groups[order]))]
    return order[
        concat_ranges(0, np.diff(run_starts(groups[order]), append=len(order))) < count
    ]
