"""A vector index with balanced posting lists, based on Chen et al., "SPANN", 2021.

Each vector is assigned to the list of its nearest centroid, and vectors near a boundary are replicated
to the adjacent lists. An extra coordinate projects all vectors onto a sphere, which reduces maximum inner
product search to nearest neighbour search (Bachrach et al., 2014), so vectors need not be normalized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.parsing import named
from staywatch.functions.vectors import all_finite
from staywatch.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    l2_normalize,
)
from staywatch.models.batches import lists, broadcast_value
from staywatch.workspace import stage

# Number of vectors per batch when searching the centroid graph.
GRAPH_SEARCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors with ``width`` dimensions and a norm of at most ``radius`` onto the unit sphere."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert to a float64 matrix, zero-padded or truncated to ``width``. Extra components cannot affect scores."""
        lengths = pc.list_value_length(vectors).to_numpy()
        values = np.zeros((len(vectors), max(self.width, lengths.max(initial=0))))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return values[:, : self.width]

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        ).astype(np.float32)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.maximum(
            np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        return np.pad(l2_normalize(scaled), ((0, 0), (0, 1))).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """A posting list index. ``entries`` holds ``vec_id``, ``vector`` and the assigned ``lists``, nearest first.

    ``sizes`` is the entry count per list. ``residents`` counts, per list, the distinct ids whose nearest list it is.
    """

    entries: DataFrame
    sphere: SphereProjection
    graph: CentroidGraph
    sizes: np.ndarray
    residents: np.ndarray


def filter_valid_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    vector_col = F.col("vector")
    vectors_df = df.select(
        F.col("vec_id").cast("long"), named(vector).alias("vector")
    ).dropna(subset="vec_id")
    return vectors_df.filter(
        all_finite(vector_col)
        & ((F.array_max(vector_col) != 0) | (F.array_min(vector_col) != 0))
    )


def build_index(
    df: DataFrame,
    list_size: int = 32,
    max_lists: int = 16_384,
    max_sample_numbers: int = 1 << 24,
    replicas: int = 4,
    boundary_ratio: float = 1.2,
    seed: int = 0,
    vector: str = "embedding",
) -> VectorIndex | None:
    """Build an index over all valid vectors, or return ``None`` if there are none.

    Creates one list per ``list_size`` vectors, up to ``max_lists``. Centroids are fitted on a seeded sample
    of at most ``max_sample_numbers`` scalar values. Each vector is assigned to up to ``replicas`` lists
    whose centroid is within ``boundary_ratio`` times the distance to the nearest centroid.
    """
    vectors_df = filter_valid_vectors(df, vector)
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    n_vectors, width, radius = vectors_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if not n_vectors:
        return None
    sphere = SphereProjection(width, radius)
    sample_size = max(max_sample_numbers // width, 1)
    hashed_df = vectors_df.select(
        "vector",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id", "vector"), 1).alias(
            "draw"
        ),
    )
    fraction = (1.25 * sample_size + 32) / hashed_df.agg(
        F.approx_count_distinct("draw")
    ).first()[0]
    sample = (
        hashed_df.filter(F.col("draw") / 2.0**63 <= fraction)
        .distinct()
        .toArrow()
        .sort_by("draw")[:sample_size]
    )
    points = sphere.stored(sphere.matrix(sample["vector"]))
    graph = CentroidGraph(
        fit_balanced_centroids(
            points, min(math.ceil(n_vectors / list_size), max_lists, len(points)), seed
        )
    )
    get_graph = broadcast_value(df.sparkSession, graph)

    def assign_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_graph = get_graph()
        for batch in batches:
            for start in range(0, len(batch), GRAPH_SEARCH_BATCH_SIZE):
                beam, distances = local_graph.nearest(
                    sphere.stored(
                        sphere.matrix(batch[start : start + GRAPH_SEARCH_BATCH_SIZE])
                    )
                )
                is_assigned = (
                    distances <= distances[:, :1] * max(boundary_ratio, 1.0)
                )[:, :replicas]
                yield lists(
                    beam[:, :replicas][is_assigned].astype(np.int32),
                    is_assigned.sum(axis=1),
                )

    entries_df = stage(
        vectors_df.withColumn(
            "lists", F.arrow_udf(assign_lists, "array<int>")("vector")
        ),
        "vector-index",
    )
    postings_df = entries_df.select(
        "vec_id", F.posexplode("lists").alias("choice", "list")
    )
    count_exprs = [
        F.count("*"),
        F.count_distinct(F.when(F.col("choice") == 0, F.col("vec_id"))),
    ]
    list_counts = np.zeros((2, len(graph.centroids)), np.int64)
    for list_id, *counts in postings_df.groupBy("list").agg(*count_exprs).collect():
        list_counts[:, list_id] = counts
    return VectorIndex(entries_df, sphere, graph, *list_counts)
