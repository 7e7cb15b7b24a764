"""Tests for vector search, validated against brute-force inner product search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from staywatch.llm import jobs, vector_search
from staywatch.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    l2_normalize,
)
from staywatch.llm.vector_index import build_index
from staywatch.llm.vector_search import nearest_neighbours
from staywatch.sources.files import create_small_df
from tests.llm.made_up import add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_id, k):
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    return [
        (int(i), float(scores[i]))
        for i in np.argsort(-scores, kind="stable")
        if i != query_id
    ][:k]


def group_by_query(neighbours_df):
    hits_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


def recall(hits_by_query, vectors, k):
    assert all(
        len(hits) == k and hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        for hits in hits_by_query.values()
    )
    return np.mean(
        [
            len(set(hits) & set(brute_force_top_k(vectors, query_id, k))) / k
            for query_id, hits in hits_by_query.items()
        ]
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 12))[np.minimum(rng.integers(0, 45, 12_000), 29)]
    points = l2_normalize(centres + 0.3 * rng.normal(size=centres.shape)).astype(
        np.float32
    )
    graph = CentroidGraph(fit_balanced_centroids(points, 200, seed=0))
    assignments = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(assignments).max() <= 2 * 60
    assert (
        np.mean(graph.nearest(points[:1_000])[0][:, 0] == assignments[:1_000]) >= 0.98
    )
    assert (
        graph.within(points[:200], 1.3).mean() < 0.1
        and graph.within(points[:5], 1e4).all()
    )


@pytest.mark.parametrize("spread", [0.0, 1.0], ids=["equal lengths", "unequal lengths"])
def test_recall_when_a_third_of_vectors_are_duplicates(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SHARD_NUMBERS", 300 * 8)
    monkeypatch.setattr(vector_search, "QUERIES_PER_LANE", 60)
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(1_500, 8))) * rng.lognormal(
        0, spread, (1_500, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(vectors_df, list_size=20, max_sample_numbers=800 * 8)
    assert index.residents.sum() == 1_500 < index.sizes.sum()
    hits_by_query = group_by_query(
        nearest_neighbours(
            index, vectors_df.filter("vec_id % 10 = 0"), k=10, trial_queries=60
        )
    )
    assert len(hits_by_query) == 150 and recall(hits_by_query, vectors, 10) >= 0.9


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [-2.0]),
    ]
    invalid_rows = [
        *enumerate(
            [None, [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0], []], 5
        ),
        (None, [1.0]),
    ]
    vectors_df = add_conflicting_columns(
        create_small_df(spark, valid_rows + invalid_rows, SCHEMA),
        "vector",
        "lists",
        "score",
        "shard",
    )
    index = build_index(vectors_df, list_size=1)
    result_df = nearest_neighbours(index, vectors_df.filter("vec_id NOT IN (2, 3, 4)"))
    assert group_by_query(result_df) == {1: [(2, 0.0), (3, 0.0), (4, -2.0)]}
    for empty_df in (
        nearest_neighbours(index, vectors_df.limit(0)),
        nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df),
    ):
        assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_recall_on_sample_embeddings(spark, sample_root):
    table = pq.read_table(sample_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    hits_by_query = group_by_query(
        jobs.embedding_neighbours(spark, str(sample_root / "sf0.1"))
    )
    assert sorted(hits_by_query) == list(range(0, len(table), 20))
    assert recall(hits_by_query, np.array(table["embedding"].to_pylist()), 20) >= 0.9
