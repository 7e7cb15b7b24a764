"""Compare the k-NN join with brute-force search, for both the broadcast and cell-partitioned strategies."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywatch.functions.vectors import majority_vote
from staywatch.models import neighbours
from staywatch.models.cells import SearchBlock, KDTreeCells
from staywatch.models.neighbours import nearest_neighbours
from staywatch.models.stacking import knn_classify
from staywatch.sources.files import create_small_df
from tests.brute_force import BruteForceKnn

SCHEMA = "row_id bigint, features array<double>, target double"


@pytest.fixture(params=["broadcast", "by cell"])
def strategy(request, monkeypatch):
    if request.param == "by cell":
        limits = {
            "BROADCAST_VALUES": 0,
            "CELL_VALUES": 120,
            "GROUP_VALUES": 90,
            "SAMPLE_PER_CELL": 20,
        }
        for name, value in limits.items():
            monkeypatch.setattr(neighbours, name, value)


def generate_points(rng, count, n_dims=3):
    """Generate equal shares of Gaussian points with outliers, grid points with tied distances, and duplicates."""
    points = rng.normal(size=(count, n_dims)) * np.where(
        rng.random((count, 1)) < 0.02, 1e6, 1
    )
    points[::3] = 0.25
    points[1::3] = rng.integers(-2, 3, points[1::3].shape)
    return points


def generate_points_with_fill_values(rng, count):
    """Generate synthetic Gaussian points, a third of which have the fill value 1e20 as their first coordinate."""
    points = rng.normal(size=(count, 3))
    points[::3, 0] = 1e20
    return points


def generate_labelled_rows(rng, count):
    ids = (rng.permutation(count) * 7 - 100).tolist()
    return list(
        zip(
            ids,
            generate_points(rng, count).tolist(),
            rng.integers(0, 3, count).astype(float).tolist(),
        )
    )


@settings(deadline=None, max_examples=25, derandomize=True)
@given(
    st.integers(1, 1_500),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([0, 1e9]),
)
def test_block_search_matches_brute_force(count, n_dims, k, offset):
    rng = np.random.default_rng(count)
    points = generate_points(rng, count, n_dims) + offset
    queries = generate_points(rng, 40, n_dims) + offset
    ids = rng.permutation(count)
    query_idx, point_idx, *_ = SearchBlock(points, ids, ids).nearest(
        queries, k, np.full(40, np.inf)
    )
    exact_knn = BruteForceKnn(zip(ids, points, ids))
    for i, query in enumerate(queries):
        assert ids[point_idx[query_idx == i]].tolist() == [
            row_id for _, row_id, _ in exact_knn.nearest(query, k)
        ]


def test_search_peak_memory_is_bounded_by_result_size():
    rng = np.random.default_rng(5)
    ids = np.arange(4_000)
    block = SearchBlock(rng.normal(size=(4_000, 6)), ids, ids)
    queries = rng.normal(size=(100_000, 6))
    tracemalloc.start()
    try:
        result = block.nearest(queries, 3, np.full(len(queries), np.inf))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result[0]) == 300_000
    assert peak_bytes < 3.5 * sum(column.nbytes for column in result)


def test_distant_queries_do_not_materialize_all_pairs():
    rng = np.random.default_rng(6)
    ids = np.arange(10_000)
    points = rng.normal(size=(10_000, 2))
    queries = rng.normal(size=(400, 2)) * 1e15
    block = SearchBlock(points, ids, ids)
    tracemalloc.start()
    try:
        query_idx, point_idx, *_ = block.nearest(
            queries, 3, np.full(len(queries), np.inf)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    exact_knn = BruteForceKnn(zip(ids, points, ids))
    for i in range(0, len(queries), 40):
        assert point_idx[query_idx == i].tolist() == [
            row_id for _, row_id, _ in exact_knn.nearest(queries[i], 3)
        ]
    assert peak_bytes < 100_000_000


def test_search_with_fill_values_batches_queries_to_bound_memory():
    rng = np.random.default_rng(7)
    ids = np.arange(30_000)
    points = generate_points_with_fill_values(rng, 30_000)
    queries = generate_points_with_fill_values(rng, 3_000)
    block = SearchBlock(points, ids, ids)
    tracemalloc.start()
    try:
        query_idx, point_idx, *_ = block.nearest(
            queries, 3, np.full(len(queries), np.inf)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    exact_knn = BruteForceKnn(zip(ids, points, ids))
    for i in range(0, len(queries), 200):
        assert point_idx[query_idx == i].tolist() == [
            row_id for _, row_id, _ in exact_knn.nearest(queries[i], 3)
        ]
    assert peak_bytes < 30_000_000


def test_knn_join_matches_brute_force_per_problem(spark, strategy):
    rng = np.random.default_rng(1)
    train_rows = {
        0: generate_labelled_rows(rng, 900),
        1: generate_labelled_rows(rng, 2),
        2: [],
    }
    query_rows = generate_labelled_rows(rng, 240)

    def to_df(rows_by_problem):
        rows = [
            (*row, problem) for problem, rows in rows_by_problem.items() for row in rows
        ]
        return create_small_df(spark, rows, f"{SCHEMA}, problem int")

    actual = nearest_neighbours(
        to_df(dict.fromkeys(train_rows, query_rows)), to_df(train_rows), 4
    ).collect()
    assert len(actual) == 3 * len(query_rows)
    assert {(row.problem, row.row_id): row.neighbours for row in actual} == {
        (problem, row_id): BruteForceKnn(rows).nearest(point, 4) if rows else []
        for problem, rows in train_rows.items()
        for row_id, point, _ in query_rows
    }


def test_skewed_cell_is_split_across_tasks(spark, monkeypatch):
    build_block = neighbours._block

    def build_size_limited_block(rows):
        if len(rows) > 200:
            raise MemoryError(f"One task holds {len(rows)} known rows.")
        return build_block(rows)

    for name, value in {
        "BROADCAST_VALUES": 0,
        "CELL_ROWS": 100,
        "_block": build_size_limited_block,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    points = generate_points_with_fill_values(np.random.default_rng(8), 3_030) * [
        1e10,
        1,
        1,
    ]
    rows = [(row_id, point, 0.0) for row_id, point in enumerate(points.tolist())]
    result_df = nearest_neighbours(
        create_small_df(spark, rows[:30], SCHEMA),
        create_small_df(spark, rows[30:], SCHEMA),
        3,
    )
    expected = {
        row_id: BruteForceKnn(rows[30:]).nearest(point, 3)
        for row_id, point, _ in rows[:30]
    }
    assert {row.row_id: row.neighbours for row in result_df.collect()} == expected


def test_squared_distance_overflow_does_not_affect_other_rows(spark, strategy):
    train_rows = [
        (row_id, [value, 0.0], 0.0)
        for row_id, value in enumerate([1.7e308, -1e200, 3.0, 1.0, 2.0])
    ]
    result_df = knn_classify(
        create_small_df(spark, [(9, [0.0, 0.0], None)], SCHEMA),
        create_small_df(spark, train_rows, SCHEMA),
    )
    assert result_df.first().neighbour_ids == [3, 4, 2]


@pytest.mark.parametrize("unit", [1e151, 1e300])
def test_huge_feature_values_preserve_neighbour_order(spark, strategy, unit):
    train_rows = [
        (row_id, [value * unit, 1.0], 0.0)
        for row_id, value in enumerate([0.0, 1.0, 2.0, 3.0, 9.0, 8.0])
    ]
    result_df = knn_classify(
        create_small_df(spark, [(9, [9 * unit, 0.0], None)], SCHEMA),
        create_small_df(spark, train_rows, SCHEMA),
    )
    assert result_df.first().neighbour_ids == [4, 5, 3]


def test_high_dimensional_search_is_exact_without_broadcast(
    spark, monkeypatch, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(neighbours, "BROADCAST_VALUES", 0)
    monkeypatch.setattr(neighbours, "CELL_VALUES", 100 * 64)
    rows = [
        (row_id, point, 0.0)
        for row_id, point in enumerate(
            np.random.default_rng(3).random((650, 64)).tolist()
        )
    ]
    result_df = nearest_neighbours(
        create_small_df(spark, rows[:50], SCHEMA),
        create_small_df(spark, rows[50:], SCHEMA),
        3,
    )
    expected = {
        row_id: BruteForceKnn(rows[50:]).nearest(point, 3)
        for row_id, point, _ in rows[:50]
    }
    assert {row.row_id: row.neighbours for row in result_df.collect()} == expected


def test_probes_limit_cells_per_query():
    points = np.random.default_rng(4).random((2_000, 64))
    query_idx = np.concatenate(
        [
            idx
            for _, idx in KDTreeCells(points, 128).within(
                points[:50], np.full(50, 9.0), probes=5
            )
        ]
    )
    assert np.bincount(query_idx).tolist() == [5] * 50


def test_empty_training_set_returns_no_predictions(spark, strategy):
    assert (
        knn_classify(
            create_small_df(spark, [(1, [0.0], None)], SCHEMA),
            create_small_df(spark, [], SCHEMA),
        ).count()
        == 0
    )


@pytest.mark.parametrize("cell_rows", [40, 10_000])
def test_approximate_search_has_high_recall_with_few_probes(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 6 * cell_rows)
    rng = np.random.default_rng(2)
    rows = [
        (row_id, point, 0.0)
        for row_id, point in enumerate(rng.normal(size=(4_300, 6)).tolist())
    ]
    result_df = knn_classify(
        create_small_df(spark, rows[:300], SCHEMA),
        create_small_df(spark, rows[300:], SCHEMA),
        probes=8,
    )
    exact_knn, hits = BruteForceKnn(rows[300:]), 0
    for row in result_df.collect():
        assert len(set(row.neighbour_ids)) == 3
        hits += sum(
            row_id in row.neighbour_ids
            for _, row_id, _ in exact_knn.nearest(rows[row.row_id][1], 3)
        )
    assert hits >= 0.9 * 900


@pytest.mark.parametrize(
    "voters, by_count, by_distance",
    [
        ([(1.0, 2.0), (9.0, 1.0), (9.0, 1.0)], 1.0, 2.0),
        ([(1.0, 2.0), (1.0, 0.0), (1.0, 1.0)], 0.0, 0.0),
        ([(0.0, 5.0), (1e-300, 1.0), (1e-300, 1.0)], 1.0, 5.0),
        ([], None, None),
    ],
)
def test_majority_vote_unweighted_and_distance_weighted(
    spark, voters, by_count, by_distance
):
    df = create_small_df(
        spark,
        [(voters,)],
        "voters array<struct<squared_distance: double, label: double>>",
    )
    label_cols = [
        majority_vote(F.col("voters"), weighted)["label"] for weighted in (False, True)
    ]
    assert df.select(*label_cols).first() == (by_count, by_distance)
