"""Tests for train/test splits, the perceptron, the stacked classifier and model selection."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staywatch.models import perceptron, selection
from staywatch.models.client_patterns import ORDER_PATTERN_FEATURES
from staywatch.models.perceptron import (
    PerceptronSettings,
    fit_perceptron,
    predicted_class,
)
from staywatch.plans import classifiers, features_sql
from staywatch.sources.files import create_small_df
from tests.brute_force import BruteForceKnn
from tests.comparing import (
    assert_same_rows,
    create_duckdb_connection,
    fetch_dicts,
    collect_dicts,
)

SCHEMA = "row_id bigint, features array<double>, target double"


@pytest.fixture(scope="module")
def larger_dir(sample_root):
    """Return a data directory with over 1,000 usable rows, enough for meaningful accuracy checks."""
    return str(sample_root / "sf0.01")


def is_number(value):
    return value is not None and np.isfinite(value)


def load_usable_rows(data_dir):
    rows = [
        list(row.values())
        for row in fetch_dicts(
            create_duckdb_connection(data_dir), "FROM labelled_matrix"
        )
    ]
    return {
        row[0]: (row[1:-1], row[-1]) for row in rows if all(map(is_number, row[1:]))
    }


def make_synthetic_classes(num_rows, num_classes):
    """Generate labelled points with one Gaussian cluster per class, each centred on a different axis."""
    rng = np.random.default_rng(num_rows)
    targets = rng.integers(0, num_classes, num_rows)
    points = np.eye(4)[targets] * 3 + rng.normal(size=(num_rows, 4)) * 0.7
    return list(zip(range(num_rows), points.tolist(), (targets * 2.0 - 1).tolist()))


def assert_predictions_match_stacked_model(rows, features_by_id):
    """Compare predictions with brute-force k-NN. ``rows`` hold id, target, is_test, perceptron_class and prediction."""
    assert sorted(row[0] for row in rows) == sorted(features_by_id)
    assert sum(row.is_test for row in rows) == -(-len(rows) // 4)
    points = {row[0]: [row.perceptron_class, *features_by_id[row[0]]] for row in rows}
    knn = BruteForceKnn(
        (row[0], points[row[0]], row[1]) for row in rows if not row.is_test
    )
    assert [row.prediction for row in rows] == [
        knn.vote(points[row[0]]) if row.is_test else None for row in rows
    ]


def test_train_test_split_writes_both_sets_with_features(spark, data_dir, tmp_path):
    usable_rows = load_usable_rows(data_dir)
    rows = classifiers.train_test_split(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(row_id, target) for row_id, (_, target) in usable_rows.items()],
    )
    for name, is_test in (("train", False), ("test", True)):
        expected = [
            (row.row_id, *usable_rows[row.row_id], is_test)
            for row in rows
            if row.is_test == is_test
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/split/{name}").collect(), expected
        )


def test_single_block_training_matches_sequential_perceptron(spark):
    rows = make_synthetic_classes(200, 2)
    weights = np.zeros(4)
    for epoch in range(3):
        for i in np.random.default_rng([42, epoch, 0]).permutation(len(rows)):
            _, point, label = rows[i]
            weights = weights * (1 - 0.1 * 0.001) + 0.1 * label * np.array(point) * (
                label * (weights @ point) <= 0
            )
    model = fit_perceptron(
        create_small_df(spark, rows[::-1], SCHEMA),
        PerceptronSettings(max_epochs=3, patience=2),
    )
    assert model.positive_classes == [1.0]
    assert model.weights[0] == approx(weights, abs=1e-12)


def test_multi_block_one_vs_rest_training_is_accurate_and_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(perceptron, "BLOCK_ROWS", 300)
    df = create_small_df(spark, make_synthetic_classes(3_000, 3), SCHEMA)
    model = fit_perceptron(df)
    assert model.positive_classes == [-1.0, 1.0, 3.0]
    assert df.filter(predicted_class([model]) == F.col("target")).count() > 2_950
    assert np.array_equal(fit_perceptron(df.repartition(5)).weights, model.weights)


def test_perceptron_handles_ties_and_single_class(spark):
    df = create_small_df(spark, [(1, [1.0, 1.0], 7.0), (2, [1.0, 1.0], 7.0)], SCHEMA)
    single_class_model = fit_perceptron(df)
    assert single_class_model.weight_table(spark, ["a", "b"]).count() == 0
    binary_model = perceptron.Perceptron([0.0, 1.0], np.array([[1.0, -1.0]]))
    tied_model = perceptron.Perceptron(
        [0.0, 1.0, 2.0], np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    )
    assert df.select(
        *[
            predicted_class([model])
            for model in (single_class_model, binary_model, tied_model)
        ]
    ).first() == (7.0, 0.0, 1.0)


def test_weight_table_is_accurate_and_reproduces_stacked_feature(spark, larger_dir):
    weight_rows = sorted(classifiers.fit_perceptron(spark, larger_dir).collect())
    assert [row[:2] for row in weight_rows] == [
        (1.0, f"f{number:02d}") for number in range(1, 13)
    ]
    usable_rows = load_usable_rows(larger_dir)
    weights = np.array([row.weight for row in weight_rows])
    predictions = {
        row_id: float(weights @ point > 0) for row_id, (point, _) in usable_rows.items()
    }
    assert (
        np.mean(
            [
                predictions[row_id] == target
                for row_id, (_, target) in usable_rows.items()
            ]
        )
        >= 0.7
    )
    expected = [
        (row_id, [predictions[row_id], *point], target, predictions[row_id])
        for row_id, (point, target) in usable_rows.items()
    ]
    assert_same_rows(
        classifiers.stack_predictions(spark, larger_dir).collect(), expected
    )


def test_stacked_classifier_quarantines_invalid_rows(
    spark, data_dir, database, tmp_path
):
    usable_rows = load_usable_rows(data_dir)
    rows = classifiers.stacked_classifier(spark, data_dir, str(tmp_path)).collect()
    assert_predictions_match_stacked_model(
        rows, {row_id: point for row_id, (point, _) in usable_rows.items()}
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/unusable-rows")
    assert quarantined_df.count() == len(
        fetch_dicts(database, "FROM labelled_matrix")
    ) - len(usable_rows)


def test_stacked_classifier_reads_delimited_text_and_is_accurate_on_test_set(
    spark, larger_dir, tmp_path
):
    path = str(tmp_path / "table.txt")
    create_duckdb_connection(larger_dir).view("labelled_matrix").write_csv(
        path, sep="|"
    )
    rows = classifiers.stacked_classifier(
        spark, str(tmp_path), table=path, separator="|"
    ).collect()
    assert np.mean([row.perceptron_class == row.target for row in rows]) >= 0.7
    assert np.mean([row.prediction == row.target for row in rows if row.is_test]) >= 0.9


def test_stacked_classifier_handles_multiclass_embeddings(spark, data_dir, database):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in fetch_dicts(database, "FROM embeddings")
        if row["label"] is not None
        and len(row["embedding"] or []) == 64
        and all(map(is_number, row["embedding"]))
    }
    result_df = classifiers.stacked_classifier_multiclass(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "boolean",
        "int",
        "int",
    ]
    assert_predictions_match_stacked_model(result_df.collect(), vectors)


def test_stacked_classifier_predicts_churn_from_client_profiles(spark, larger_dir):
    rows = classifiers.stacked_classifier_on_clients(spark, larger_dir).collect()
    profiles = fetch_dicts(
        create_duckdb_connection(larger_dir), features_sql.CLIENT_PROFILE
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(row["client_id"], row["churned"]) for row in profiles],
    )
    assert all((row.prediction is None) != row.is_test for row in rows)
    assert (
        np.mean([row.prediction == row.churned for row in rows if row.is_test]) >= 0.9
    )


def test_lookalikes_are_nearest_churned_clients(spark, data_dir, database):
    profiles = fetch_dicts(database, features_sql.CLIENT_PROFILE)
    points = np.array(
        [[row[name] for name in ORDER_PATTERN_FEATURES] for row in profiles], float
    )
    clients = [
        (row["client_id"], point, row["churned"])
        for row, point in zip(profiles, points / points.max(axis=0))
    ]
    churned_knn = BruteForceKnn(client for client in clients if client[2])
    expected = [
        (client_id, rank, neighbour_id, squared_distance**0.5)
        for client_id, point, has_churned in clients
        if not has_churned
        for rank, (squared_distance, neighbour_id, _) in enumerate(
            churned_knn.nearest(point, 3), start=1
        )
    ]
    assert_same_rows(
        classifiers.churned_lookalikes(spark, data_dir).collect(), expected
    )


def test_approx_knn_has_high_recall_and_predicts_by_majority_vote(spark, larger_dir):
    exact_neighbours = {
        row.row_id: row.neighbour_ids
        for row in classifiers.knn_classify(spark, larger_dir).collect()
    }
    usable_rows = load_usable_rows(larger_dir)
    rows = classifiers.approx_knn_classify(spark, larger_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(exact_neighbours)
    assert (
        np.mean(
            [
                neighbour_id in exact_neighbours[row.row_id]
                for row in rows
                for neighbour_id in row.neighbour_ids
            ]
        )
        >= 0.9
    )
    assert all(
        row.prediction
        == np.median(
            [usable_rows[neighbour_id][1] for neighbour_id in row.neighbour_ids]
        )
        for row in rows
    )


def test_cross_validation_is_stratified_and_accurate(spark, larger_dir):
    rows = classifiers.stacked_classifier_cross_validation(spark, larger_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(load_usable_rows(larger_dir))
    for target in (0, 1):
        fold_sizes = Counter(row.fold for row in rows if row.target == target)
        assert (
            sorted(fold_sizes) == [1, 2, 3, 4, 5]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    accuracy_by_fold = {
        fold: np.mean(
            [row.prediction == row.target for row in rows if row.fold == fold]
        )
        for fold in fold_sizes
    }
    mean_accuracy = np.mean(list(accuracy_by_fold.values()))
    assert all(
        (row.fold_accuracy, row.mean_accuracy)
        == approx((accuracy_by_fold[row.fold], mean_accuracy))
        for row in rows
    )
    assert mean_accuracy >= 0.9


def test_model_search_has_no_label_leakage(spark):
    rng = np.random.default_rng(0)
    noise_rows = list(
        zip(
            range(200),
            rng.normal(size=(200, 150)).tolist(),
            (rng.integers(0, 2, 200) * 1.0).tolist(),
        )
    )
    overfitting_candidates = [
        selection.Candidate(k=0),
        selection.Candidate(None, k=1),
        selection.Candidate(k=1),
    ]
    leaderboard_df, _ = selection.search_classifiers(
        create_small_df(spark, noise_rows, SCHEMA), overfitting_candidates
    )
    assert [row.mean_accuracy < 0.62 for row in leaderboard_df.collect()] == [True] * 3


def test_model_search_ranks_all_candidates_and_saves_best_model(
    spark, larger_dir, tmp_path
):
    leaderboard = sorted(
        collect_dicts(classifiers.classifier_search(spark, larger_dir, str(tmp_path))),
        key=lambda r: r["rank"],
    )
    assert len(leaderboard) == len(selection.build_candidate_grid())
    assert {row["stack"] for row in leaderboard} == {
        "perceptron",
        "neighbours",
        "perceptron+neighbours",
    }
    assert [row["mean_accuracy"] for row in leaderboard] == sorted(
        (row["mean_accuracy"] for row in leaderboard), reverse=True
    )
    assert [row["rank"] for row in leaderboard if row["is_best"]] == [
        1
    ] and leaderboard[0]["mean_accuracy"] >= 0.9

    best_model = selection.load_classifier(spark, f"{tmp_path}/best-classifier")
    assert (best_model.k, best_model.by_distance) == (
        leaderboard[0]["k"],
        leaderboard[0]["by_distance"],
    )
    assert (
        np.mean(
            [
                row.prediction == row.target
                for row in best_model.predict(best_model.known).collect()
            ]
        )
        >= 0.9
    )


def test_perceptron_handles_class_count_above_group_size(spark):
    points = np.random.default_rng(0).normal(size=(1_001, 8))
    df = create_small_df(
        spark, [(i, point, float(i)) for i, point in enumerate(points.tolist())], SCHEMA
    )
    settings = PerceptronSettings(max_epochs=1)
    model = fit_perceptron(df, settings)
    order = np.random.default_rng([settings.seed, 0, 0]).permutation(1_001)
    decay_factors = np.full(1_001, 1 - 1e-4)
    expected, _ = perceptron.run_perceptron_epoch(
        points[order], 2 * np.eye(1_001)[order] - 1, 0 * points, decay_factors, 0.1
    )
    assert model.classes == list(range(1_001))
    assert np.allclose(model.weights, expected)
