"""Cross-validation and hyperparameter search for stacked classifiers.

All folds and candidates are evaluated together: their perceptrons share the same passes over the data,
and their nearest-neighbour searches share one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import nested_literal
from staywatch.functions.vectors import majority_vote
from staywatch.models.neighbours import nearest_neighbours
from staywatch.models.perceptron import (
    Perceptron,
    PerceptronSettings,
    FitVariant,
    fit_perceptron,
    fit_perceptrons,
)
from staywatch.models.stacking import (
    DEFAULT_NUM_NEIGHBOURS,
    StackedClassifier,
    stack_predictions,
)
from staywatch.operators.splits import stratified_folds
from staywatch.sources.files import create_small_df, write_table
from staywatch.workspace import stage

DEFAULT_NUM_FOLDS = 5

_DEFAULT_SETTINGS = PerceptronSettings()
_EMPTY_PERCEPTRON = Perceptron([], np.zeros((0, 0)))


class Candidate(NamedTuple):
    """Hyperparameters of a stacked classifier. ``penalty=None`` disables the perceptron, and ``k=0`` disables k-NN."""

    penalty: float | None = _DEFAULT_SETTINGS.penalty
    k: int = DEFAULT_NUM_NEIGHBOURS
    by_distance: bool = False

    @property
    def stack(self) -> str:
        return "+".join(
            ["perceptron"] * (self.penalty is not None) + ["neighbours"] * (self.k > 0)
        )


def build_candidate_grid(
    penalties: Sequence[float] = (0.0001, 0.001, 0.01),
    k_values: Sequence[int] = (1, 3, 5, 9),
) -> list[Candidate]:
    """Return the perceptron-only, k-NN-only and stacked candidates, simplest first."""
    knn_grid = [
        (k, by_distance)
        for k, by_distance in product(k_values, (False, True))
        if k > 1 or not by_distance
    ]
    perceptron_only = [Candidate(penalty, 0) for penalty in penalties]
    return perceptron_only + [
        Candidate(penalty, *knn_params)
        for penalty in (None, *penalties)
        for knn_params in knn_grid
    ]


def out_of_fold_predictions(
    df: DataFrame,
    candidates: Sequence[Candidate],
    folds: int = DEFAULT_NUM_FOLDS,
    settings: PerceptronSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per input row and ``candidate`` index, with its ``fold`` and out-of-fold ``prediction``."""
    df = stratified_folds(
        df.select("row_id", "features", "target"), folds, settings.seed
    )
    candidates_by_penalty: dict[float | None, list[dict]] = {}
    for index, candidate in enumerate(candidates):
        candidates_by_penalty.setdefault(candidate.penalty, []).append(
            {"candidate": index, **candidate._asdict()}
        )
    variants = [
        FitVariant(penalty, fold)
        for penalty in candidates_by_penalty
        for fold in range(1, folds + 1)
    ]
    perceptron_variants = [
        variant for variant in variants if variant.penalty is not None
    ]
    perceptrons = dict(
        zip(perceptron_variants, fit_perceptrons(df, perceptron_variants, settings))
    )

    exploded_df = df.withColumn(
        "problem", F.explode(F.sequence(F.lit(0), F.lit(len(variants) - 1)))
    )
    exploded_df = stack_predictions(
        exploded_df,
        [perceptrons.get(variant, _EMPTY_PERCEPTRON) for variant in variants],
        F.col("problem"),
    )
    is_held_out = F.col("fold") == F.col("problem") % folds + 1
    max_k = max(1, *(candidate.k for candidate in candidates))
    neighbours_df = nearest_neighbours(
        exploded_df.filter(is_held_out), exploded_df.filter(~is_held_out), max_k
    )

    candidate_params = nested_literal(
        list(candidates_by_penalty.values()),
        "array<array<struct<candidate: int, k: int, by_distance: boolean>>>",
    )
    trials_df = neighbours_df.select(
        "*", F.inline(candidate_params[F.floor(F.col("problem") / folds)])
    )
    top_k_neighbours = F.slice("neighbours", 1, F.col("k"))
    prediction = (
        F.when(F.col("k") == 0, F.col("perceptron_class"))
        .when(
            F.col("by_distance"),
            majority_vote(top_k_neighbours, by_distance=True)["label"],
        )
        .otherwise(majority_vote(top_k_neighbours)["label"])
    )
    return trials_df.select(
        "row_id", "target", "fold", "candidate", prediction.alias("prediction")
    )


def cross_validate(
    df: DataFrame,
    candidate: Candidate = Candidate(),
    folds: int = DEFAULT_NUM_FOLDS,
    settings: PerceptronSettings = _DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each row's out-of-fold prediction, with its fold's accuracy and the mean accuracy across folds."""
    predictions_df = stage(
        out_of_fold_predictions(df, [candidate], folds, settings), "predictions"
    )
    accuracy_by_fold = {
        row.fold: row.accuracy for row in _fold_accuracies(predictions_df).collect()
    }
    fold_accuracy = nested_literal(
        [accuracy_by_fold.get(fold) for fold in range(folds + 1)], "array<double>"
    )[F.col("fold")]
    mean_accuracy = sum(
        accuracy_by_fold[fold] for fold in sorted(accuracy_by_fold)
    ) / max(len(accuracy_by_fold), 1)
    return predictions_df.drop("candidate").withColumns(
        {"fold_accuracy": fold_accuracy, "mean_accuracy": F.lit(mean_accuracy)}
    )


def search_classifiers(
    df: DataFrame,
    candidates: Sequence[Candidate],
    folds: int = DEFAULT_NUM_FOLDS,
    settings: PerceptronSettings = _DEFAULT_SETTINGS,
) -> tuple[DataFrame, StackedClassifier | None]:
    """Rank ``candidates`` by cross-validated accuracy and refit the best on all rows. Ties go to the earlier one."""
    df = df.select("row_id", "features", "target")
    accuracies_df = _fold_accuracies(
        out_of_fold_predictions(df, candidates, folds, settings)
    )
    cv_scores = dict(
        accuracies_df.groupBy("candidate")
        .agg(F.sort_array(F.collect_list("accuracy")))
        .collect()
    )
    ranked_indices = sorted(
        cv_scores, key=lambda index: (-np.mean(cv_scores[index]), index)
    )
    leaderboard_rows = [
        (
            rank,
            candidates[index].stack,
            *candidates[index],
            np.mean(cv_scores[index]),
            np.std(cv_scores[index]),
            rank == 1,
        )
        for rank, index in enumerate(ranked_indices, start=1)
    ]
    schema = (
        "rank int, stack string, penalty double, k int, by_distance boolean, "
        "mean_accuracy double, accuracy_std double, is_best boolean"
    )
    leaderboard_df = create_small_df(df.sparkSession, leaderboard_rows, schema)
    if not ranked_indices:
        return leaderboard_df, None
    penalty, k, by_distance = candidates[ranked_indices[0]]
    perceptron = (
        _EMPTY_PERCEPTRON
        if penalty is None
        else fit_perceptron(df, replace(settings, penalty=penalty))
    )
    return leaderboard_df, StackedClassifier(perceptron, df, k, by_distance)


def save_classifier(model: StackedClassifier, path: str) -> None:
    """Write a classifier's settings, perceptron and k-NN training rows to a directory."""
    settings = (
        model.k,
        model.by_distance,
        model.perceptron.classes,
        model.perceptron.weights.tolist(),
    )
    schema = "k int, by_distance boolean, classes array<double>, weights array<array<double>>"
    write_table(model.known, f"{path}/known")
    write_table(
        create_small_df(model.known.sparkSession, [settings], schema),
        f"{path}/settings",
    )


def load_classifier(spark: SparkSession, path: str) -> StackedClassifier:
    """Load a classifier written by :func:`save_classifier`."""
    settings = spark.read.parquet(f"{path}/settings").first()
    perceptron = Perceptron(settings.classes, np.array(settings.weights))
    return StackedClassifier(
        perceptron,
        spark.read.parquet(f"{path}/known"),
        settings.k,
        settings.by_distance,
    )


def _fold_accuracies(predictions_df: DataFrame) -> DataFrame:
    is_correct = F.col("prediction").eqNullSafe(F.col("target"))
    return predictions_df.groupBy("candidate", "fold").agg(
        F.avg(is_correct.cast("int")).alias("accuracy")
    )
