"""A regularised linear perceptron without intercept, trained by iterative parameter mixing.

Rows are split into shards ("lanes"). Each shard runs the standard online updates starting from the
shared weights, and the results are then averaged (McDonald, Hall and Mann, 2010). A task averages the
shards of its block after every epoch; the blocks are averaged after every ``patience`` epochs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import SEED
from staywatch.functions.numbers import nested_literal
from staywatch.functions.vectors import dot_product
from staywatch.models.batches import (
    BLOCK_KEYS,
    PARTIAL_SCHEMA,
    tree_sum,
    partition_into_blocks,
    matrix,
    to_partial_sums_batch,
)
from staywatch.sources.files import create_small_df

ROWS_PER_LANE = 256
BLOCK_ROWS = 8_192

# Each class needs its own weight vector. Classes are collected, and vectors trained, in batches of this size.
GROUP_SIZE = 512


@dataclass(frozen=True)
class PerceptronSettings:
    """Training stops early when ``patience`` consecutive epochs fail to reduce the mean loss by ``tolerance``."""

    rate: float = 0.1
    penalty: float = 0.001
    max_epochs: int = 1_000
    tolerance: float = 0.001
    patience: int = 5
    seed: int = SEED


class FitVariant(NamedTuple):
    """The L2 penalty and held-out fold for one of several models trained in the same passes over the data."""

    penalty: float
    held_out: int | None = None


class Perceptron(NamedTuple):
    """A fitted model: one weight row per class if multiclass, one for the higher class if binary, otherwise none."""

    classes: list[float]
    weights: np.ndarray

    @property
    def positive_classes(self) -> list[float]:
        return _positive_classes(self.classes)

    def weight_table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return one row per ``positive_class`` and ``feature`` with its ``weight``."""
        rows = [
            (positive_class, feature, weight)
            for positive_class, weights in zip(
                self.positive_classes, self.weights.tolist()
            )
            for feature, weight in zip(features, weights, strict=True)
        ]
        return create_small_df(
            spark, rows, "positive_class double, feature string, weight double"
        )


def predicted_class(
    models: Sequence[Perceptron], model_idx: Column | int = 0
) -> Column:
    """Return the class that ``models[model_idx]`` predicts from ``features``. Ties go to the lower class."""

    def get_candidates(model: Perceptron) -> list[dict]:
        weights_by_class = dict(zip(model.positive_classes, model.weights.tolist()))
        return [
            {"label": label, "weights": weights_by_class.get(label)}
            for label in model.classes
        ]

    def score_candidate(candidate: Column) -> Column:
        score = F.coalesce(
            dot_product(candidate["weights"], F.col("features")), F.lit(0.0)
        )
        return F.struct(
            score.alias("score"),
            (-candidate["label"]).alias("tie"),
            candidate["label"].alias("label"),
        )

    candidates_by_model = nested_literal(
        list(map(get_candidates, models)),
        "array<array<struct<label: double, weights: array<double>>>>",
    )
    return F.array_max(F.transform(candidates_by_model[model_idx], score_candidate))[
        "label"
    ]


def fit_perceptron(
    rows: DataFrame, settings: PerceptronSettings = PerceptronSettings()
) -> Perceptron:
    """Fit on ``row_id, features, target``, using one-vs-rest for more than two classes."""
    return fit_perceptrons(
        rows.withColumn("fold", F.lit(0)), [FitVariant(settings.penalty)], settings
    )[0]


def fit_perceptrons(
    rows: DataFrame,
    variants: Sequence[FitVariant],
    settings: PerceptronSettings = PerceptronSettings(),
) -> list[Perceptron]:
    """Fit every variant on ``row_id, features, target, fold`` in the same passes over the data."""
    rows = rows.select("row_id", "features", F.col("target").cast("double"), "fold")
    agg_exprs = [
        F.count("*").alias("rows"),
        F.max(F.size("features")).alias("width"),
        F.collect_set("fold").alias("folds"),
    ]
    class_stats_df = rows.groupBy("target").agg(*agg_exprs).orderBy("target")
    class_stats = page = class_stats_df.take(GROUP_SIZE)
    while len(page) == GROUP_SIZE:
        page = class_stats_df.filter(F.col("target") > class_stats[-1].target).take(
            GROUP_SIZE
        )
        class_stats = class_stats + page

    classes_by_variant = [
        [stats.target for stats in class_stats if set(stats.folds) - {variant.held_out}]
        for variant in variants
    ]
    vector_params = [
        (
            positive_class,
            np.nan if variant.held_out is None else variant.held_out,
            1 - settings.rate * variant.penalty,
        )
        for variant, classes in zip(variants, classes_by_variant)
        for positive_class in _positive_classes(classes)
    ]
    weights = np.zeros(
        (len(vector_params), max((stats.width for stats in class_stats), default=0))
    )
    n_rows = sum(stats.rows for stats in class_stats)
    for start in range(0, len(vector_params), GROUP_SIZE):
        group = slice(start, start + GROUP_SIZE)
        weights[group] = _fit(
            rows,
            n_rows,
            _WeightVectors(*np.array(vector_params[group]).T, weights[group]),
            settings,
        )
    weights_by_variant = np.split(
        weights,
        np.cumsum(
            [len(_positive_classes(classes)) for classes in classes_by_variant],
            dtype=int,
        )[:-1],
    )
    return [
        Perceptron(classes, variant_weights)
        for classes, variant_weights in zip(classes_by_variant, weights_by_variant)
    ]


class _WeightVectors(NamedTuple):
    """The weight vectors being trained, each with its positive class, held-out fold and weight decay factor."""

    positive: np.ndarray
    held_out: np.ndarray
    shrink: np.ndarray
    weights: np.ndarray


def _positive_classes(classes: list[float]) -> list[float]:
    return classes if len(classes) > 2 else classes[1:]


def _fit(
    rows: DataFrame, count: int, vectors: _WeightVectors, settings: PerceptronSettings
) -> np.ndarray:
    n_blocks = math.ceil(count / BLOCK_ROWS)
    blocks_df = partition_into_blocks(
        rows, F.xxhash64("row_id", F.lit(settings.seed)), n_blocks
    ).persist()

    weights = vectors.weights
    best_loss = np.full(len(weights), np.inf)
    stalled_epochs = np.zeros(len(weights), int)
    active_idx = np.arange(len(weights))
    try:
        for first_epoch in range(0, settings.max_epochs, settings.patience):
            epochs = range(
                first_epoch, min(first_epoch + settings.patience, settings.max_epochs)
            )
            partials_df = _train_blocks(
                blocks_df,
                _WeightVectors(*(field[active_idx] for field in vectors)),
                epochs,
                settings,
            )
            sums = tree_sum(partials_df, n_blocks)
            weights[active_idx] = (
                sums["weights"].reshape(len(active_idx), -1) / sums["rows"][:, None]
            )
            for loss in sums["losses"].reshape(len(epochs), -1) / sums["rows"]:
                stalled_epochs[active_idx] = np.where(
                    loss < best_loss[active_idx] - settings.tolerance,
                    0,
                    stalled_epochs[active_idx] + 1,
                )
                best_loss[active_idx] = np.minimum(best_loss[active_idx], loss)
            active_idx = active_idx[stalled_epochs[active_idx] < settings.patience]
            if not len(active_idx):
                break
    finally:
        blocks_df.unpersist()
    return weights


def _train_blocks(
    blocks_df: DataFrame,
    vectors: _WeightVectors,
    epochs: range,
    settings: PerceptronSettings,
) -> DataFrame:
    """Train every block for ``epochs``, returning its losses, row counts, and weights multiplied by those counts."""

    def train_block(block: pa.Table) -> pa.Table:
        block, block_id = block.sort_by("row_id"), block["block"][0].as_py()
        features = matrix(block["features"])
        signs = np.where(
            block["target"].to_numpy()[:, None] == vectors.positive, 1.0, -1.0
        )
        signs *= block["fold"].to_numpy()[:, None] != vectors.held_out
        weights, losses = vectors.weights, []
        for epoch in epochs:
            order = np.random.default_rng([settings.seed, epoch, block_id]).permutation(
                len(features)
            )
            weights, loss = run_perceptron_epoch(
                features[order], signs[order], weights, vectors.shrink, settings.rate
            )
            losses.append(loss)
        row_counts = np.abs(signs).sum(axis=0)
        return pa.table(
            to_partial_sums_batch(
                block_id,
                {
                    "weights": weights * row_counts[:, None],
                    "rows": row_counts,
                    "losses": losses,
                },
            )
        )

    return blocks_df.groupBy(*BLOCK_KEYS).applyInArrow(train_block, PARTIAL_SCHEMA)


def run_perceptron_epoch(
    features: np.ndarray,
    signs: np.ndarray,
    weights: np.ndarray,
    decay_factors: np.ndarray,
    learning_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one epoch, vectorised across shards, and return the averaged weights and total loss.

    ``signs`` has one column per weight vector: 1 for a positive example, -1 for a negative one, 0 to skip it.
    """
    n_shards = math.ceil(len(features) / ROWS_PER_LANE)
    shard_weights = np.repeat(weights[None], n_shards, axis=0)
    row_counts = np.zeros(shard_weights.shape[:2])
    loss = np.zeros(shard_weights.shape[:2])
    for start in range(0, len(features), n_shards):
        x = features[start : start + n_shards]
        y = signs[start : start + n_shards]
        active_weights = shard_weights[: len(x)]
        margin = y * (active_weights @ x[:, :, None])[:, :, 0]
        active_weights *= np.where(y != 0, decay_factors, 1)[:, :, None]
        active_weights += (learning_rate * y * (margin <= 0))[:, :, None] * x[
            :, None, :
        ]
        row_counts[: len(x)] += y != 0
        loss[: len(x)] -= np.minimum(margin, 0)
    mixing_coeffs = row_counts / np.maximum(row_counts.sum(axis=0), 1)
    return (shard_weights * mixing_coeffs[:, :, None]).sum(axis=0), loss.sum(axis=0)
