"""Tests for recurrent network training: parity with sequential training, restarts and holdout evaluation."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx
from staywatch.models.network import RecurrentNetwork, RaggedSequences
from staywatch.operators.histories import Histories
from tests import brute_force


def generate_examples(count):
    """Generate (history, label) pairs with two features. The label is 1 (churned) if the first feature ends positive."""
    rng = np.random.default_rng(count)
    histories = [rng.normal(size=(length, 2)) for length in rng.integers(1, 12, count)]
    return [(history, int(history[-1, 0] > 0)) for history in histories]


def compute_mean_loss(rows, prediction_col="churn_prediction"):
    return np.mean(
        [brute_force.cross_entropy(row[prediction_col], row["churned"]) for row in rows]
    )


def compute_holdout_auc(rows, label_col="churned"):
    return brute_force.roc_auc(
        *zip(
            *[
                (row["churn_prediction"], row[label_col])
                for row in rows
                if row["is_test"]
            ]
        )
    )


def test_multi_output_loss_is_mean_of_per_output_losses():
    examples = generate_examples(5)
    network = RecurrentNetwork.random(2, 4, 2, seed=1, outputs=3)
    labels = np.random.default_rng(0).integers(0, 2, (5, 3))
    histories = [history for history, _ in examples]
    actual = network.gradient(
        RaggedSequences(np.concatenate(histories), np.array(list(map(len, histories)))),
        labels,
    )
    per_output = [
        brute_force.mean_loss_and_gradient(
            network.head(n).tensors(), list(zip(histories, labels[:, n]))
        )
        for n in range(3)
    ]
    assert actual.loss / 5 == approx(np.mean([loss for loss, _ in per_output]))
    assert actual.weights[:-15] / 5 == approx(
        np.mean([gradient[:-5] for _, gradient in per_output], axis=0)
    )
    for output_index, (_, gradient) in enumerate(per_output):
        assert network.with_weights(actual.weights).head(output_index).weights[
            -5:
        ] / 5 == approx(gradient[-5:] / 3)
