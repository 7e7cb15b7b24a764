"""The recurrent network's arithmetic against hand-worked values, a plain loop and finite differences."""

import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx
from staywatch.models.network import Network, Sequences
from tests import brute_force

LENGTHS = st.lists(st.integers(1, 12), min_size=1, max_size=40)


def random_histories(lengths, width=3):
    random = np.random.default_rng(sum(lengths))
    return [random.normal(size=(length, width)) for length in lengths], random.integers(
        0, 2, len(lengths)
    ) * 1.0


def together(histories):
    return Sequences(
        np.concatenate(histories), np.array([len(history) for history in histories])
    )


def test_hand_worked_scores():
    network = Network(1, 1, 2, np.array([0.5, 0.25, 0.1, 0, 1, -0.5, 0.2, 0, 2, -1]))
    sequences = together([[[1], [0], [0.5]], [[0.5], [0], [1]], [[1]]])
    scores, _ = network.advance(sequences)
    assert scores[sequences.last_steps] == approx(
        [0.492090396868, 0.552184597028, 0.563337551440], abs=1e-11
    )


def test_starting_weights_are_seeded_and_in_range():
    network = Network.random(23, 128, 2, seed=42)
    assert network.weights.size == 52_737
    assert 0.99 < np.abs(network.weights).max() * 128**0.5 <= 1
    assert np.array_equal(network.weights, Network.random(23, 128, 2, seed=42).weights)


@settings(deadline=None, max_examples=40, derandomize=True)
@given(LENGTHS, st.integers(1, 3))
def test_a_batch_of_unequal_sequences_matches_one_at_a_time(lengths, layers):
    network = Network.random(3, 4, layers, seed=len(lengths))
    histories, labels = random_histories(lengths)
    expected = [
        brute_force.run_network(network.tensors(), history)[0] for history in histories
    ]
    assert network.advance(together(histories))[0] == approx(
        np.concatenate(expected), abs=1e-11
    )

    loss, gradient = brute_force.mean_gradient(
        network.tensors(), list(zip(histories, labels))
    )
    found = network.gradient(together(histories), labels)
    assert found.loss / len(lengths) == approx(loss, rel=1e-10)
    assert found.weights / len(lengths) == approx(gradient, abs=1e-12)


def test_the_gradient_matches_finite_differences():
    network = Network.random(3, 4, 2, seed=0)
    histories, labels = random_histories([5, 1, 9, 9, 2, 7])

    def loss(shift):
        tensors = network.with_weights(network.weights + shift).tensors()
        return sum(
            brute_force.cross_entropy(brute_force.score(tensors, h), y)
            for h, y in zip(histories, labels)
        )

    differences = [
        (loss(shift) - loss(-shift)) / 2e-6
        for shift in np.eye(network.weights.size) * 1e-6
    ]
    assert network.gradient(together(histories), labels).weights == approx(
        differences, abs=1e-7
    )


def test_a_history_in_two_pieces_gives_the_same_scores_and_gradient():
    network = Network.random(3, 4, 2, seed=0)
    histories, labels = random_histories([5, 9, 4])
    heads = together([h[:3] for h in histories])
    tails = together([h[3:] for h in histories])
    _, middle = network.advance(heads)
    assert network.advance(tails, middle)[1] == approx(
        network.advance(together(histories))[1], abs=1e-14
    )

    late = network.gradient(tails, labels, start=middle)
    early = network.gradient(heads, np.full(3, np.nan), end=late.start)
    whole = network.gradient(together(histories), labels)
    assert (early.loss, late.loss) == approx((0, whole.loss))
    assert early.weights + late.weights == approx(whole.weights, abs=1e-14)


def test_extreme_inputs_saturate_without_overflow():
    network = Network.random(1, 4, 2, seed=0)
    histories = [[[value]] for value in (1e300, -1e300, 1e3, -1e3, 0, 1e-300)]
    with np.errstate(over="raise", invalid="raise"):
        scores, _ = network.advance(together(histories))
    assert scores == approx(
        [
            brute_force.score(network.tensors(), np.array(history))
            for history in histories
        ]
    )


def test_a_vanishing_derivative_reaches_zero_instead_of_staying_subnormal():
    for dtype in (np.float32, np.float64):
        network = Network(1, 1, 1, np.array([1, 0.9, 0, 0, 1, 0], dtype))
        found = network.gradient(together([np.zeros((8_000, 1))]), np.ones(1))
        assert not found.start.any()
        assert found.weights == approx([0, 0, -5, -5, 0, -0.5], rel=1e-5)


def test_outputs_scored_together_equal_those_scored_alone():
    network, sequences = Network.random(3, 128, 2, seed=0, outputs=3), together(
        random_histories([50, 2, 31, 9, 9])[0]
    )
    network, *heads = (
        own.with_weights(np.float32(own.weights))
        for own in [network, *map(network.head, range(3))]
    )
    alone = [head.advance(sequences)[0][sequences.last_steps] for head in heads]
    assert np.array_equal(network.probabilities(sequences).T, alone)


def test_a_long_history_costs_no_python_call_per_step():
    network, (histories, labels) = Network.random(3, 4, 2, seed=0), random_histories(
        [3_000, 2_000, 7, 7, 7, 1]
    )
    events = []
    sequences = together(histories)
    earlier = sys.getprofile()
    sys.setprofile(lambda frame, event, argument: events.append(event))
    try:
        found = network.gradient(sequences, labels)
    finally:
        sys.setprofile(earlier)
    _, gradient = brute_force.mean_gradient(
        network.tensors(), list(zip(histories, labels))
    )
    assert found.weights / len(labels) == approx(gradient, abs=1e-12)
    assert events.count("call") < 3_000
