"""The models as plain loops over one example at a time, to check the distributed versions against."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from staywatch.plans import encoding_sql, features_sql
from tests.comparing import fetch


def run_network(tensors, steps):
    """The score after every step, and every layer's states including the zeros that they start from."""
    layers = sum(name.startswith("rnn.weight_ih") for name in tensors)
    states = [[np.zeros(tensors["fc.weight"].size)] for _ in range(layers)]
    scores = []
    for signal in steps:
        for layer, history in enumerate(states):
            taken_in = (
                tensors[f"rnn.weight_ih_l{layer}"] @ signal
                + tensors[f"rnn.bias_ih_l{layer}"]
            )
            carried = (
                tensors[f"rnn.weight_hh_l{layer}"] @ history[-1]
                + tensors[f"rnn.bias_hh_l{layer}"]
            )
            signal = np.tanh(taken_in + carried)
            history.append(signal)
        scores.append(
            float(
                1
                / (1 + np.exp(-(tensors["fc.weight"] @ signal + tensors["fc.bias"])[0]))
            )
        )
    return scores, states


def score(tensors, steps):
    return run_network(tensors, steps)[0][-1]


def cross_entropy(probability, label):
    return -np.log(probability if label else 1 - probability)


def mean_gradient(tensors, examples):
    """The mean loss of ``(steps, label)`` pairs, and its gradient as one vector in the order of ``tensors``."""
    loss = 0.0
    slopes = {name: np.zeros_like(tensor) for name, tensor in tensors.items()}
    for steps, label in examples:
        scores, states = run_network(tensors, steps)
        loss += cross_entropy(scores[-1], label)
        slopes["fc.weight"] += (scores[-1] - label) * states[-1][-1]
        slopes["fc.bias"] += scores[-1] - label
        blame = [np.zeros_like(states[0][0]) for _ in states]
        blame[-1] = (scores[-1] - label) * tensors["fc.weight"][0]
        for time in range(len(steps), 0, -1):
            for layer in reversed(range(len(states))):
                inner = blame[layer] * (1 - states[layer][time] ** 2)
                below = states[layer - 1][time] if layer else steps[time - 1]
                slopes[f"rnn.weight_ih_l{layer}"] += np.outer(inner, below)
                slopes[f"rnn.weight_hh_l{layer}"] += np.outer(
                    inner, states[layer][time - 1]
                )
                slopes[f"rnn.bias_ih_l{layer}"] += inner
                slopes[f"rnn.bias_hh_l{layer}"] += inner
                blame[layer] = inner @ tensors[f"rnn.weight_hh_l{layer}"]
                if layer:
                    blame[layer - 1] = (
                        blame[layer - 1] + inner @ tensors[f"rnn.weight_ih_l{layer}"]
                    )
    return loss / len(examples), np.concatenate(
        [slope.ravel() for slope in slopes.values()]
    ) / len(examples)


def adam(network, batches, learning_rate):
    """For each batch: its loss, its gradient's norm, and the network after the update."""
    first = second = 0
    for count, batch in enumerate(batches, start=1):
        loss, gradient = mean_gradient(network.tensors(), batch)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = (
            first / (1 - 0.9**count) / (np.sqrt(second / (1 - 0.999**count)) + 1e-8)
        )
        network = network.with_weights(network.weights - learning_rate * change)
        yield float(loss), float(np.linalg.norm(gradient)), network


def exported_tensors(database):
    rows = fetch(database, "FROM network_weights")
    return {
        row["tensor_name"]: np.reshape(row["tensor_values"], row["tensor_shape"])
        for row in rows
    }


def exported_inputs(database, as_of=None):
    """Each client's feature rows in order, every row with its ``vector`` for the exported network."""
    rows = sorted(
        fetch(database, features_sql.FEATURE_TABLE), key=lambda row: row["index"]
    )
    clients = defaultdict(list)
    for row in rows:
        clients[row["client_id"]].append(row)
    for row in rows if as_of else []:
        row["days_since_last_order"] = (
            as_of - clients[row["client_id"]][-1]["date_order"]
        ).days
    maxima = {
        name: max(row[name] for row in rows if row[name] is not None)
        for name in encoding_sql.NUMERIC_FEATURES
    }
    inputs = [
        tuple(row.values())[1:]
        for row in fetch(database, "FROM network_inputs ORDER BY input_position")
    ]
    for row in rows:
        entries = [
            (row[name] or 0) / maxima[name] if level is None else row[name] == level
            for name, level in inputs
        ]
        row["vector"] = np.array(entries, float)
    return clients


def exported_scores(database, as_of=None):
    tensors = exported_tensors(database)
    return {
        client: score(tensors, [row["vector"] for row in rows])
        for client, rows in exported_inputs(database, as_of).items()
    }


def roc_auc(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    others = scores[labels == 0]
    return float(
        np.mean(
            [
                np.mean((own > others) + (own == others) / 2)
                for own in scores[labels == 1]
            ]
        )
    )


class Neighbours:
    """Known ``(row_id, features, label)`` rows, searched by measuring the distance to each."""

    def __init__(self, known):
        self.ids, self.points, self.labels = map(np.array, zip(*known))

    def nearest(self, point, k):
        """``(squared distance, row_id, label)`` of the ``k`` nearest."""
        squared = np.cumsum((self.points - np.array(point)) ** 2, axis=1)[:, -1]
        best = np.lexsort((self.ids, squared))[:k]
        return list(
            zip(
                squared[best].tolist(),
                self.ids[best].tolist(),
                self.labels[best].tolist(),
            )
        )

    def vote(self, point, k=3):
        votes = Counter(label for _, _, label in self.nearest(point, k))
        return min(votes, key=lambda label: (-votes[label], label))
