"""Forward and backward passes of the recurrent network on one batch of sequences, run within a task.

Each layer has a hidden state ``h``, updated at every step as ``h = tanh(W_ih u + b_ih + W_hh h + b_hh)``,
where ``u`` is the step's input or the new state of the layer below. A linear head on the top layer's
state outputs the logit of churn, or one logit for each of several outcomes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

# Above this value, tanh is 1 in double precision.
_SATURATION_THRESHOLD = 20.0

# Scoring processes about this many steps at a time, so that their states fit in the CPU cache.
_CACHED_STEPS = 2_048
_MIN_CHUNK_STEPS = 16

# Number of time steps between checks for gradient underflow during backpropagation.
_FLUSH_INTERVAL = 8

# Up to this many rows, a matrix-matrix product is not worth its setup overhead.
_SMALL_BATCH_ROWS = 4

_CACHE_LINE_BYTES = 64


class RaggedSequences(NamedTuple):
    """Variable-length sequences, concatenated without padding."""

    steps: np.ndarray
    lengths: np.ndarray

    @property
    def last_steps(self) -> np.ndarray:
        return np.cumsum(self.lengths) - 1

    @property
    def positions(self) -> np.ndarray:
        """The index of each step within its sequence."""
        return np.arange(len(self.steps)) - np.repeat(
            np.cumsum(self.lengths) - self.lengths, self.lengths
        )

    def by_length(
        self, batch_size: int
    ) -> Iterator[tuple[np.ndarray, RaggedSequences]]:
        """Yield batches of ``batch_size`` sequences of similar length, each with its row indices."""
        starts = self.last_steps - self.lengths + 1
        longest_first = np.argsort(-self.lengths, kind="stable")
        for offset in range(0, len(longest_first), batch_size):
            seq_idx = longest_first[offset : offset + batch_size]
            lengths = self.lengths[seq_idx]
            row_idx = np.arange(lengths.sum()) + np.repeat(
                starts[seq_idx] - (np.cumsum(lengths) - lengths), lengths
            )
            yield row_idx, RaggedSequences(self.steps[row_idx], lengths)

    def stretches(
        self, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, RaggedSequences]]:
        """Split along time into chunks of about ``chunk_size`` steps, each with its sequence and row indices."""
        starts = self.last_steps - self.lengths + 1
        active_idx = np.arange(len(self.lengths))
        offset = 0
        while len(active_idx := active_idx[self.lengths[active_idx] > offset]):
            time_steps = np.arange(
                offset, offset + max(chunk_size // len(active_idx), _MIN_CHUNK_STEPS)
            )
            mask = time_steps < self.lengths[active_idx, None]
            row_idx = (starts[active_idx, None] + time_steps)[mask]
            yield active_idx, row_idx, RaggedSequences(
                self.steps[row_idx], mask.sum(axis=1)
            )
            offset += len(time_steps)


class SequenceModel(Protocol):
    """Model interface for scoring. The explicit state allows a long history to be scored in chunks."""

    state_size: int

    def advance(
        self, sequences: RaggedSequences, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score after every step and the final states, given one ``start`` state per sequence."""


class Gradient(NamedTuple):
    """The total loss of a batch, and its gradients with respect to the weights and the initial states."""

    loss: float
    weights: np.ndarray
    start: np.ndarray


def tensor_shapes(
    input_size: int, hidden_size: int, n_layers: int, outputs: int = 1
) -> dict[str, tuple[int, ...]]:
    """Return the name and shape of every tensor, as stored in saved models."""
    shapes = {}
    for layer in range(n_layers):
        shapes[f"rnn.weight_ih_l{layer}"] = (
            hidden_size,
            hidden_size if layer else input_size,
        )
        shapes[f"rnn.weight_hh_l{layer}"] = (hidden_size, hidden_size)
        shapes[f"rnn.bias_ih_l{layer}"] = (hidden_size,)
        shapes[f"rnn.bias_hh_l{layer}"] = (hidden_size,)
    return shapes | {"fc.weight": (outputs, hidden_size), "fc.bias": (outputs,)}


@dataclass(frozen=True, eq=False)
class RecurrentNetwork:
    """The network's dimensions and a flat vector of all its weights, whose dtype sets the precision."""

    inputs: int
    hidden: int
    layers: int
    weights: np.ndarray
    outputs: int = 1

    @classmethod
    def random(
        cls,
        input_size: int,
        hidden_size: int,
        n_layers: int,
        seed: int,
        outputs: int = 1,
    ) -> RecurrentNetwork:
        """Initialise a network with weights drawn uniformly within ``+/- 1 / sqrt(hidden_size)``."""
        n_weights = sum(
            map(
                math.prod,
                tensor_shapes(input_size, hidden_size, n_layers, outputs).values(),
            )
        )
        weights = np.random.default_rng(seed).uniform(-1, 1, n_weights) / math.sqrt(
            hidden_size
        )
        return cls(input_size, hidden_size, n_layers, weights, outputs)

    @classmethod
    def from_tensors(
        cls,
        tensors: Mapping[str, np.ndarray],
        input_size: int,
        n_layers: int,
        outputs: int = 1,
    ) -> RecurrentNetwork:
        """Build a network, raising if any tensor is missing, unexpected, of the wrong shape or not finite."""
        if "fc.weight" not in tensors:
            raise ValueError("Missing tensors: fc.weight.")
        hidden_size = tensors["fc.weight"].size // outputs
        shapes = tensor_shapes(input_size, hidden_size, n_layers, outputs)
        if missing := [name for name in shapes if name not in tensors]:
            raise ValueError(f"Missing tensors: {', '.join(missing)}.")
        for name, tensor in tensors.items():
            if tensor.shape != shapes.get(name):
                raise ValueError(
                    f"Tensor {name} has shape {tensor.shape}, but the network needs {shapes.get(name)}."
                )
            if not np.isfinite(tensor).all():
                raise ValueError(
                    f"Tensor {name} holds a value that is missing or not finite."
                )
        weights = np.concatenate(
            [tensors[name].ravel() for name in shapes], dtype=float
        )
        return cls(input_size, hidden_size, n_layers, weights, outputs)

    @property
    def state_size(self) -> int:
        return self.layers * self.hidden

    def with_weights(self, weights: np.ndarray) -> RecurrentNetwork:
        return replace(self, weights=weights)

    def head(self, output_idx: int) -> RecurrentNetwork:
        """Return a copy of the network with only the given output."""
        tensors = self.tensors()
        head_tensors = {
            name: tensors[name][[output_idx]] for name in ("fc.weight", "fc.bias")
        }
        return RecurrentNetwork.from_tensors(
            tensors | head_tensors, self.inputs, self.layers
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return named views into ``weights``."""
        views, offset = {}, 0
        for name, shape in tensor_shapes(
            self.inputs, self.hidden, self.layers, self.outputs
        ).items():
            views[name] = self.weights[offset : offset + math.prod(shape)].reshape(
                shape
            )
            offset += math.prod(shape)
        return views

    def advance(
        self, sequences: RaggedSequences, start: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of the first output after every step, and each sequence's final state."""
        scores, state = self._trace(sequences, start, 1)
        return scores[:, 0], state

    def probabilities(
        self, sequences: RaggedSequences, start: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probabilities after each sequence's last step, with one column per output."""
        return self._trace(sequences, start, self.outputs)[0][sequences.last_steps]

    def _trace(
        self, sequences: RaggedSequences, start: np.ndarray | None, outputs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`advance` for the first ``outputs`` outputs, each computed separately to round like its :meth:`head`."""
        state = (
            np.zeros((len(sequences.lengths), self.state_size))
            if start is None
            else start.copy()
        )
        logits = np.empty((len(sequences.steps), outputs))
        for active_idx, row_idx, chunk in sequences.stretches(_CACHED_STEPS):
            layout = _TimeMajorLayout(chunk)
            _, states = self._forward(chunk, layout, state[active_idx])
            for output_idx in range(outputs):
                logits[row_idx, output_idx] = self._log_odds(
                    states[-1], slice(output_idx, output_idx + 1)
                )[layout.slots, 0]
            state[active_idx] = np.hstack(
                [layer_state[layout.slots[chunk.last_steps]] for layer_state in states]
            )
        # The low-order bits depend on batch composition. Round them off so that identical histories score the same.
        return _sigmoid(logits.round(12)), state

    def gradient(
        self,
        sequences: RaggedSequences,
        labels: np.ndarray,
        start: np.ndarray | None = None,
        end: np.ndarray | None = None,
    ) -> Gradient:
        """Backpropagate the cross-entropy loss of each sequence's final score through time.

        With multiple outputs, ``labels`` has one column per output and the losses are averaged. A chunk
        from the middle of a history has a NaN label; ``end`` instead supplies the gradient of the loss
        with respect to its final state.
        """
        layout = _TimeMajorLayout(sequences)
        batch_size = len(labels)
        inputs, states = self._forward(sequences, layout, start)
        last_slots = layout.slots[sequences.last_steps]
        grad_network = self.with_weights(np.zeros_like(self.weights))
        tensors = self.tensors()
        grads = grad_network.tensors()

        logits = self._log_odds(states[-1][last_slots])
        labels = np.reshape(labels, (batch_size, self.outputs))
        loss = np.nansum(np.logaddexp(0, logits) - labels * logits) / self.outputs
        logit_grad = (np.nan_to_num(_sigmoid(logits) - labels) / self.outputs).astype(
            self.weights.dtype
        )
        grads["fc.weight"][:], grads["fc.bias"][:] = logit_grad.T @ states[-1][
            last_slots
        ], logit_grad.sum(axis=0)

        start_grad = np.empty(
            (batch_size, self.layers, self.hidden), self.weights.dtype
        )
        delta = np.zeros_like(states[-1])
        delta[last_slots] = logit_grad @ tensors["fc.weight"]
        previous_slots = layout.previous_slots(sequences)
        for layer in reversed(range(self.layers)):
            if end is not None:
                delta[last_slots] += end.reshape(start_grad.shape)[:, layer]
            state = states[layer]
            _backward_layer(delta, state, tensors[f"rnn.weight_hh_l{layer}"], layout)
            start_grad[:, layer] = delta[layout.lanes]
            delta[:batch_size] = 0
            grads[f"rnn.weight_ih_l{layer}"][:] = delta.T @ (
                states[layer - 1] if layer else inputs
            )
            grads[f"rnn.weight_hh_l{layer}"][:] = delta.T @ state[previous_slots]
            grads[f"rnn.bias_ih_l{layer}"][:] = grads[f"rnn.bias_hh_l{layer}"][:] = (
                delta.sum(axis=0)
            )
            if layer:
                delta = delta @ tensors[f"rnn.weight_ih_l{layer}"]
        return Gradient(
            float(loss), grad_network.weights, start_grad.reshape(batch_size, -1)
        )

    def _forward(
        self,
        sequences: RaggedSequences,
        layout: _TimeMajorLayout,
        start: np.ndarray | None,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the inputs and every layer's hidden states, with one row per slot of ``layout``."""
        tensors = self.tensors()
        batch_size = len(sequences.lengths)
        inputs = np.zeros(
            (batch_size + len(sequences.steps), self.inputs), self.weights.dtype
        )
        inputs[layout.slots] = sequences.steps
        states = []
        for layer in range(self.layers):
            state = (states[-1] if layer else inputs) @ tensors[
                f"rnn.weight_ih_l{layer}"
            ].T
            state += tensors[f"rnn.bias_ih_l{layer}"] + tensors[f"rnn.bias_hh_l{layer}"]
            state[layout.lanes] = (
                0
                if start is None
                else start.reshape(batch_size, self.layers, -1)[:, layer]
            )
            _forward_layer(state, tensors[f"rnn.weight_hh_l{layer}"], layout)
            states.append(state)
        return inputs, states

    def _log_odds(
        self, top_states: np.ndarray, outputs: slice = slice(None)
    ) -> np.ndarray:
        tensors = self.tensors()
        return (
            top_states @ tensors["fc.weight"][outputs].T + tensors["fc.bias"][outputs]
        ).astype(float)


class _TimeSpan(NamedTuple):
    """Consecutive time steps (``ticks``) in which the same ``size`` sequences are active.

    The span's slots start at ``first``, and those of the preceding time step at ``before``.
    """

    ticks: range
    size: int
    before: int
    first: int

    def views(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return views of the preceding time step and of each time step in the span, shaped for :attr:`product`."""
        shape = (self.size, 1, -1) if self.product is np.matmul else (self.size, -1)
        span_rows = buffer[self.first : self.first + self.size * len(self.ticks)]
        return buffer[self.before : self.before + self.size].reshape(
            shape
        ), span_rows.reshape(len(self.ticks), *shape)

    @property
    def product(self) -> Callable[..., np.ndarray]:
        return np.matmul if 1 < self.size <= _SMALL_BATCH_ROWS else np.ndarray.dot


class _TimeMajorLayout:
    """Packs sequences in time-major order, longest first, so that each time step is one matrix product.

    The first slots hold the initial states, at the indices in ``lanes`` (one per sequence). ``slots`` maps
    every step to its packed row. Time steps are grouped into ``spans``, each lasting until the next sequence ends.
    """

    def __init__(self, sequences: RaggedSequences) -> None:
        lengths = sequences.lengths
        batch_size = len(sequences.lengths)
        active_counts = batch_size - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.concatenate(
            [[0], batch_size + np.cumsum(active_counts) - active_counts]
        )
        self.lanes = np.argsort(np.argsort(-lengths, kind="stable"))
        self.slots = offsets[sequences.positions + 1] + np.repeat(self.lanes, lengths)
        self.tick_starts = offsets[1:]
        self.spans = [
            _TimeSpan(
                range(start, stop),
                active_counts.item(start),
                offsets.item(start),
                offsets.item(start + 1),
            )
            for start, stop in pairwise(sorted({0, *lengths.tolist()}))
        ]

    def previous_slots(self, sequences: RaggedSequences) -> np.ndarray:
        """Map each step's slot to the slot of its previous hidden state."""
        shifted_slots = np.roll(self.slots, 1)
        shifted_slots[sequences.last_steps - sequences.lengths + 1] = self.lanes
        previous = np.zeros(len(self.lanes) + len(self.slots), int)
        previous[self.slots] = shifted_slots
        return previous


def _forward_layer(
    state: np.ndarray, weight_hh: np.ndarray, layout: _TimeMajorLayout
) -> None:
    """Convert one layer's input projections into its hidden states, in place."""
    weight_hh = _align_to_cache_line(weight_hh).T
    for span in layout.spans:
        previous, step_states = span.views(state)
        product = span.product
        buffer = np.empty(previous.shape, state.dtype)
        tanh = (
            _tanh_via_exp
            if span.size > _SMALL_BATCH_ROWS and state.dtype == np.float64
            else np.tanh
        )
        for current in step_states:
            current += product(previous, weight_hh, buffer)
            previous = tanh(current, current)


def _backward_layer(
    delta: np.ndarray,
    state: np.ndarray,
    weight_hh: np.ndarray,
    layout: _TimeMajorLayout,
) -> None:
    """Backpropagate one layer's gradients through all time steps, in place.

    A gradient whose square underflows is flushed to zero. Otherwise it would decay into the subnormal
    range, where arithmetic is many times slower and rounding can keep it non-zero indefinitely.
    """
    has_upstream_grad = np.logical_or.reduceat(
        (delta != 0).ravel(), layout.tick_starts * delta.shape[1]
    ).tolist()
    weight_hh = _align_to_cache_line(weight_hh.T).T
    flush_threshold = np.sqrt(np.finfo(delta.dtype).tiny)
    has_grad = False
    for span in reversed(layout.spans):
        preceding_delta, step_deltas = span.views(delta)
        product = span.product
        buffer = np.empty(preceding_delta.shape, delta.dtype)
        reversed_deltas = [*step_deltas[::-1], preceding_delta]
        tanh_grads = 1 - np.square(span.views(state)[1])
        for t, current, previous, tanh_grad in zip(
            reversed(span.ticks), reversed_deltas, reversed_deltas[1:], tanh_grads[::-1]
        ):
            if has_grad := has_grad or has_upstream_grad[t]:
                current *= tanh_grad
                if t % _FLUSH_INTERVAL == 0:
                    current[np.abs(current) < flush_threshold] = 0
                    has_grad = np.count_nonzero(current) > 0
                previous += product(current, weight_hh, buffer)


def _align_to_cache_line(matrix: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy. Every time step reads all of it, and a read spanning two lines costs double."""
    buffer = np.empty(matrix.nbytes + _CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        matrix.shape, matrix.dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    aligned[:] = matrix
    return aligned


def _tanh_via_exp(rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute tanh from exp, which is twice as fast as NumPy's tanh in double precision."""
    np.minimum(rows, _SATURATION_THRESHOLD, out=out)
    out *= 2
    np.exp(out, out=out)
    return np.divide(out - 1, out + 1, out=out)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
