"""Distributed execution of a recurrent model over histories that are too long for one task.

Each long history is split into segments, numbered backwards from 0 at its end. Every segment needs
the end state of its predecessor. These states are first estimated from each predecessor's last steps.
All segments then run in parallel from the estimates, and any segment whose start state changes is
recomputed, until convergence. The fixed point equals the sequential result for any model. A model
whose memory is shorter than :data:`WARM_UP_STEPS` converges in one pass, and one with unbounded memory
needs one more pass for every :data:`SEGMENTS_PER_CHAIN` segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.models.batches import (
    PARTIAL_SCHEMA,
    tree_sum,
    lists,
    matrix,
    to_partial_sums_batch,
    rebatch_by_key,
)
from staywatch.models.network import RecurrentNetwork, SequenceModel, RaggedSequences
from staywatch.operators.histories import Histories
from staywatch.operators.skew import get_shuffle_partitions, join_group_summary
from staywatch.workspace import stage

SEGMENT_STEPS = 16_384
WARM_UP_STEPS = 8_192

# Minimum number of sequences a task scores per batch, since a single sequence runs at a third of the speed.
SEGMENT_BATCH_SIZE = 12

# Maximum number of consecutive segments through which one task propagates a state or gradient, loading one at a time.
SEGMENTS_PER_CHAIN = 32

# State differences below this tolerance are treated as floating-point rounding error.
STATE_TOLERANCE = 1e-13

SEGMENT_KEYS = ["client_id", "segment"]
_CHAIN_KEYS = ["client_id", "leg"]


class Segments:
    """Long client histories, split into segments."""

    def __init__(self, histories: Histories) -> None:
        steps_after = F.col("n_steps") - 1 - F.col("step")
        segment_cols = {
            "segment": F.floor(steps_after / SEGMENT_STEPS),
            "steps_left": steps_after % SEGMENT_STEPS,
        }
        self.rows = histories.long.withColumns(segment_cols)
        self._vector = histories.vector
        # Use at least one task per core, and more only if each still has enough segments to batch.
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            num_cores,
            min(
                get_shuffle_partitions(self.rows),
                histories.long_steps // (2 * SEGMENT_BATCH_SIZE * SEGMENT_STEPS),
            ),
        )

    def feed(
        self,
        rows: DataFrame,
        states_df: DataFrame | None,
        *columns: str,
        relay: Sequence[str] = (),
        order: Sequence[str] = SEGMENT_KEYS,
    ) -> DataFrame:
        """Sort ``rows`` within partitions by ``order`` and step, attaching ``states_df`` to each segment's last row.

        Segments with the same values in the ``relay`` columns are placed in the same partition.
        """
        rows, state_cols = rows.repartition(self._tasks, *SEGMENT_KEYS), []
        if states_df is not None:
            state_cols = [
                name for name in states_df.columns if name not in SEGMENT_KEYS
            ]
            last_row_only = {
                name: F.when(F.col("steps_left") == 0, F.col(name))
                for name in state_cols
            }
            rows = rows.join(states_df, SEGMENT_KEYS, "left").withColumns(last_row_only)
        sorted_df = (
            rows.repartition(self._tasks, *relay) if relay else rows
        ).sortWithinPartitions(*order, "step")
        return sorted_df.select(
            *SEGMENT_KEYS, *columns, *state_cols, self._vector.alias("features")
        )

    def start_states(self, model: SequenceModel) -> DataFrame:
        """Compute the ``start`` state of every segment that has a predecessor."""
        predecessors_df = self.rows.filter(F.col("segment") > 0)
        warm_up_df = predecessors_df.filter(F.col("steps_left") < WARM_UP_STEPS)
        starts_df = stage(
            _propagate_states(self.feed(warm_up_df, None), model), "states"
        )
        propagated_df = _propagate_states(self.feed(predecessors_df, starts_df), model)
        max_abs_diff = F.array_max(
            F.zip_with("start", "guess", lambda new, old: F.abs(new - old))
        )
        start = F.coalesce("start", "guess").alias("start")
        has_changed = max_abs_diff > STATE_TOLERANCE
        while True:
            compared_df = starts_df.withColumnRenamed("start", "guess").join(
                propagated_df, SEGMENT_KEYS, "left"
            )
            compared_df = stage(
                compared_df.select(*SEGMENT_KEYS, start, has_changed.alias("moved")),
                "states",
            )
            starts_df = compared_df.drop("moved")
            unconverged_df = compared_df.filter(F.col("moved") & (F.col("segment") > 0))
            if unconverged_df.isEmpty():
                return starts_df
            chains_df = unconverged_df.groupBy(
                "client_id", _chain_index().alias("leg")
            ).agg(F.max("segment").alias("earliest"))
            pending_df = join_group_summary(
                predecessors_df.withColumn("leg", _chain_index()),
                chains_df,
                _CHAIN_KEYS,
            ).filter("segment <= earliest")
            propagated_df = _propagate_states_sequentially(
                self.feed(
                    pending_df, compared_df, relay=_CHAIN_KEYS, order=["client_id"]
                ),
                model,
            )
            # Only check chain boundaries: segments within a chain have already run from their new start states.
            has_changed = (max_abs_diff > STATE_TOLERANCE) & (
                (F.col("segment") + 1) % SEGMENTS_PER_CHAIN == 0
            )

    def probabilities(self, network: RecurrentNetwork) -> DataFrame:
        """Return one row per client and network ``output``, with the ``churn_prediction`` after the last step."""

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, lengths in rebatch_by_key(
                batches, SEGMENT_KEYS, SEGMENT_BATCH_SIZE
            ):
                sequences = RaggedSequences(matrix(rows["features"]), lengths)
                scores = network.probabilities(
                    sequences,
                    extract_states(rows, "start", sequences, network.state_size),
                )
                client_ids = rows["client_id"].to_numpy()[sequences.last_steps]
                yield pa.record_batch(
                    {"client_id": client_ids, "scores": _states_to_list_array(scores)}
                )

        steps_df = self.feed(
            self.rows.filter(F.col("segment") == 0), self.start_states(network)
        )
        scores_df = steps_df.mapInArrow(
            score_partition, "client_id bigint, scores array<double>"
        )
        return scores_df.select(
            "client_id", F.posexplode("scores").alias("output", "churn_prediction")
        )

    def gradient(self, network: RecurrentNetwork) -> dict[str, np.ndarray]:
        """Compute the total ``loss`` and ``gradient`` of these histories against their ``label`` column.

        The gradient is backpropagated from each segment to its predecessor until it reaches the start of the
        history, or is exactly zero so that earlier steps cannot contribute. Each pass covers earlier segments.
        """
        starts_df = self.start_states(network)
        first_segment = 0
        num_segments = 2
        steps_df = self.feed(
            self.rows.filter(F.col("segment") < num_segments),
            starts_df,
            "label",
            "step",
            relay=["client_id"],
        )
        totals = {"loss": np.zeros(1), "gradient": np.zeros(network.weights.size)}
        while True:
            gradients_df = stage(
                _backpropagate_segments(steps_df, network), "gradients"
            )
            num_parts, num_unfinished = gradients_df.agg(
                F.max("part") + 1, F.count("end")
            ).first()
            for name, total in tree_sum(
                gradients_df.select("name", "part", "vector").dropna(), num_parts or 0
            ).items():
                totals[name] += total
            if not num_unfinished:
                return totals
            end_grads_df = gradients_df.select(*SEGMENT_KEYS, "end").dropna()
            first_segment = first_segment + num_segments
            num_segments = min(4 * num_segments, SEGMENTS_PER_CHAIN)
            pending_df = self.rows.filter(
                F.col("segment").between(
                    first_segment, first_segment + num_segments - 1
                )
            )
            pending_df = join_group_summary(
                pending_df, end_grads_df.select("client_id"), ["client_id"], "left_semi"
            )
            steps_df = self.feed(
                pending_df,
                starts_df.join(end_grads_df, SEGMENT_KEYS, "full"),
                "step",
                relay=["client_id"],
            )


def _chain_index() -> Column:
    return F.floor(F.col("segment") / SEGMENTS_PER_CHAIN)


def extract_states(
    rows: pa.Table,
    name: str,
    sequences: RaggedSequences,
    size: int,
    fill_value: float = 0.0,
) -> np.ndarray:
    """Return the vector in column ``name`` of each sequence's last row, using ``fill_value`` if null or absent."""
    states = np.full((len(sequences.lengths), size), fill_value)
    if name in rows.column_names:
        last_values = rows[name].take(sequences.last_steps)
        states[last_values.is_valid().to_numpy()] = matrix(
            last_values.drop_null(), size
        )
    return states


def _propagate_states(steps_df: DataFrame, model: SequenceModel) -> DataFrame:
    """Run the model over each segment and return its end state as the ``start`` of the next segment."""

    def propagate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, lengths in rebatch_by_key(batches, SEGMENT_KEYS, SEGMENT_BATCH_SIZE):
            sequences = RaggedSequences(matrix(rows["features"]), lengths)
            _, end_states = model.advance(
                sequences, extract_states(rows, "start", sequences, model.state_size)
            )
            client_ids, segments = (
                rows[key].to_numpy()[sequences.last_steps] for key in SEGMENT_KEYS
            )
            yield pa.record_batch(
                {
                    "client_id": client_ids,
                    "segment": segments - 1,
                    "start": _states_to_list_array(end_states),
                }
            )

    return steps_df.mapInArrow(
        propagate_partition, "client_id bigint, segment bigint, start array<double>"
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table, RaggedSequences]]:
    """Yield the client ID, segment number, rows and feature sequence of each segment in a partition."""
    for chunk, lengths in rebatch_by_key(batches, SEGMENT_KEYS):
        for end, length in zip(np.cumsum(lengths), lengths):
            rows = chunk.slice(end - length, length)
            client_id, segment = (rows[key][0].as_py() for key in SEGMENT_KEYS)
            yield client_id, segment, rows, RaggedSequences(
                matrix(rows["features"]), np.array([length])
            )


def _propagate_states_sequentially(
    steps_df: DataFrame, model: SequenceModel
) -> DataFrame:
    """Like :func:`_propagate_states`, but in time order, immediately rerunning segments whose start state changed."""

    def propagate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        propagated_states = {}
        for client_id, segment, rows, sequences in _iter_segments(batches):
            estimated_state = extract_states(rows, "start", sequences, model.state_size)
            start_state = propagated_states.get((client_id, segment), estimated_state)
            if (
                rows["moved"][-1].as_py()
                or not np.abs(start_state - estimated_state).max() <= STATE_TOLERANCE
            ):
                _, end_state = model.advance(sequences, start_state)
                propagated_states = {(client_id, segment - 1): end_state}
                yield pa.record_batch(
                    {
                        "client_id": [client_id],
                        "segment": [segment - 1],
                        "start": _states_to_list_array(end_state),
                    }
                )

    return steps_df.mapInArrow(
        propagate_partition, "client_id bigint, segment bigint, start array<double>"
    )


def _backpropagate_segments(
    steps_df: DataFrame, network: RecurrentNetwork
) -> DataFrame:
    """Backpropagate through each client's segments sequentially.

    Each output row holds either an ``end`` state gradient for the next pass or a partition's partial sums.
    """

    def backpropagate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(network.weights.size)
        pending_grads = {}
        for client_id, segment, rows, sequences in _iter_segments(batches):
            labels = extract_states(rows, "label", sequences, network.outputs, np.nan)
            start_state, end_grad = (
                extract_states(rows, name, sequences, network.state_size)
                for name in ("start", "end")
            )
            end_grad = pending_grads.pop((client_id, segment), end_grad)
            if segment and not end_grad.any():
                continue
            result = network.gradient(
                sequences,
                np.full_like(labels, np.nan) if segment else labels,
                start_state,
                end_grad,
            )
            loss = loss + result.loss
            gradient = gradient + result.weights
            if rows["step"][0].as_py() and result.start.any():
                pending_grads[client_id, segment + 1] = result.start
        client_ids, segments = np.array(list(pending_grads), np.int64).reshape(-1, 2).T
        end_grads = np.reshape(list(pending_grads.values()), (-1, network.state_size))
        end_grads = pa.table(
            {
                "client_id": client_ids,
                "segment": segments,
                "end": _states_to_list_array(end_grads),
            }
        )
        partial_sums = pa.table(
            to_partial_sums_batch(
                TaskContext.get().partitionId(), {"loss": [loss], "gradient": gradient}
            )
        )
        yield from pa.concat_tables(
            [end_grads, partial_sums], promote_options="default"
        ).to_batches()

    return steps_df.mapInArrow(
        backpropagate_partition,
        f"client_id bigint, segment bigint, end array<double>, {PARTIAL_SCHEMA}",
    )


def _states_to_list_array(states: np.ndarray) -> pa.ListArray:
    return lists(states.astype(float).ravel(), np.full(len(states), states.shape[1]))
