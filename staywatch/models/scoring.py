"""Churn scoring over full purchase histories."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.models.batches import matrix, run_ends, rebatch_by_key
from staywatch.models.network import SequenceModel, RaggedSequences
from staywatch.models.segments import (
    SEGMENT_KEYS,
    SEGMENT_BATCH_SIZE,
    Segments,
    extract_states,
)
from staywatch.operators.histories import Histories

# A batch runs for as many time steps as its longest history, and the cost per step barely depends on batch size.
# Each task therefore buffers POOL_BYTES of steps and scores them in batches of HISTORIES_PER_GROUP similar-length histories.
POOL_BYTES = 32_000_000
HISTORIES_PER_GROUP = 128


def score_sequences(histories: Histories, model: SequenceModel) -> DataFrame:
    """Return one row per client with ``n_steps`` and the ``churn_prediction`` after its last step."""
    return _compute_scores(histories, model, by_day=False)


def score_history(histories: Histories, model: SequenceModel) -> DataFrame:
    """Return one row per client and order day with the cumulative ``n_steps`` and that day's ``churn_prediction``."""
    return _compute_scores(histories, model, by_day=True)


def score_with_function(
    histories: Histories, model: Callable[[np.ndarray], float]
) -> DataFrame:
    """Like :func:`score_sequences`, for any callable that maps a client's steps-by-features matrix to a scalar.

    A plain callable has no state to propagate between segments, so even a long history must fit in one
    task, at 8 bytes per value. This limit does not apply to a :class:`SequenceModel`, or to a callable with
    an ``aggregate_steps`` attribute, which is then used to score long histories. It takes a DataFrame of
    ``client_id, step, n_steps, features`` and returns one of ``client_id, n_steps, churn_prediction``.
    """

    def score_client(client_id: int, history: np.ndarray) -> float:
        result = np.asarray(model(history.copy()))
        if result.size != 1 or result.dtype.kind not in "biuf":
            raise ValueError(
                f"The model must give one number per client, but gave {result!r} for client {client_id}."
            )
        return float(result.item())

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lengths in rebatch_by_key(batches, ["client_id"]):
            end_offsets = np.cumsum(lengths)
            client_ids = rows["client_id"].to_numpy()[end_offsets - 1]
            scores = list(
                map(
                    score_client,
                    client_ids,
                    np.split(matrix(rows["features"]), end_offsets[:-1]),
                )
            )
            yield pa.record_batch(
                {
                    "client_id": client_ids,
                    "n_steps": lengths,
                    "churn_prediction": scores,
                }
            )

    schema = "client_id bigint, n_steps bigint, churn_prediction double"
    scores_df = histories.short_in_order().mapInArrow(score_partition, schema)
    if histories.long is None:
        return scores_df
    if aggregate_fn := getattr(model, "aggregate_steps", None):
        steps_df = histories.long.select(
            "client_id", "step", "n_steps", histories.vector.alias("features")
        )
        return scores_df.unionByName(aggregate_fn(steps_df))
    unsegmented_df = Histories(
        histories.long, None, 0, vector=histories.vector
    ).short_in_order()
    return scores_df.union(unsegmented_df.mapInArrow(score_partition, schema))


def make_behaviour_change_scorer(recency_index: int) -> Callable[[np.ndarray], float]:
    """Build a heuristic scorer that needs no training.

    The log-odds are the distance between the mean feature vectors of a history's two halves, plus the
    last value of the feature at ``recency_index``.
    """

    def model(history: np.ndarray) -> float:
        first_half, second_half = np.split(history, [len(history) // 2])
        log_odds = (
            np.linalg.norm(first_half.mean(axis=0) - second_half.mean(axis=0))
            + history[-1, recency_index]
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def aggregate_steps(steps_df: DataFrame) -> DataFrame:
        values_df = steps_df.select(
            "client_id",
            "n_steps",
            "step",
            F.posexplode("features").alias("input", "value"),
        )
        # Treat null features as NaN, to match the NumPy history matrix.
        value = F.coalesce("value", F.lit(np.nan))
        is_first_half = F.expr("step < n_steps div 2")
        mean_diff = F.avg(F.when(is_first_half, value)) - F.avg(
            F.when(~is_first_half, value)
        )
        feature_stats_df = values_df.groupBy("client_id", "n_steps", "input").agg(
            F.coalesce(mean_diff, F.lit(np.nan)).alias("change"),
            F.max_by(value, "step").alias("last"),
        )
        sorted_stats = F.sort_array(F.collect_list(F.struct("input", "change", "last")))
        sum_of_squares = F.aggregate(
            sorted_stats["change"], F.lit(0.0), lambda acc, x: acc + x * x
        )
        log_odds = F.sqrt(sum_of_squares) + F.element_at(
            sorted_stats["last"], recency_index + (recency_index >= 0)
        )
        return feature_stats_df.groupBy("client_id", "n_steps").agg(
            (1 / (1 + F.exp(-log_odds))).alias("churn_prediction")
        )

    model.aggregate_steps = aggregate_steps
    return model


def _compute_scores(
    histories: Histories, model: SequenceModel, by_day: bool
) -> DataFrame:
    date_cols = ["date_order"] if by_day else []
    short_scores_df = _run_inference(
        histories.short_in_order(*date_cols), model, ["client_id"], date_cols
    )
    if histories.long is None:
        return short_scores_df
    segments = Segments(histories)
    steps_df = segments.rows if by_day else segments.rows.filter(F.col("segment") == 0)
    long_scores_df = _run_inference(
        segments.feed(steps_df, segments.start_states(model), "step", *date_cols),
        model,
        SEGMENT_KEYS,
        date_cols,
    )
    if by_day:
        latest_prediction = F.max_by("churn_prediction", "n_steps").alias(
            "churn_prediction"
        )
        long_scores_df = long_scores_df.groupBy("client_id", *date_cols).agg(
            F.max("n_steps").alias("n_steps"), latest_prediction
        )
    return short_scores_df.unionByName(long_scores_df)


def _run_inference(
    steps_df: DataFrame, model: SequenceModel, keys: list[str], date_cols: list[str]
) -> DataFrame:
    """Stream sorted steps through the model and emit a prediction at the end of each sequence or day."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, lengths in rebatch_by_key(
            batches, keys, SEGMENT_BATCH_SIZE, POOL_BYTES
        ):
            sequences = RaggedSequences(matrix(rows["features"]), lengths)
            scores = np.empty(len(rows))
            state_rows = rows.drop_columns("features").combine_chunks()
            for row_indices, group in sequences.by_length(HISTORIES_PER_GROUP):
                start_states = extract_states(
                    state_rows.take(row_indices), "start", group, model.state_size
                )
                scores[row_indices], _ = model.advance(group, start_states)
            steps = (
                rows["step"].to_numpy()
                if "step" in rows.column_names
                else sequences.positions
            )
            output_indices = run_ends(rows, keys + date_cols)
            result = rows.select(["client_id", *date_cols]).take(output_indices)
            result = result.append_column(
                "n_steps", pa.array(steps[output_indices] + 1)
            )
            yield from result.append_column(
                "churn_prediction", pa.array(scores[output_indices], pa.float64())
            ).to_batches()

    date_field = "date_order date, " if date_cols else ""
    return steps_df.mapInArrow(
        score_partition,
        f"client_id bigint, {date_field}n_steps bigint, churn_prediction double",
    )
