"""Serve predictions for a stream of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.models.prediction import join_request_scores, refresh_predictions
from staywatch.operators.ledger import Ledger
from staywatch.sources.keyed_table import KeyedTable
from staywatch.sources.model_store import ChurnModel
from staywatch.streaming.feeds import (
    BATCH_BYTES,
    StreamingJob,
    build_append_job,
    read_parquet_stream,
)

REQUEST_SCHEMA = "client_id bigint"


def read_requests_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the scoring requests under ``path`` as a stream."""
    return read_parquet_stream(spark, path, REQUEST_SCHEMA, batch_bytes)


def build_predictions_job(
    requests: DataFrame, dataset: Ledger, model: ChurnModel, output_dir: str
) -> StreamingJob:
    """Build a job that appends one prediction per request under ``output_dir``.

    The purchase history is static, so all clients are scored once for the dataset's as-of date and
    each request is a lookup. A restarted job reuses those scores.
    """
    scores_table = KeyedTable(
        requests.sparkSession, f"{output_dir}/scores", ["client_id"]
    )
    refresh_predictions(scores_table, dataset, model, f"as-of-{dataset.as_of}")
    return build_append_job(
        join_request_scores(requests, scores_table.read()), output_dir
    )
