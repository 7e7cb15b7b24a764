"""Compute churn scores from sales data and a saved model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import REPORTING_DATE
from staywatch.functions.numbers import sum_where
from staywatch.models.scoring import score_sequences
from staywatch.operators.cleaning import filter_by_client_ids
from staywatch.operators.encoding import CATEGORY_COLUMNS
from staywatch.operators.features import Preparation
from staywatch.operators.histories import Histories
from staywatch.operators.ledger import Ledger
from staywatch.operators.skew import join_group_summary
from staywatch.sources.clients import ClientIds, client_ids_to_df, load_client_ids
from staywatch.sources.keyed_table import KeyedTable
from staywatch.sources.model_store import ChurnModel
from staywatch.sources.predictions import read_predictions, write_predictions


def build_model_input(
    pipeline: Preparation, model: ChurnModel, only: ClientIds | None = None
) -> Histories:
    """Encode client histories as model input. If the model has no scaling maxima, use those of all clean clients."""
    return pipeline.feature_histories(only).encoded(
        model.encoder.scaled_for(pipeline.feature_extremes())
    )


def score_clients(
    pipeline: Preparation, model: ChurnModel, only: ClientIds | None = None
) -> DataFrame:
    """Score all clean clients, or those in ``only``. A score does not depend on which other clients are scored."""
    return score_sequences(build_model_input(pipeline, model, only), model.network)


def join_request_scores(requests_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Left join scores onto batch or streaming requests: one row per request, with null for unscored clients."""
    return join_group_summary(
        requests_df,
        scores_df.select("client_id", "churn_prediction"),
        ["client_id"],
        "left",
    )


def predict_churn(
    spark: SparkSession,
    lines_path: str,
    clients_path: str,
    model: ChurnModel,
    *,
    client_ids: ClientIds | None = None,
    requests_path: str | None = None,
    output: str | None = None,
    quarantine: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score the requested clients from raw files, and write the predictions as CSV if ``output`` is given.

    ``requests_path`` takes precedence over ``client_ids``. Duplicate ids are kept, and unscorable ids get null.
    """
    if requests_path is None and client_ids is None:
        raise ValueError(
            "Name the clients to score, either as ids or as a request file."
        )
    requests_df = (
        client_ids_to_df(spark, client_ids)
        if requests_path is None
        else load_client_ids(spark, requests_path)
    )
    dataset = Ledger.load(spark, lines_path, clients_path, quarantine, as_of=as_of)
    predictions_df = join_request_scores(
        requests_df, score_clients(Preparation(dataset), model, requests_df)
    )
    if output is None:
        return predictions_df
    write_predictions(predictions_df, output)
    return read_predictions(spark, output)


def audit_request_scores(
    pipeline: Preparation,
    model: ChurnModel,
    requests_df: DataFrame,
    training_clients_df: DataFrame,
) -> DataFrame:
    """Score requests with a previously fitted model, and report how much of each history was unseen in training.

    Returns one row per request: ``in_training``, ``n_steps``, ``n_unseen_steps`` (steps with a new channel or grade),
    the current ``churned`` label and ``churn_prediction``. A client that cannot be scored gets false, zeros and nulls.
    """
    clients_df = filter_by_client_ids(
        pipeline.profile.select("client_id", "churned"), requests_df
    )
    group_cols = dict.fromkeys(
        [
            *CATEGORY_COLUMNS,
            *(model.encoder.table.columns if model.encoder.table else ()),
        ]
    )
    levels_df = model.encoder.locate(
        pipeline.ledger.totals(*group_cols, members=clients_df)
    )
    n_unseen_steps = sum_where(
        model.encoder.count_unseen() > 0, F.col("n_lines")
    ).alias("n_unseen_steps")
    client_stats_df = levels_df.groupBy("client_id").agg(
        n_unseen_steps, F.max("churned").alias("churned")
    )
    in_training_df = training_clients_df.select(
        "client_id", F.lit(True).alias("in_training")
    )
    scored_df = (
        score_clients(pipeline, model, requests_df)
        .join(client_stats_df, "client_id")
        .join(in_training_df, "client_id", "left")
    )
    joined_df = join_group_summary(requests_df, scored_df, ["client_id"], "left")
    filled_df = joined_df.fillna(
        {"in_training": False, "n_steps": 0, "n_unseen_steps": 0}
    )
    return filled_df.select(
        "client_id",
        "in_training",
        "n_steps",
        "n_unseen_steps",
        "churned",
        "churn_prediction",
    )


def refresh_predictions(
    table: KeyedTable,
    dataset: Ledger,
    model: ChurnModel,
    delivery_id: str,
    only: ClientIds | None = None,
) -> None:
    """Upsert new scores into ``table`` with the dataset's as-of date. Idempotent for a given ``delivery_id``."""
    if delivery_id not in table.deliveries():
        scores_df = score_clients(Preparation(dataset), model, only).drop("n_steps")
        table.upsert(
            scores_df.withColumn("scored_as_of", F.lit(dataset.as_of)), delivery_id
        )
