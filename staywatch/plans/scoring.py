"""Jobs that score clients with the saved recurrent network and build reports from the scores.

They load the saved model at ``model`` if given, and otherwise the exported network in the data directory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import REPORTING_DATE
from staywatch.models import prediction, scoring
from staywatch.operators import score_reports
from staywatch.operators.encoding import InputFeature
from staywatch.operators.features import Preparation
from staywatch.plans import tables
from staywatch.plans.tables import (
    load_sales_dataset,
    resolve_output_dir,
    load_or_import_model,
    table_path,
)
from staywatch.sources import predictions
from staywatch.sources.files import fingerprint_tables
from staywatch.sources.keyed_table import KeyedTable
from staywatch.sources.model_store import import_encoder


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Score the requested clients end to end: read the raw sales lines and write a predictions file."""
    return prediction.predict_churn(
        spark,
        table_path(data_dir, tables.LINES_TABLE),
        tables.resolve_clients_path(data_dir, clients),
        load_or_import_model(spark, data_dir, model),
        requests_path=table_path(data_dir, tables.REQUESTS_TABLE),
        output=resolve_output_dir(spark, output, "requested-predictions"),
        quarantine=resolve_output_dir(spark, output, "quarantine"),
        as_of=as_of,
    )


def score_sequences(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Score every client's full purchase history."""
    pipeline = Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
    return prediction.score_clients(
        pipeline, load_or_import_model(spark, data_dir, model)
    )


def score_with_custom_model(
    spark: SparkSession,
    data_dir: str,
    model: Callable | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Score every client's full history with a Python callable, by default the behaviour change scorer.

    The callable takes a matrix with one row per line, encoded as for the exported network, and returns a scalar.
    """
    pipeline = Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
    encoder = import_encoder(
        tables.read_table(spark, data_dir, tables.NETWORK_INPUTS_TABLE)
    )
    histories = pipeline.feature_histories().encoded(
        encoder.scaled_for(pipeline.feature_extremes())
    )
    if model is None:
        model = scoring.make_behaviour_change_scorer(
            encoder.inputs.index(InputFeature("days_since_last_order"))
        )
    return scoring.score_with_function(histories, model)


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Write the scores of all clients as CSV, then read them back and return them."""
    path = resolve_output_dir(spark, output, "all-predictions")
    predictions.write_predictions(
        score_sequences(spark, data_dir, model, as_of, clients), path
    )
    return predictions.read_predictions(spark, path)


def score_history(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Compute each client's churn score over its order days, to help explain the final score."""
    churn_model = load_or_import_model(spark, data_dir, model)
    histories = prediction.build_model_input(
        Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of)),
        churn_model,
    )
    return scoring.score_history(histories, churn_model.network)


def score_quality(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Evaluate the scores against the churn label."""
    pipeline = Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
    scores_df = prediction.score_clients(
        pipeline, load_or_import_model(spark, data_dir, model)
    )
    return score_reports.score_quality(scores_df.join(pipeline.profile, "client_id"))


def score_backtest(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    cutoff: date = date(2019, 3, 22),
    clients: str | None = None,
) -> DataFrame:
    """Score clients as of ``cutoff`` and report, by score decile, how many were inactive afterwards."""
    dataset = load_sales_dataset(spark, data_dir, clients)
    scores_df = prediction.score_clients(
        Preparation(dataset.until(cutoff)), load_or_import_model(spark, data_dir, model)
    )
    return score_reports.score_backtest(dataset, scores_df, cutoff)


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Aggregate revenue at risk, based on the churn scores, by branch and relationship quality."""
    dataset = load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    scores_df = prediction.score_clients(
        Preparation(dataset), load_or_import_model(spark, data_dir, model)
    )
    return score_reports.revenue_at_risk(dataset, scores_df)


def retention_call_list(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    per_branch: int = 10,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Return each branch's top ``per_branch`` non-churned clients by revenue at risk."""
    pipeline = Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
    active_df = pipeline.profile.filter(F.col("churned") == 0)
    scores_df = prediction.score_clients(
        pipeline, load_or_import_model(spark, data_dir, model), only=active_df
    )
    return score_reports.retention_call_list(
        pipeline.ledger, active_df.join(scores_df, "client_id"), per_branch
    )


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    last_close: date = date(2019, 8, 31),
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Store all scores as of the last monthly close, then rescore the requested clients and upsert them.

    Idempotent: a rerun is a no-op unless the lines, clients, requests, model or either date have changed.
    """
    dataset = load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    churn_model = load_or_import_model(spark, data_dir, model)
    table = KeyedTable(
        spark, resolve_output_dir(spark, output, "current-predictions"), ["client_id"]
    )
    requests_df = tables.read_requests(spark, data_dir)
    prediction.refresh_predictions(
        table,
        dataset.until(last_close, "date_invoice"),
        churn_model,
        f"all-{last_close}",
    )
    input_paths = [
        table_path(data_dir, name)
        for name in (tables.LINES_TABLE, tables.REQUESTS_TABLE)
    ]
    input_fingerprint = f"{fingerprint_tables(spark, *input_paths, tables.resolve_clients_path(data_dir, clients))} {last_close} {churn_model.encoder}"
    version = hashlib.sha256(
        input_fingerprint.encode() + churn_model.network.weights.tobytes()
    ).hexdigest()[:16]
    prediction.refresh_predictions(
        table, dataset, churn_model, f"requested-{as_of}-{version}", only=requests_df
    )
    return table.read_changes()
