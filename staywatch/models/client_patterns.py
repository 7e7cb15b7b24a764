"""Tabular classifiers applied to client profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.models.neighbours import nearest_neighbours
from staywatch.models.stacking import DEFAULT_NUM_NEIGHBOURS, fit_predict_stacked
from staywatch.operators.encoding import FeatureEncoder, InputFeature
from staywatch.operators.splits import train_test_split
from staywatch.workspace import stage

# Features that describe a client's ordering behaviour, excluding recency.
ORDER_PATTERN_FEATURES = (
    "mean_order_freq",
    "median_order_freq",
    "q100_order_freq",
    "days_with_order",
    "order_count",
)

PROFILE_FEATURES = (
    "mean_order_freq",
    "median_order_freq",
    "days_since_last_order",
    "days_with_order",
    "order_count",
    "q100_order_freq",
)


def find_churned_lookalikes(
    profile_df: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` churned clients with the most similar ordering pattern for each active client."""
    clients = stage(
        profile_df.select("client_id", "churned", *ORDER_PATTERN_FEATURES), "patterns"
    )
    features_df = _to_scaled_features(
        clients, ORDER_PATTERN_FEATURES, fitted_on=clients
    )
    neighbours_df = nearest_neighbours(
        features_df.filter(F.col("target") == 0),
        features_df.filter(F.col("target") == 1),
        k,
    )
    return neighbours_df.select("row_id", F.posexplode("neighbours")).select(
        F.col("row_id").alias("client_id"),
        (F.col("pos") + 1).alias("neighbour_rank"),
        F.col("col.row_id").alias("neighbour_id"),
        F.sqrt("col.squared_distance").alias("distance"),
    )


def classify_clients(profile_df: DataFrame) -> DataFrame:
    """Train the stacked classifier on 75% of the clients and predict churn for the rest.

    The features include the inputs of the churn rule (target leakage), so this measures fit, not forecasting ability.
    """
    clients = stage(
        profile_df.select("client_id", "churned", *PROFILE_FEATURES), "profiles"
    )
    clients = train_test_split(clients, "client_id")
    predictions_df = fit_predict_stacked(
        _to_scaled_features(
            clients, PROFILE_FEATURES, fitted_on=clients.filter(~F.col("is_test"))
        )
    )
    return predictions_df.withColumnsRenamed(
        {"row_id": "client_id", "target": "churned"}
    )


def _to_scaled_features(
    clients: DataFrame, columns: Sequence[str], fitted_on: DataFrame
) -> DataFrame:
    """Build a labelled feature table from ``columns``, each scaled by its maximum in ``fitted_on``."""
    features = (
        FeatureEncoder(tuple(map(InputFeature, columns))).scaled_for(fitted_on).vector()
    )
    features_df = clients.withColumn("features", features).drop(*columns)
    return features_df.withColumnsRenamed({"client_id": "row_id", "churned": "target"})
