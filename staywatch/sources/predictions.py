"""Read and write the predictions CSV delivered to the sales team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.files import CSV_OPTIONS, write_csv

PREDICTION_SCHEMA = "client_id bigint, churn_prediction double"


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Replace the CSV files of ``client_id, churn_prediction`` under ``path``."""
    write_csv(predictions.select("client_id", "churn_prediction"), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_predictions`. Scores round-trip without loss of precision."""
    return spark.read.options(**CSV_OPTIONS).csv(path, schema=PREDICTION_SCHEMA)
