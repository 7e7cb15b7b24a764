"""Jobs that turn the feature table into model input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staywatch.concurrency import run_concurrently
from staywatch.defaults import REPORTING_DATE
from staywatch.functions.parsing import quoted
from staywatch.models.experiments import TrainingSet
from staywatch.operators import cleaning, encoding
from staywatch.operators.features import Preparation
from staywatch.plans.tables import (
    load_sales_dataset,
    resolve_output_dir,
    load_or_import_model,
)
from staywatch.sources.model_store import (
    describe_model,
    load_encoder,
    load_model,
    save_encoder,
    save_model,
)


def select_model_columns(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Select the keys, unscaled numeric features and label from the feature table."""
    return encoding.select_model_columns(
        _build_feature_pipeline(spark, data_dir, as_of, clients).feature_table()
    )


def fit_max_scaler(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Fit the max scaler and return the signed maximum and null count of each numeric feature."""
    features_df = (
        _build_feature_pipeline(spark, data_dir, as_of, clients)
        .feature_histories()
        .rows()
    )
    return encoding.summarize_scaler(
        features_df, encoding.get_numeric_feature_names(features_df)
    )


def max_scale(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Return the feature table with each numeric feature divided by its maximum."""
    pipeline = _build_feature_pipeline(spark, data_dir, as_of, clients)
    extremes_df = pipeline.feature_extremes()
    maxima = encoding.fit_max_scaler(
        extremes_df, encoding.get_numeric_feature_names(extremes_df)
    )
    return encoding.max_scale(pipeline.feature_table(), maxima)


def fit_one_hot(
    spark: SparkSession, data_dir: str, clients: str | None = None
) -> DataFrame:
    """Fit the one-hot encoder and return each channel and grade level's position, line count and first row index."""
    return encoding.summarize_levels(
        _build_feature_pipeline(
            spark, data_dir, REPORTING_DATE, clients
        ).numbered_lines()
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    as_columns: bool = False,
    clients: str | None = None,
) -> DataFrame:
    """Return the clean lines with channel and grade one-hot encoded.

    The indicators form a single array column, so the schema does not depend on the data.
    Set ``as_columns`` for one column per level.
    """
    lines = load_sales_dataset(spark, data_dir, clients).clean_lines()
    if as_columns:
        return encoding.one_hot_encode(lines, encoding.fit_one_hot(lines))
    encoder = encoding.fit_encoder(lines.select(*encoding.CATEGORY_COLUMNS))
    return encoding.build_model_matrix(
        lines,
        encoder,
        list(map(quoted, lines.drop(*encoding.CATEGORY_COLUMNS).columns)),
    )


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Scale and encode the feature table, and save the fitted encoder under ``output`` for reuse."""
    pipeline = _build_feature_pipeline(spark, data_dir, as_of, clients)
    encoder, features_df = run_concurrently(
        spark, pipeline.encoder, pipeline.feature_table
    )
    save_encoder(spark, encoder, resolve_output_dir(spark, output, "encoder"))
    return encoding.build_model_matrix(features_df, encoder)


def first_n_clients(
    spark: SparkSession,
    data_dir: str,
    count: int = 100,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Build a training subset from the ``count`` lowest client IDs, using an encoder fitted on the full table."""
    pipeline = _build_feature_pipeline(spark, data_dir, as_of, clients)
    encoder = pipeline.encoder()
    selected_clients = cleaning.filter_first_n_clients(pipeline.profile, count)
    return encoding.build_model_matrix(
        pipeline.feature_table(only=selected_clients), encoder
    )


def encode_with_saved_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fitted_before: date = date(2019, 7, 1),
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Fit an encoder on lines ordered before ``fitted_before``, save and reload it, then encode all lines."""
    pipeline = _build_feature_pipeline(spark, data_dir, as_of, clients)
    path = resolve_output_dir(spark, output, "earlier-encoder")
    save_encoder(spark, pipeline.encoder(before=fitted_before), path)
    encoder = load_encoder(spark, path)
    unseen_count = encoder.count_unseen().alias("n_unseen")
    return encoding.build_model_matrix(
        pipeline.feature_table(), encoder, ("index", "client_id"), unseen_count
    )


def client_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Build and write the training set: each client's full sequence of feature vectors, with its label."""
    training_set = TrainingSet.build(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of)
    )
    return training_set.save(resolve_output_dir(spark, output, "sequences"))


def model_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Save the exported network with the current feature maxima, reload it and describe the reloaded model."""
    model = load_or_import_model(spark, data_dir)
    path = resolve_output_dir(spark, output, "imported-model")
    encoder = model.encoder.scaled_for(
        _build_feature_pipeline(spark, data_dir, as_of, clients).feature_extremes()
    )
    save_model(spark, model._replace(encoder=encoder), path)
    return describe_model(spark, load_model(spark, path))


def _build_feature_pipeline(
    spark: SparkSession, data_dir: str, as_of: date, clients: str | None
) -> Preparation:
    return Preparation(load_sales_dataset(spark, data_dir, clients, as_of=as_of))
