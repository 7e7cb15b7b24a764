"""Jobs for the tabular classifier: a perceptron stacked with a k-nearest neighbours (k-NN) classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.defaults import REPORTING_DATE, SEED
from staywatch.functions.vectors import all_finite
from staywatch.models import client_patterns, perceptron, selection, stacking
from staywatch.operators import splits
from staywatch.plans.tables import (
    EMBEDDINGS_TABLE,
    MATRIX_TABLE,
    load_sales_dataset,
    resolve_output_dir,
    read_table,
    table_path,
)
from staywatch.sources.files import write_table
from staywatch.sources.numeric_table import (
    get_feature_names,
    load_numeric_table,
    split_features_and_target,
)
from staywatch.workspace import stage

log = logging.getLogger(__name__)


def train_test_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Deterministically split the usable rows into exact-size ``train`` and ``test`` sets, written under ``output``."""
    split_df = splits.train_test_split(_load_usable_rows(spark, data_dir), seed=seed)
    output_dir = resolve_output_dir(spark, output, "split")
    train_df = write_table(split_df.filter(~F.col("is_test")), f"{output_dir}/train")
    return train_df.unionByName(
        write_table(split_df.filter("is_test"), f"{output_dir}/test")
    ).drop("features")


def fit_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised perceptron on all usable rows and return its weights."""
    table = read_table(spark, data_dir, MATRIX_TABLE)
    return perceptron.fit_perceptron(
        _filter_usable_rows(split_features_and_target(table))
    ).weight_table(spark, get_feature_names(table))


def stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the perceptron on all usable rows and prepend its predicted class to each feature vector."""
    rows = _load_usable_rows(spark, data_dir)
    return stacking.stack_predictions(rows, [perceptron.fit_perceptron(rows)])


def knn_classify(
    spark: SparkSession, data_dir: str, k: int = stacking.DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Classify the unlabelled rows by majority vote of their exact ``k`` nearest labelled neighbours."""
    return stacking.knn_classify(*_load_unlabelled_and_labelled(spark, data_dir), k)


def approx_knn_classify(
    spark: SparkSession,
    data_dir: str,
    k: int = stacking.DEFAULT_NUM_NEIGHBOURS,
    probes: int = 8,
) -> DataFrame:
    """Classify the unlabelled rows with approximate k-NN, searching only the ``probes`` closest cells."""
    return stacking.knn_classify(
        *_load_unlabelled_and_labelled(spark, data_dir), k, probes
    ).drop("votes")


def knn_leave_one_out(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (1, 3, 5, 7, 9)
) -> DataFrame:
    """Compute leave-one-out accuracy for each number of neighbours in ``counts``."""
    return stacking.evaluate_leave_one_out(_load_usable_rows(spark, data_dir), counts)


def stacked_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Split a labelled table, fit the stacked classifier and predict on the test set.

    Unusable rows are quarantined under ``output``. ``table`` is an optional path to a delimited
    text file with a header row, used instead of the table in ``data_dir``.
    """
    if table is None:
        rows = load_numeric_table(spark, table_path(data_dir, MATRIX_TABLE))
    else:
        rows = stage(
            load_numeric_table(spark, table, separator=separator), "parsed-rows"
        )
    unusable_df = write_table(
        rows.filter(~F.col("usable")),
        resolve_output_dir(spark, output, "unusable-rows"),
    )
    log.info("Set aside %d unusable rows.", unusable_df.count())
    return stacking.fit_predict_stacked(
        splits.train_test_split(_filter_usable_rows(rows))
    )


def stacked_classifier_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = selection.DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Estimate the stacked classifier's accuracy with stratified cross-validation."""
    return selection.cross_validate(_load_usable_rows(spark, data_dir), folds=folds)


def classifier_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank stacked classifiers and their hyperparameters by cross-validated grid search, and save the best model."""
    leaderboard, best_model = selection.search_classifiers(
        _load_usable_rows(spark, data_dir), selection.build_candidate_grid()
    )
    if best_model is not None:
        selection.save_classifier(
            best_model, resolve_output_dir(spark, output, "best-classifier")
        )
    return leaderboard


def stacked_classifier_multiclass(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Run the stacked classifier on high-dimensional embeddings with multiclass labels."""
    embeddings_df = read_table(spark, data_dir, EMBEDDINGS_TABLE).select(
        F.col("vec_id").alias("row_id"),
        F.col("embedding").cast("array<double>").alias("features"),
        F.col("label").alias("target"),
    )
    usable_df = embeddings_df.filter(
        F.col("target").isNotNull()
        & (F.size("features") == width)
        & all_finite(F.col("features"))
    )
    predictions_df = stacking.fit_predict_stacked(splits.train_test_split(usable_df))
    return predictions_df.withColumnsRenamed({"row_id": "vec_id", "target": "label"})


def stacked_classifier_on_clients(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """Run the stacked classifier on client profiles, with churn as the target."""
    return client_patterns.classify_clients(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of).profile()
    )


def churned_lookalikes(
    spark: SparkSession,
    data_dir: str,
    k: int = stacking.DEFAULT_NUM_NEIGHBOURS,
    as_of: date = REPORTING_DATE,
    clients: str | None = None,
) -> DataFrame:
    """For each active client, find the churned clients with the most similar ordering pattern."""
    return client_patterns.find_churned_lookalikes(
        load_sales_dataset(spark, data_dir, clients, as_of=as_of).profile(), k
    )


def _filter_usable_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("usable").select("row_id", "features", "target")


def _load_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_usable_rows(
        load_numeric_table(spark, table_path(data_dir, MATRIX_TABLE))
    )


def _load_unlabelled_and_labelled(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the (unlabelled, labelled) rows with no missing features. Rows with a NaN target are in neither."""
    table = read_table(spark, data_dir, MATRIX_TABLE)
    unlabelled_df = split_features_and_target(
        table.filter(F.col("target").isNull())
    ).filter(F.col("n_missing") == 0)
    return unlabelled_df, _filter_usable_rows(split_features_and_target(table))
