"""k-NN and stacked perceptron/k-NN classifiers for DataFrames of ``row_id, features, target``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.vectors import majority_vote
from staywatch.models.neighbours import nearest_neighbours
from staywatch.models.perceptron import (
    Perceptron,
    PerceptronSettings,
    fit_perceptron,
    predicted_class,
)

DEFAULT_NUM_NEIGHBOURS = 3


def knn_classify(
    queries_df: DataFrame,
    train_df: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    probes: int | None = None,
) -> DataFrame:
    """Classify each query by majority vote of its ``k`` nearest training rows, dropping queries with no neighbours."""
    neighbours_df = nearest_neighbours(
        queries_df.select("row_id", "features"), train_df, k, probes
    ).filter(F.size("neighbours") > 0)
    return neighbours_df.withColumn(
        "winner", majority_vote(F.col("neighbours"))
    ).select(
        "row_id",
        F.col("neighbours.row_id").alias("neighbour_ids"),
        F.col("winner.label").alias("prediction"),
        F.col("winner.votes").cast("int").alias("votes"),
    )


def evaluate_leave_one_out(df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute the leave-one-out k-NN accuracy for each ``k`` in ``k_values``."""
    neighbours_df = nearest_neighbours(
        df.select("row_id", "features", "target"), df, max(k_values) + 1
    )
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["row_id"] != F.col("row_id")
    )
    trials_df = neighbours_df.filter(F.size("neighbours") > 1).select(
        "target", other_neighbours.alias("others")
    )
    trials_df = trials_df.withColumn("k", F.explode(F.lit(list(k_values))))
    is_correct = majority_vote(F.slice("others", 1, F.col("k")))["label"] == F.col(
        "target"
    )
    counts_df = trials_df.groupBy("k").agg(
        F.count("*").alias("n_rows"), F.count_if(is_correct).alias("n_correct")
    )
    return counts_df.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def stack_predictions(
    df: DataFrame, models: Sequence[Perceptron], model_index: Column | int = 0
) -> DataFrame:
    """Add the ``perceptron_class`` predicted by the model at ``model_index`` and prepend it to ``features``."""
    classified_df = df.withColumn(
        "perceptron_class", predicted_class(models, model_index)
    )
    return classified_df.withColumn(
        "features",
        F.array_prepend("features", F.coalesce("perceptron_class", F.lit(0.0))),
    )


@dataclass(frozen=True)
class StackedClassifier:
    """A k-NN classifier over the ``known`` training rows, with a perceptron's predicted class as an extra feature."""

    perceptron: Perceptron
    known: DataFrame
    k: int = DEFAULT_NUM_NEIGHBOURS
    by_distance: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: PerceptronSettings = PerceptronSettings(),
        k: int = DEFAULT_NUM_NEIGHBOURS,
    ) -> StackedClassifier:
        return cls(
            fit_perceptron(df, settings), df.select("row_id", "features", "target"), k
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``perceptron_class`` and ``prediction``, which are equal when ``k`` is 0."""
        stacked_df = stack_predictions(df, [self.perceptron])
        if not self.k:
            return stacked_df.drop("features").withColumn(
                "prediction", F.col("perceptron_class")
            )
        neighbours_df = nearest_neighbours(
            stacked_df, stack_predictions(self.known, [self.perceptron]), self.k
        )
        vote_result = majority_vote(F.col("neighbours"), self.by_distance)
        return neighbours_df.withColumn("prediction", vote_result["label"]).drop(
            "neighbours"
        )


def fit_predict_stacked(
    df: DataFrame,
    settings: PerceptronSettings = PerceptronSettings(),
    k: int = DEFAULT_NUM_NEIGHBOURS,
) -> DataFrame:
    """Fit on rows where ``is_test`` is false and predict the test rows. Both sets get a ``perceptron_class``."""
    df = df.select("row_id", "target", "is_test", "features")
    train_df = df.filter(~F.col("is_test"))
    model = StackedClassifier.fit(train_df, settings, k)
    train_predictions_df = stack_predictions(train_df, [model.perceptron]).drop(
        "features"
    )
    predictions_df = model.predict(df.filter("is_test")).unionByName(
        train_predictions_df, allowMissingColumns=True
    )
    target_type = df.schema["target"].dataType
    return predictions_df.withColumns(
        {
            name: F.col(name).cast(target_type)
            for name in ("perceptron_class", "prediction")
        }
    )
