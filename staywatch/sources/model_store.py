"""Model persistence: network weights plus the feature order, category levels and maxima they expect.

A model is stored as a single Parquet table with one row per tensor and one per input, so its parts are
always overwritten together. A standalone encoder uses the same schema without the tensor rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staywatch.models.network import RecurrentNetwork
from staywatch.operators.encoding import FeatureEncoder, InputFeature, LevelTable
from staywatch.sources.files import require_columns, create_small_df, write_table
from staywatch.workspace import stage

# Cap on rows collected to the driver, far above any real model. Level tables are not collected and have no limit.
MAX_MODEL_ROWS = 20_000

_SCHEMA = "kind string, name string, position bigint, category string, shape array<int>, values array<double>"


class ChurnModel(NamedTuple):
    """A network, the encoder that produces its input, and its output names."""

    network: RecurrentNetwork
    encoder: FeatureEncoder
    outputs: tuple[str, ...] = ("churned",)


class _ModelEntry(NamedTuple):
    """A row of the model table. ``kind`` is layers, output, tensor, indicator or number (which stores its maximum).

    A level table adds one ``levels`` entry per column and one ``level`` entry per row.
    """

    kind: str
    name: str | None = None
    position: int | None = None
    category: str | None = None
    shape: Sequence[int] | None = None
    values: Sequence[float | None] | None = None


def import_model(
    weights_df: DataFrame, inputs_df: DataFrame, layers: int = 2
) -> ChurnModel:
    """Import an externally trained network that was exported without maxima.

    ``weights_df`` has ``tensor_name, tensor_shape, tensor_values``. See :func:`import_encoder` for ``inputs_df``.
    """
    encoder = import_encoder(inputs_df)
    tensors = _collect_model_rows(
        weights_df, ["tensor_name", "tensor_shape", "tensor_values"], "network weights"
    )
    return ChurnModel(_build_network(tensors, encoder.width, layers), encoder)


def import_encoder(inputs_df: DataFrame) -> FeatureEncoder:
    """Build an encoder without maxima from ``input_position, source_column, category`` (null for numeric inputs)."""
    rows = _collect_model_rows(
        inputs_df, ["input_position", "source_column", "category"], "network inputs"
    )
    rows.sort(key=lambda row: row.input_position)
    if [row.input_position for row in rows] != list(range(len(rows))):
        raise ValueError(
            "The network's input positions must run from 0 without gaps or repeats."
        )
    return FeatureEncoder(
        tuple(
            InputFeature(row.source_column, row.category is not None, row.category)
            for row in rows
        )
    )


def save_model(spark: SparkSession, model: ChurnModel, path: str) -> None:
    """Save a model to ``path``, overwriting any existing one."""
    write_table(_model_to_df(spark, model), path)


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Load a model from ``path``, raising if tensors are missing or their shapes do not match the inputs."""
    entries, encoder = _load_entries_and_encoder(spark, path)
    layers = next((entry.position for entry in entries if entry.kind == "layers"), 0)
    tensors = [
        (entry.name, entry.shape, entry.values)
        for entry in entries
        if entry.kind == "tensor"
    ]
    outputs = (
        tuple(entry.name for entry in _get_sorted_entries(entries, "output"))
        or ChurnModel._field_defaults["outputs"]
    )
    return ChurnModel(
        _build_network(tensors, encoder.width, layers, len(outputs)), encoder, outputs
    )


def save_encoder(spark: SparkSession, encoder: FeatureEncoder, path: str) -> None:
    """Save the feature order, levels and maxima to ``path``, overwriting any existing ones."""
    write_table(_union_encoder_entries(spark, [], encoder), path)


def load_encoder(spark: SparkSession, path: str) -> FeatureEncoder:
    """Load the encoder from a directory written by :func:`save_encoder` or :func:`save_model`."""
    return _load_entries_and_encoder(spark, path)[1]


def describe_model(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return one row per weight, per tensor dimension, and per input with its maximum."""
    model_df = _model_to_df(spark, model)
    tensors_df = model_df.filter(F.col("kind") == "tensor")

    def explode_array(kind: str, column: str) -> DataFrame:
        exploded_df = tensors_df.select("name", "category", F.posexplode(column))
        position = F.col("pos").cast("long").alias("position")
        value = F.col("col").cast("double").alias("value")
        return exploded_df.select(
            F.lit(kind).alias("kind"), "name", position, "category", value
        )

    inputs_df = model_df.filter(F.col("kind").isin("number", "indicator", "level"))
    inputs_df = inputs_df.select(
        F.lit("input"), "name", "position", "category", F.get("values", 0)
    )
    return (
        explode_array("weight", "values")
        .union(explode_array("shape", "shape"))
        .union(inputs_df)
    )


def _model_to_df(spark: SparkSession, model: ChurnModel) -> DataFrame:
    tensor_entries = [
        _ModelEntry(
            "tensor", name, shape=tensor.shape, values=tensor.ravel().astype(float)
        )
        for name, tensor in model.network.tensors().items()
    ]
    layers_entry = _ModelEntry("layers", position=model.network.layers)
    output_entries = [
        _ModelEntry("output", name, position)
        for position, name in enumerate(model.outputs)
    ]
    return _union_encoder_entries(
        spark, [layers_entry, *output_entries, *tensor_entries], model.encoder
    )


def _union_encoder_entries(
    spark: SparkSession, entries: list[_ModelEntry], encoder: FeatureEncoder
) -> DataFrame:
    columns = encoder.table.columns if encoder.table else ()
    column_entries = [
        _ModelEntry("levels", name, position) for position, name in enumerate(columns)
    ]
    entries_df = create_small_df(
        spark, [*entries, *_build_input_entries(encoder), *column_entries], _SCHEMA
    ).coalesce(1)
    if not encoder.table:
        return entries_df
    level_exprs = {
        "kind": F.lit("level"),
        "position": F.col("position") + len(encoder.inputs),
    }
    return entries_df.unionByName(
        encoder.table.rows.withColumns(level_exprs), allowMissingColumns=True
    )


def _build_input_entries(encoder: FeatureEncoder) -> list[_ModelEntry]:
    def to_entry(position: int, feature: InputFeature) -> _ModelEntry:
        if feature.is_indicator:
            return _ModelEntry("indicator", feature.column, position, feature.category)
        maximum = None if encoder.maxima is None else [encoder.maxima[feature.column]]
        return _ModelEntry("number", feature.column, position, values=maximum)

    return [
        to_entry(position, feature) for position, feature in enumerate(encoder.inputs)
    ]


def _get_sorted_entries(entries: list[_ModelEntry], *kinds: str) -> list[_ModelEntry]:
    return sorted(
        (entry for entry in entries if entry.kind in kinds),
        key=lambda entry: entry.position,
    )


def _build_encoder(entries: list[_ModelEntry], levels_df: DataFrame) -> FeatureEncoder:
    input_entries = _get_sorted_entries(entries, "number", "indicator")
    inputs = tuple(
        InputFeature(entry.name, entry.kind == "indicator", entry.category)
        for entry in input_entries
    )
    saved_maxima = {
        entry.name: entry.values for entry in input_entries if entry.kind == "number"
    }
    maxima = (
        None
        if None in saved_maxima.values()
        else {name: values[0] for name, values in saved_maxima.items()}
    )
    if not (
        columns := tuple(entry.name for entry in _get_sorted_entries(entries, "levels"))
    ):
        return FeatureEncoder(inputs, maxima)
    staged_df = stage(
        levels_df.select(
            "name", "category", (F.col("position") - len(inputs)).alias("position")
        ),
        "levels",
    )
    return FeatureEncoder(
        inputs, maxima, LevelTable(staged_df, columns, staged_df.count())
    )


def _build_network(
    tensors: Sequence[tuple], n_inputs: int, n_layers: int, n_outputs: int = 1
) -> RecurrentNetwork:
    arrays = {}
    for name, shape, values in tensors:
        if name in arrays:
            raise ValueError(f"Tensor {name} is listed twice.")
        if shape is None or values is None or math.prod(shape) != len(values):
            raise ValueError(
                f"The values of tensor {name} do not fill its shape {shape}."
            )
        arrays[name] = np.array(values, float).reshape(shape)
    return RecurrentNetwork.from_tensors(arrays, n_inputs, n_layers, n_outputs)


def _load_entries_and_encoder(
    spark: SparkSession, path: str
) -> tuple[list[_ModelEntry], FeatureEncoder]:
    model_df = spark.read.parquet(path)
    require_columns(model_df, _ModelEntry._fields, "saved model")
    entries = [
        _ModelEntry(*row)
        for row in _collect_model_rows(
            model_df.filter("kind != 'level'"), _ModelEntry._fields, "saved model"
        )
    ]
    return entries, _build_encoder(entries, model_df.filter("kind = 'level'"))


def _collect_model_rows(
    df: DataFrame, columns: Sequence[str], description: str
) -> list[Row]:
    require_columns(df, columns, description)
    rows = df.select(*columns).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"The table given as {description} has more than {MAX_MODEL_ROWS} rows."
        )
    return rows
