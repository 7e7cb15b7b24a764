"""All-numeric modelling tables: a row id, any number of feature columns, and a target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from staywatch.functions.numbers import finite_or_null
from staywatch.functions.parsing import as_number, as_whole_number, named
from staywatch.operators.ranking import add_row_numbers
from staywatch.sources.files import read_csv, require_columns


def get_feature_names(
    df: DataFrame, target: str = "target", row_id: str = "row_id"
) -> list[str]:
    """Return all column names except the id and the target, in schema order."""
    return [name for name in df.columns if name not in (row_id, target)]


def split_features_and_target(
    df: DataFrame, target: str = "target", row_id: str = "row_id"
) -> DataFrame:
    """Assemble a wide table into ``row_id, features, target, n_missing, usable``.

    Empty, NaN and infinite values become null, and a row is usable if it has none. A non-numeric
    value fails the job that reads it. If there is no id column, rows are numbered in sorted order
    of their values, so the ids do not depend on the file layout.
    """
    require_columns(df, [target], "numeric table")
    feature_names = get_feature_names(df, target, row_id)
    if not feature_names:
        raise ValueError("The numeric table has no feature column.")
    schema = df.schema

    def parse_number(name: str) -> Column:
        return finite_or_null(_convert_or_raise(schema[name], as_number))

    value_columns = [
        F.array(*map(parse_number, feature_names)).alias("features"),
        parse_number(target).alias("target"),
    ]
    if row_id in schema.names:
        assembled_df = df.select(
            _convert_or_raise(schema[row_id], as_whole_number).alias("row_id"),
            *value_columns,
        )
    else:
        numbered_df = add_row_numbers(
            df.select(*value_columns), ["features", "target"], "row_id"
        )
        assembled_df = numbered_df.select("row_id", "features", "target")
    counted_df = assembled_df.withColumn(
        "n_missing", len(feature_names) - F.size(F.array_compact("features"))
    )
    return counted_df.withColumn(
        "usable", (F.col("n_missing") == 0) & F.col("target").isNotNull()
    )


def _convert_or_raise(
    field: StructField, convert: Callable[[StructField], Column]
) -> Column:
    if isinstance(field.dataType, NumericType):
        return convert(field)
    text = named(field.name).cast("string")
    error_expr = F.raise_error(
        F.concat(F.lit(f"Column {field.name} holds a non-numeric cell: "), text)
    )
    return F.coalesce(convert(field), F.when(F.trim(text) != "", error_expr))


def load_numeric_table(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    target: str = "target",
    row_id: str = "row_id",
) -> DataFrame:
    """Read CSV with a header, or Parquet if ``path`` ends in ``.parquet``, and split features from the target."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    df = spark.read.parquet(path) if is_parquet else read_csv(spark, path, separator)
    return split_features_and_target(df, target, row_id)
