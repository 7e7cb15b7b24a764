"""Readers and validation for the client relationship table and the client IDs to score."""

from __future__ import annotations

from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.parsing import as_whole_number, named
from staywatch.sources.files import (
    ValidationResult,
    read_csv,
    require_columns,
    create_small_df,
)
from staywatch.workspace import stage

CLIENT_COLUMNS = ("client_id", "quali_relation")

ClientIds = int | Iterable[int | None] | DataFrame


def validate_clients(raw_df: DataFrame) -> ValidationResult:
    """Split client rows into valid, typed rows and malformed rows whose ID is negative or not an integer."""
    require_columns(raw_df, CLIENT_COLUMNS, "client table")
    client_id = as_whole_number(raw_df.schema["client_id"])
    is_valid = F.col("client_id").isNull() | F.coalesce(client_id >= 0, F.lit(False))
    extra_columns = [
        named(name) for name in raw_df.columns if name not in CLIENT_COLUMNS
    ]
    typed_columns = [
        client_id.alias("client_id"),
        F.col("quali_relation").cast("string"),
        *extra_columns,
    ]
    return ValidationResult(
        accepted=raw_df.filter(is_valid).select(*typed_columns),
        malformed=raw_df.filter(~is_valid).withColumn(
            "offending_column", F.lit("client_id")
        ),
    )


def load_clients(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read the client table from CSV with a header, or from Parquet if ``path`` ends in ``.parquet``.

    Columns are resolved by name, and empty CSV fields are read as null. Disable ``multiline`` if no value
    contains a line break, so that Spark can split a large file across tasks.
    """
    return validate_clients(read_raw_clients(spark, path, multiline)).settle(
        quarantine, strict
    )


def read_raw_clients(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read the client table without validation, including any malformed rows."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    csv_df = read_csv(spark, path, multiline=multiline)
    return csv_df.select(
        *[F.nullif(named(name), F.lit("")).alias(name) for name in csv_df.columns]
    )


def load_materialized_clients(
    spark: SparkSession,
    path: str,
    quarantine: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load the client table like :func:`load_clients`, but materialize CSV input so it is parsed only once on reuse."""
    raw_df = read_raw_clients(spark, path, multiline)
    return validate_clients(
        raw_df if _is_parquet(path) else stage(raw_df, "clients")
    ).settle(quarantine)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def client_ids_to_df(spark: SparkSession, ids: ClientIds) -> DataFrame:
    """Convert an ID, or an iterable or DataFrame of IDs, to a single ``client_id`` column, preserving duplicates."""
    if isinstance(ids, DataFrame):
        require_columns(ids, ["client_id"], "requested clients")
        return ids.select(as_whole_number(ids.schema["client_id"]).alias("client_id"))
    client_ids = [ids] if isinstance(ids, Integral) else ids
    return create_small_df(
        spark, [(client_id,) for client_id in client_ids], "client_id bigint"
    )


def load_client_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the client IDs to score from a Parquet file with a ``client_id`` column."""
    return client_ids_to_df(spark, spark.read.parquet(path))
