"""Names and loaders for the jobs' input tables, each stored as ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.ledger import Ledger
from staywatch.sources.clients import load_client_ids
from staywatch.sources.model_store import ChurnModel, import_model, load_model
from staywatch.workspace import new_scratch_path

LINES_TABLE = "transaction_lines"
CLIENTS_TABLE = "client_relations"
REQUESTS_TABLE = "score_requests"
MATRIX_TABLE = "labelled_matrix"
EMBEDDINGS_TABLE = "embeddings"
NETWORK_WEIGHTS_TABLE = "network_weights"
NETWORK_INPUTS_TABLE = "network_inputs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def resolve_clients_path(data_dir: str, clients: str | None = None) -> str:
    """Return ``clients`` if given (it may point to a CSV with a header), or else the default client table path."""
    return clients or table_path(data_dir, CLIENTS_TABLE)


def load_sales_dataset(
    spark: SparkSession, data_dir: str, clients: str | None = None, **options: object
) -> Ledger:
    """Load the sales lines with the client table, or the CSV at ``clients``. See :meth:`Ledger.load` for options."""
    return Ledger.load(
        spark,
        table_path(data_dir, LINES_TABLE),
        resolve_clients_path(data_dir, clients),
        **options,
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client IDs requested for scoring."""
    return load_client_ids(spark, table_path(data_dir, REQUESTS_TABLE))


def load_or_import_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> ChurnModel:
    """Load the saved model at ``model_path``, or else import the exported network, which has no scaling maxima."""
    if model_path is not None:
        return load_model(spark, model_path)
    return import_model(
        read_table(spark, data_dir, NETWORK_WEIGHTS_TABLE),
        read_table(spark, data_dir, NETWORK_INPUTS_TABLE),
    )


def resolve_output_dir(spark: SparkSession, output_root: str | None, name: str) -> str:
    """Return the job's subdirectory of ``output_root``, or a new scratch path if ``output_root`` is None."""
    return (
        new_scratch_path(spark, name)
        if output_root is None
        else f"{output_root.rstrip('/')}/{name}"
    )
