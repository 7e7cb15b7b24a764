"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that several jobs read, or that must not change when recomputed after an executor failure, is
written as Parquet under ``spark.checkpoint.dir``. Reading it back truncates the lineage and gives Spark
accurate size statistics, which it uses to decide whether to broadcast a table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.files import StoragePath

_run_dirs: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staywatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's temporary directory, which is deleted on exit."""
    shared_dir = get_shared_dir(spark)
    run_key = (spark.sparkContext.applicationId, shared_dir)
    if run_key not in _run_dirs:
        _run_dirs[run_key] = StoragePath(spark, shared_dir).new_temporary_folder(
            "staywatch"
        )
    return f"{_run_dirs[run_key]}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
