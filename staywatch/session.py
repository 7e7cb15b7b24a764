"""SparkSession factory with default configuration tuned for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Sales lines compress well and are expensive to process per byte, so split even a few megabytes across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Most jobs share their first stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is None, use the master passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("staywatch").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
