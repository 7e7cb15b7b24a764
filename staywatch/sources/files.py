"""Shared I/O helpers: column validation, Parquet and CSV options, and file system utilities."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# RFC 4180 CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_COMMIT_MARKER = "_FINISHED"

# Entries Spark creates in a table directory: data files, markers, staging and partition directories.
_TABLE_ENTRY_GLOB = "{part-*,_*,.spark-staging*,*=*}"


class ValidationResult(NamedTuple):
    """An input split into valid, typed rows and malformed rows, which keep their raw values."""

    accepted: DataFrame
    malformed: DataFrame

    def settle(self, quarantine: str | None = None, strict: bool = False) -> DataFrame:
        """Write malformed rows to ``quarantine`` if set, raise on any if ``strict``, and return the valid rows."""
        malformed_df = (
            self.malformed
            if quarantine is None
            else write_table(self.malformed, quarantine)
        )
        if strict and (example := malformed_df.first()) is not None:
            raise ValueError(
                f"The input holds malformed rows, for example {example.asDict()}."
            )
        return self.accepted


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing all required columns missing from ``df``, if there are any."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(
            f"Missing from the {description}: {', '.join(missing)}. Found: {', '.join(present)}."
        )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted values. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing table, and return a DataFrame that reads it back."""
    _create_overwrite_writer(df, path).parquet(
        path, partitionBy=list(partition_by), compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``df`` as CSV with a header, overwriting any existing output. Nulls become empty fields."""
    _create_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path, sep=separator)


def _create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if ``path`` contains unrelated files, which Spark would delete."""
    if StoragePath(df.sparkSession, path).holds_other_files():
        raise FileExistsError(
            f"{path} holds something other than an earlier output, and is left as it is."
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def read_csv(
    spark: SparkSession, path: str, separator: str = ",", multiline: bool = False
) -> DataFrame:
    """Read CSV files as string columns, matching columns by name using each file's own header.

    ``multiline`` allows line breaks inside quoted values, but makes files non-splittable (one task reads each file).
    """

    def read_files(paths: str | list[str]) -> DataFrame:
        return spark.read.options(**CSV_OPTIONS).csv(
            paths, sep=separator, multiLine=multiline, enforceSchema=False
        )

    file_groups = _group_files_by_header(spark, path)
    return (
        reduce(DataFrame.unionByName, map(read_files, file_groups))
        if len(file_groups) > 1
        else read_files(path)
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group files by header line, or return an empty list if they all share one.

    Spark applies a single file's header to all files in the same read.
    """
    text_df = spark.read.text(path)
    if len(text_df.inputFiles()) < 2:
        return []
    lines = text_df.filter("_metadata.file_block_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min_by("value", "place").alias("header")
    )
    if headers.select("header").distinct().count() < 2:
        return []
    file_groups = sorted(
        headers.groupBy("header").agg(F.collect_list("file")).collect()
    )
    return [[glob_escaped(unquote(file)) for file in files] for _, files in file_groups]


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files without reading them: ``path``, relative ``name``, ``length`` and ``modificationTime``."""
    name = F.substr("path", F.lit(len(StoragePath(spark, path).qualified()) + 1))
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", name.alias("name"), "length", "modificationTime")
    )


def fingerprint_tables(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes whenever a file in these tables is added, removed or rewritten."""
    files_df = reduce(DataFrame.union, [list_data_files(spark, path) for path in paths])
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class StoragePath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds_other_files(self) -> bool:
        """Return whether this path is a file or contains anything that is not Spark table output."""
        if not self.exists():
            return False
        table_entries = (
            self._system.globStatus(self._new_path(self._path, _TABLE_ENTRY_GLOB)) or []
        )
        return self.is_file() or len(self._system.listStatus(self._path)) > len(
            table_entries
        )

    def mark_finished(self) -> None:
        """Write the commit marker to indicate that this directory is complete."""
        self._system.create(self._new_path(self._path, _COMMIT_MARKER)).close()

    def finished_folders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories that have a commit marker."""
        markers = (
            self._system.globStatus(self._new_path(self._path, f"*/{_COMMIT_MARKER}"))
            or []
        )
        return sorted(status.getPath().getParent().getName() for status in markers)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()
