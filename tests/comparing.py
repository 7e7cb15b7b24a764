"""Helpers for comparing job output with expected rows, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def create_duckdb_connection(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def fetch_dicts(conn, sql):
    """Run the query and return its rows as dicts."""
    return pa.table(conn.sql(sql)).to_pylist()


def collect_dicts(df):
    """Collect the DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df, conn, sql):
    actual = df.toArrow()
    expected = pa.table(conn.sql(sql))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of rows (dicts or tuples) match within the tolerance, ignoring order."""
    assert len(actual) == len(expected)
    if actual and isinstance(expected[0], dict):
        assert list(actual[0]) == list(expected[0])
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(left, right, tolerance), f"{left} is not {right}"


def _column_types(table):
    def format_type(dtype):
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows):
    """Sort rows by the exact-valued columns first, so floating-point error cannot change the order."""
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    inexact_cols = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }
    sort_cols = sorted(
        range(len(rows[0]) if rows else 0), key=inexact_cols.__contains__
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_cols])


def _sort_key(value):
    if isinstance(value, list):
        return (2, [_sort_key(item) for item in value])
    return (0,) if value is None else (1,) if value != value else (2, value)


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
