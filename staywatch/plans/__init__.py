"""Predefined jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data also take ``output`` and write to their own subdirectory of it. If ``output`` is
omitted, they write temporary files to the shared checkpoint directory, which last only for the
lifetime of the Spark application.

Jobs that join the client table also take ``clients``, the path of a CSV file with a header row to use instead.
Jobs that depend on the reporting date take it as ``as_of``.

Each module has a companion ``*_sql`` module with reference queries for the same results in DuckDB SQL.
"""
