"""Read, parse and validate the sales lines exported by billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.parsing import as_date, as_number, as_whole_number, named
from staywatch.sources.files import ValidationResult, require_columns

RAW_LINE_TYPES = {
    "date_order": "string",
    "date_invoice": "string",
    "product_id": "bigint",
    "client_id": "bigint",
    "sales_net": "double",
    "quantity": "bigint",
    "order_channel": "string",
    "branch_id": "bigint",
}
LINE_COLUMNS = tuple(RAW_LINE_TYPES)
RAW_LINE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RAW_LINE_TYPES.items()
)

_DATE_COLUMNS = ("date_order", "date_invoice")
_NON_NEGATIVE_COLUMNS = ("product_id", "client_id", "quantity", "branch_id")

_VALIDATION_RULES = {
    **{name: f"typed.{name} IS NOT NULL" for name in _DATE_COLUMNS},
    **{name: f"typed.{name} >= 0" for name in _NON_NEGATIVE_COLUMNS},
    "sales_net": "abs(typed.sales_net) < double('infinity')",
}
_VIOLATION_CASES = [
    f"WHEN {name} IS NOT NULL AND ({rule}) IS NOT TRUE THEN '{name}'"
    for name, rule in _VALIDATION_RULES.items()
]
_FIRST_VIOLATION_EXPR = f"CASE {' '.join(_VIOLATION_CASES)} END"


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed values and ``offending_column``, the first invalid column or null.

    A value is invalid if it is present but unparseable, a negative id or quantity, or a NaN or
    infinite amount. Nulls always pass validation.
    """
    require_columns(raw_df, LINE_COLUMNS, "sales lines")
    schema = raw_df.schema

    # Catalyst inlines a projected expression into every filter that references it. It does not look
    # inside generators, so wrapping in ``stack`` parses each date once instead of up to four times.
    date_aliases = [f"_{name}" for name in _DATE_COLUMNS]
    with_dates_df = raw_df.select(
        "*",
        F.stack(F.lit(1), *[as_date(schema[name]) for name in _DATE_COLUMNS]).alias(
            *date_aliases
        ),
    )

    typed_columns = dict(zip(_DATE_COLUMNS, map(F.col, date_aliases)))
    typed_columns |= {
        name: as_whole_number(schema[name]) for name in _NON_NEGATIVE_COLUMNS
    }
    typed_columns |= {
        "sales_net": as_number(schema["sales_net"]),
        "order_channel": F.col("order_channel").cast("string"),
    }
    typed_struct = F.struct(*[typed_columns[name].alias(name) for name in LINE_COLUMNS])
    return (
        with_dates_df.withColumn("typed", typed_struct)
        .drop(*date_aliases)
        .withColumn("offending_column", F.expr(_FIRST_VIOLATION_EXPR))
    )


def validate_lines(raw_df: DataFrame) -> ValidationResult:
    """Split a batch or stream of raw lines into typed and malformed rows. Extra columns pass through."""
    parsed_df = parse_lines(raw_df)
    is_valid = F.col("offending_column").isNull()
    extra_columns = [named(name) for name in raw_df.columns if name not in LINE_COLUMNS]
    return ValidationResult(
        accepted=parsed_df.filter(is_valid).select("typed.*", *extra_columns),
        malformed=parsed_df.filter(~is_valid).drop("typed"),
    )


def load_transactions(
    spark: SparkSession,
    path: str,
    *,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read sales lines from Parquet, cast them to their declared types, and drop malformed rows.

    If ``quarantine`` is set, malformed lines are written there unchanged with the name of the invalid
    column. With ``strict``, any malformed line fails the load.
    """
    return validate_lines(spark.read.parquet(path)).settle(quarantine, strict)
