"""Encode features as model input: max scaling for numeric columns and one-hot encoding for categorical ones."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staywatch.functions.parsing import named
from staywatch.operators.metrics import aggregate_to_rows
from staywatch.operators.ranking import add_row_numbers
from staywatch.operators.skew import join_group_summary
from staywatch.workspace import stage

CATEGORY_COLUMNS = ("order_channel", "quali_relation")

# Numeric position, label and id columns, which are never used as model input.
ROW_KEYS = ("index", "client_id", "first", "last", "churned")
NON_FEATURE_COLUMNS = (*ROW_KEYS, "step", "n_steps", "product_id", "branch_id")

# A maximum this close to zero is floating-point noise, which dividing by it would amplify.
ZERO_MAX_FALLBACK = 1e-9

# Up to this many levels are inlined as expressions in the query plan. Above it, they are joined from a lookup table.
MAX_INLINE_LEVELS = 200

_LEVEL_KEYS = ["column_number", "category"]


class InputFeature(NamedTuple):
    """One element of the model's input vector: a scaled column, or the one-hot indicator for a column's ``category``."""

    column: str
    is_indicator: bool = False
    category: str | None = None

    def indicator(self) -> Column:
        return named(self.column).eqNullSafe(F.lit(self.category)).cast("int")


@dataclass(frozen=True)
class LevelTable:
    """Lookup table for the ``count`` levels of ``columns``. ``rows`` holds ``name``, ``category`` and a zero-based ``position``."""

    rows: DataFrame
    columns: tuple[str, ...]
    count: int

    @property
    def places(self) -> list[str]:
        return [f"_place_{i}" for i in range(len(self.columns))]

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`places` columns, which hold each value's one-hot position or null for an unseen value."""
        for name, position_col in zip(self.columns, self.places):
            lookup_df = self.rows.filter(F.col("name") == name).selectExpr(
                "category AS _category", f"position AS {position_col}"
            )
            df = join_group_summary(
                df.withColumn("_category", named(name).cast("string")),
                lookup_df,
                ["_category"],
                "left",
            )
        return df.drop("_category")

    def indicators(self) -> Column:
        active_positions = F.array_compact(F.array(*self.places))
        positions = F.sequence(F.lit(0), F.lit(self.count - 1))
        return F.transform(
            positions,
            lambda position: F.array_contains(active_positions, position).cast("int"),
        )


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted input layout: ``inputs``, followed by the levels in ``table`` if there are too many to inline.

    ``maxima`` is ``None`` if the encoder was saved without its scaling parameters. Call :meth:`locate`
    on a DataFrame before applying the encoder's expressions to it.
    """

    inputs: tuple[InputFeature, ...]
    maxima: Mapping[str, float | None] | None = None
    table: LevelTable | None = None

    @property
    def width(self) -> int:
        return len(self.inputs) + (self.table.count if self.table else 0)

    @property
    def numeric_columns(self) -> list[str]:
        return list(
            dict.fromkeys(
                feature.column for feature in self.inputs if not feature.is_indicator
            )
        )

    @property
    def levels(self) -> list[InputFeature]:
        return [feature for feature in self.inputs if feature.is_indicator]

    def scaled_for(self, df: DataFrame) -> FeatureEncoder:
        """Return this encoder if it has maxima, otherwise a copy with maxima fitted on ``df``."""
        return (
            self
            if self.maxima is not None
            else replace(self, maxima=fit_max_scaler(df, self.numeric_columns))
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the level lookup table, if there is one."""
        return self.table.locate(df) if self.table else df

    def indicators(self) -> Column:
        """Return a one-hot array with one entry per fitted level. Unseen values encode as all zeros."""
        if self.table:
            return self.table.indicators()
        return F.array(*[level.indicator() for level in self.levels]).cast("array<int>")

    def count_unseen(self, columns: Sequence[str] = CATEGORY_COLUMNS) -> Column:
        """Count the row's values in ``columns`` that were not seen during fitting."""
        position_cols = (
            dict(zip(self.table.columns, self.table.places)) if self.table else {}
        )
        unseen_flags = [
            (
                F.isnull(position_cols[name])
                if name in position_cols
                else ~_matches_levels(name, self.levels)
            )
            for name in columns
        ]
        return reduce(add, [flag.cast("int") for flag in unseen_flags], F.lit(0))

    def vector(self) -> Column:
        """Return the full input vector for one step, filling null numeric values with 0."""
        elements = [
            (
                feature.indicator().cast("double")
                if feature.is_indicator
                else F.coalesce(
                    _scale_column(feature.column, self.maxima[feature.column]),
                    F.lit(0.0),
                )
            )
            for feature in self.inputs
        ]
        inline_vector = F.array(*elements)
        return (
            F.concat(inline_vector, self.table.indicators().cast("array<double>"))
            if self.table
            else inline_vector
        )


def get_numeric_feature_names(
    df: DataFrame, exclude: Collection[str] = ()
) -> list[str]:
    """Return numeric column names in schema order, omitting ids, row positions, the label and ``exclude``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_cols
        if name not in NON_FEATURE_COLUMNS and name not in exclude
    ]


def select_model_columns(
    df: DataFrame,
    keys: Sequence[str] = ("index", "client_id"),
    label: str = "churned",
    exclude: Collection[str] = (),
) -> DataFrame:
    """Select the keys, the numeric features as a single ``features`` array, and the label."""
    features = [
        named(name).cast("double")
        for name in get_numeric_feature_names(df, {*keys, label, *exclude})
    ]
    return df.select(*keys, F.array(*features).alias("features"), label)


def summarize_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``feature``, ``position``, the signed ``maximum`` and ``n_null``."""
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(position).alias("position"),
            F.max(named(name)).cast("double").alias("maximum"),
            F.count_if(named(name).isNull()).alias("n_null"),
        )
        for position, name in enumerate(columns)
    ]
    return aggregate_to_rows(df, summaries)


def fit_max_scaler(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the signed maximum of each column, or ``None`` for a column with no non-null values."""
    if not columns:
        return {}
    return dict(
        zip(
            columns,
            df.agg(*[F.max(named(name)).cast("double") for name in columns]).first(),
        )
    )


def max_scale(df: DataFrame, maxima: Mapping[str, float | None]) -> DataFrame:
    """Divide each column by its fitted maximum. Results are not clipped and may fall outside [-1, 1]."""
    return df.withColumns(
        {name: _scale_column(name, maximum) for name, maximum in maxima.items()}
    )


def fit_encoder(
    df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORY_COLUMNS,
    exclude: Collection[str] = (),
) -> FeatureEncoder:
    """Fit the maxima of all numeric features and the levels of ``categorical_cols`` in one pass."""
    if unknown := sorted(set(exclude) - set(df.columns)):
        raise ValueError(f"Cannot exclude unknown features: {', '.join(unknown)}.")
    numeric_cols = get_numeric_feature_names(df, exclude)
    categorical_cols = [name for name in categorical_cols if name not in exclude]
    if not categorical_cols:
        return FeatureEncoder(
            tuple(map(InputFeature, numeric_cols)), fit_max_scaler(df, numeric_cols)
        )
    max_aggs = {
        f"maximum_{i}": (F.max, named(name).cast("double"))
        for i, name in enumerate(numeric_cols)
    }
    levels = _aggregate_by_level(df, categorical_cols, max_aggs)
    level_rows = levels.orderBy(*_LEVEL_KEYS).limit(MAX_INLINE_LEVELS + 1).collect()
    if len(level_rows) > MAX_INLINE_LEVELS:
        indexed_levels = add_row_numbers(levels, _LEVEL_KEYS, "position")
        n_levels, *maxima = indexed_levels.agg(
            F.count("*"), *map(F.max, max_aggs)
        ).first()
        name = F.lit(categorical_cols)[F.col("column_number")].alias("name")
        table = LevelTable(
            stage(indexed_levels.select(name, "category", "position"), "levels"),
            tuple(categorical_cols),
            n_levels,
        )
        return FeatureEncoder(
            tuple(map(InputFeature, numeric_cols)),
            dict(zip(numeric_cols, maxima)),
            table,
        )
    maxima = [
        max((row[name] for row in level_rows if row[name] is not None), default=None)
        for name in max_aggs
    ]
    return FeatureEncoder(
        (
            *map(InputFeature, numeric_cols),
            *_levels_to_inputs(level_rows, categorical_cols),
        ),
        dict(zip(numeric_cols, maxima)),
    )


def fit_one_hot(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> list[InputFeature]:
    """Return every level of ``columns`` as an exact string, sorted by code point with nulls first.

    Each level is meant to become its own column. Use :func:`fit_encoder` if there are too many for a schema.
    """
    return _levels_to_inputs(
        _aggregate_by_level(df, columns, {}).orderBy(*_LEVEL_KEYS).collect(), columns
    )


def summarize_levels(
    numbered_lines: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return one row per level with its one-hot ``position``, ``n_lines`` and ``first_index``."""
    levels = _aggregate_by_level(
        numbered_lines, columns, {"first_index": (F.min, F.col("index"))}
    )
    return add_row_numbers(levels, _LEVEL_KEYS, "position").select(
        F.lit(list(columns))[F.col("column_number")].alias("source_column"),
        "category",
        F.col("position").cast("int"),
        "n_lines",
        "first_index",
    )


def one_hot_encode(df: DataFrame, levels: Sequence[InputFeature]) -> DataFrame:
    """Replace each fitted column with one 0/1 column per level, named ``<column>_<category>``.

    Spark column names are case-insensitive, so name collisions are resolved by appending the level's position.
    """
    passthrough_cols = df.drop(*{level.column for level in levels}).columns
    used_names = {name.lower() for name in passthrough_cols}
    indicators = []
    for position, level in enumerate(levels):
        name = f"{level.column}_{'null' if level.category is None else level.category}"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        indicators.append(level.indicator().alias(name))
    return df.select(*map(named, passthrough_cols), *indicators)


def build_model_matrix(
    features: DataFrame,
    encoder: FeatureEncoder,
    passthrough_cols: Sequence[str] = ROW_KEYS,
    *extra_cols: Column,
) -> DataFrame:
    """Select ``passthrough_cols``, the scaled numeric features, the one-hot ``indicators`` array and ``extra_cols``."""
    scaled_df = max_scale(encoder.locate(features), encoder.maxima)
    return scaled_df.select(
        *passthrough_cols,
        *map(named, encoder.numeric_columns),
        encoder.indicators().alias("indicators"),
        *extra_cols,
    )


def _scale_column(name: str, maximum: float | None) -> Column:
    if maximum is None or abs(maximum) <= ZERO_MAX_FALLBACK:
        return F.lit(None).cast("double")
    return named(name).cast("double") / maximum


def _matches_levels(name: str, levels: list[InputFeature]) -> Column:
    categories = [level.category for level in levels if level.column == name]
    is_known = named(name).isin(
        [category for category in categories if category is not None]
    )
    return F.when(named(name).isNull(), F.lit(None in categories)).otherwise(is_known)


def _aggregate_by_level(
    df: DataFrame, columns: Sequence[str], aggs: Mapping[str, tuple[Callable, Column]]
) -> DataFrame:
    """Return one row per level with ``n_lines`` and ``aggs``, each given as an (aggregate function, input) pair.

    Rows are pre-aggregated by combination of levels, so each function must be valid on its own partial results.
    """
    aggs = {"n_lines": (F.sum, F.lit(1)), **aggs}
    by_combination = df.groupBy(*map(named, columns))
    combinations = by_combination.agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
    )
    values = F.array(*[named(name).cast("string") for name in columns])
    by_level = combinations.select(
        F.posexplode(values).alias(*_LEVEL_KEYS), *aggs
    ).groupBy(*_LEVEL_KEYS)
    return by_level.agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()]
    )


def _levels_to_inputs(
    levels: Sequence[Row], columns: Sequence[str]
) -> list[InputFeature]:
    return [
        InputFeature(columns[row.column_number], True, row.category) for row in levels
    ]
