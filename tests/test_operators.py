"""Test the operators on a synthetic sales dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staywatch.operators import (
    bootstrap,
    cadence,
    cleaning,
    encoding,
    metrics,
    ordering,
    pricing,
    revenue,
)
from staywatch.operators.features import (
    FEATURE_COLUMNS,
    Preparation,
    add_features,
    prepare_transactions,
)
from staywatch.operators.ledger import Ledger
from staywatch.sources.files import create_small_df
from staywatch.sources.model_store import load_encoder, save_encoder
from staywatch.sources.transactions import RAW_LINE_SCHEMA
from staywatch.workspace import stage
from tests.comparing import assert_same_rows, collect_dicts

LINES = [
    ("2019-09-10", "2019-09-12", 10, 1, 80.0, 2, "web", 1),
    ("2019-08-01", "2019-08-01", 20, 1, 30.0, 3, "store", 1),
    ("2019-08-01", "2019-08-02", 10, 1, 10.0, 1, "web", 1),
    ("2019-08-11", "2019-08-11", 20, 1, 20.0, 1, "phone", 2),
    ("2019-09-20", "2019-09-19", 10, 1, 99.0, 1, "web", 1),
    ("2019-01-01", "2019-01-03", 10, 2, 80.0, 4, "store", 2),
    ("2019-01-05", "2019-01-05", 20, 2, 2.0, 2, "store", 2),
    ("2019-09-01", None, 10, 2, 50.0, 1, "web", 2),
    ("2019-08-03", "2019-08-04", 10, 3, 30.0, 1, "web", 3),
    ("2019-08-23", "2019-08-23", 20, 3, 48.0, 4, "phone", 3),
    ("2019-09-15", "2019-09-15", 20, 3, 0.0, 1, "phone", 3),
    ("2019-03-01", "2019-03-01", 10, 4, 25.0, 1, "web", 1),
    ("2019-03-09", "2019-03-09", 10, 4, -25.0, 1, "web", 1),
    ("2019-04-01", "2019-04-01", 10, 5, 15.0, 1, "web", 1),
    ("2019-04-08", "2019-04-08", 20, 5, 15.0, 1, "web", 1),
    ("2019-05-01", "2019-05-01", 10, 7, 12.0, 1, "store", 2),
    ("2019-05-01", "2019-05-02", 20, 7, 14.0, 1, "store", 2),
]
CLIENTS = [(1, "high"), (2, "low"), (3, "mid"), (4, "low"), (6, "mid"), (7, "high")]


@pytest.fixture(scope="module")
def ledger(spark):
    lines_df = create_small_df(spark, LINES, RAW_LINE_SCHEMA)
    return Ledger(
        lines_df,
        create_small_df(spark, CLIENTS, "client_id bigint, quali_relation string"),
    )


@pytest.fixture(scope="module")
def prepared(ledger):
    return stage(prepare_transactions(ledger), "prepared")


@pytest.fixture(scope="module")
def features(prepared):
    return stage(add_features(prepared), "features")


def column(df, name):
    return [
        row[name] for row in sorted(collect_dicts(df), key=lambda row: row["index"])
    ]


def expand_per_client(client_1, client_2, client_3):
    return [client_1] * 4 + [client_2] * 2 + [client_3] * 2


def expand_per_product(product_10, product_20):
    return [
        product_10,
        product_20,
        product_20,
        product_10,
        product_10,
        product_20,
        product_10,
        product_20,
    ]


def test_individual_cleaning_steps_match_clean_lines(ledger):
    joined_df = cleaning.join_clients(ledger.lines, ledger.clients)
    valid_df = cleaning.filter_valid_lines(joined_df)
    clean_df = cleaning.filter_repeat_clients(valid_df)
    assert (joined_df.count(), valid_df.count(), clean_df.count()) == (15, 11, 8)
    assert_same_rows(collect_dicts(clean_df), collect_dicts(ledger.clean_lines()))


def test_standalone_row_indexing_matches_prepared_table(ledger, prepared):
    indexed_df = ordering.add_client_row_range(ledger.clean_lines())
    assert_same_rows(
        collect_dicts(indexed_df.select(*prepared.columns)), collect_dicts(prepared)
    )
    assert_same_rows(
        ordering.compute_client_ranges(prepared).collect(),
        [(1, 0, 3), (2, 4, 5), (3, 6, 7)],
    )


def test_preparation_steps_can_be_disabled(ledger):
    base_columns = ledger.clean_lines().columns
    amounts = [10.0, 30.0, 20.0, 80.0, 80.0, 2.0, 30.0, 48.0]
    sorted_df = prepare_transactions(ledger, number=False, ranges=False)
    assert (sorted_df.columns, [row.sales_net for row in sorted_df.collect()]) == (
        base_columns,
        amounts,
    )
    assert prepare_transactions(ledger, ranges=False).columns == [
        "index",
        *base_columns,
    ]
    uncleaned_df = prepare_transactions(replace(ledger, clean=False), number=False)
    assert uncleaned_df.columns == ["index", *base_columns, "first", "last"]
    assert [row["index"] for row in uncleaned_df.collect()] == list(range(15))


@pytest.mark.parametrize(
    "operator, name, expected",
    [
        (pricing.item_price, "item_price", [10, 10, 20, 40, 20, 1, 30, 12]),
        (pricing.mean_item_price, "mean_item_price", expand_per_product(25, 10.75)),
        (pricing.quantile_item_price, "median_item_price", expand_per_product(30, 12)),
        (
            pricing.weighted_mean_price,
            "unbiased_mean_price",
            expand_per_product(25, 10),
        ),
        (
            pricing.relative_price,
            "relative_price",
            [-0.6, 0, 1, 0.6, -0.2, -0.9, 0.2, 0.2],
        ),
        (
            pricing.client_weighted_mean_price,
            "unbiased_client_specific_mean_price",
            [30, 12.5, 12.5, 30, 20, 1, 30, 12],
        ),
        (
            pricing.client_relative_price,
            "client_specific_relative_price",
            [-2 / 3, -0.2, 0.6, 1 / 3, 0, 0, 0, 0],
        ),
        (cadence.mean_order_freq, "mean_order_freq", expand_per_client(40 / 3, 2, 10)),
        (
            cadence.quantile_order_freq,
            "median_order_freq",
            expand_per_client(30, 4, 20),
        ),
        (
            cadence.days_since_last_order,
            "days_since_last_order",
            expand_per_client(12, 260, 30),
        ),
        (cadence.days_with_order, "days_with_order", expand_per_client(3, 2, 2)),
        (cadence.order_count, "order_count", expand_per_client(4, 2, 2)),
        (cadence.churn_label, "churned", expand_per_client(0, 1, 0)),
    ],
)
def test_standalone_feature_matches_feature_table(
    prepared, features, operator, name, expected
):
    assert column(prepared.transform(operator), name) == approx(expected)
    assert column(features, name) == approx(expected)


def test_custom_quantile_and_output_column(prepared):
    assert column(
        pricing.quantile_item_price(prepared, 0, "cheapest"), "cheapest"
    ) == expand_per_product(10, 1)
    assert column(
        cadence.quantile_order_freq(prepared, 0.25, "short"), "short"
    ) == expand_per_client(10, 4, 20)
    with pytest.raises(ValueError, match="between 0 and 1"):
        cadence.quantile_order_freq(prepared, 1.5)


def test_as_of_date_and_threshold_change_churn_label(ledger, prepared):
    settings = {"as_of": date(2019, 9, 5), "threshold": 0.5}
    features_df = Preparation(replace(ledger, **settings)).feature_table()
    assert column(features_df, "days_since_last_order") == expand_per_client(
        -5, 243, 13
    )
    assert column(features_df, "churned") == expand_per_client(0, 1, 1)
    assert_same_rows(
        collect_dicts(add_features(prepared, **settings)), collect_dicts(features_df)
    )


def test_extra_columns_pass_through_and_numeric_ones_become_features(ledger):
    lines_df = ledger.lines.withColumn("weight.kg", F.col("quantity") * 2)
    features_df = Preparation(
        Ledger(lines_df, ledger.clients.withColumn("region", F.lit("north")))
    ).feature_table()
    assert features_df.columns[9:] == [
        "weight.kg",
        "quali_relation",
        "region",
        "first",
        "last",
        *FEATURE_COLUMNS,
    ]
    assert encoding.fit_encoder(features_df).maxima["weight.kg"] == 8


def test_extra_columns_break_ties_regardless_of_input_order(spark, ledger):
    rows = [(*line, note) for line in LINES[:2] for note in "bca"]
    for input_rows in (rows, rows[::-1]):
        lines_df = create_small_df(
            spark, input_rows, f"{RAW_LINE_SCHEMA}, `a.note` string"
        )
        assert column(
            prepare_transactions(Ledger(lines_df, ledger.clients)), "a.note"
        ) == list("abcabc")


def test_filters_clients_by_id_or_count(prepared):
    assert column(cleaning.filter_by_client_ids(prepared, 2), "index") == [4, 5]
    assert column(
        cleaning.filter_by_client_ids(prepared, [3, 3, None, 99]), "index"
    ) == [6, 7]
    assert column(cleaning.filter_first_n_clients(prepared, 2), "index") == list(
        range(6)
    )
    assert [
        cleaning.filter_first_n_clients(prepared, count).count()
        for count in (0, 99, None)
    ] == [0, 8, 8]


def test_revenue_concentration(prepared):
    revenue_df = revenue.revenue_by_client(prepared)
    assert_same_rows(
        revenue.clients_for_revenue_share(revenue_df, [0, 0.4, 0.5, 0.8, 2])
        .drop("n_clients")
        .collect(),
        [
            (0.0, 1, 0.0, 100 / 3),
            (0.4, 1, 0.0, 100 / 3),
            (0.5, 2, 100 / 3, 200 / 3),
            (0.8, 3, 200 / 3, 100.0),
            (2.0, 3, 200 / 3, 100.0),
        ],
    )
    assert_same_rows(
        revenue.revenue_share_of_top_clients(revenue_df, [0.1, 0.5, 0.7])
        .drop("n_clients")
        .collect(),
        [(0.1, 0, 0.0), (0.5, 1, 140 / 3), (0.7, 2, 74.0)],
    )


def test_top_fraction_cutoff_uses_double_arithmetic_and_splits_ties(spark):
    tied_df = spark.range(100).select(
        F.col("id").alias("client_id"), F.lit(5.0).alias("revenue")
    )
    assert_same_rows(
        revenue.revenue_share_of_top_clients(tied_df, [0.29]).collect(),
        [(0.29, 100, 28, 28.0)],
    )


def test_aggregates_are_selected_by_name(prepared):
    means_df = metrics.compute_grouped_metrics(
        prepared, "order_channel", "sales_net"
    ).select("x_value", "y_mean")
    assert dict(means_df.collect()) == approx(
        {"phone": 34, "store": 112 / 3, "web": 40}
    )
    with pytest.raises(ValueError, match="Unknown aggregate mode"):
        metrics.compute_grouped_metrics(
            prepared, "order_channel", "sales_net", ["mean", "mode"]
        )
    with pytest.raises(ValueError, match="colour"):
        metrics.compute_grouped_metrics(prepared, "colour", "sales_net")


def test_variance_is_numerically_stable_with_large_offset(spark):
    df = create_small_df(
        spark,
        [("a", 1e12 + delta) for delta in (0, 1, 1, 2)] + [("b", 0.1)] * 3,
        "x string, y double",
    )
    assert dict(
        metrics.compute_grouped_metrics(df, "x", "y", "var")
        .select("x_value", "y_var")
        .collect()
    ) == approx({"a": 2 / 3, "b": 0}, abs=1e-30, rel=1e-12)


def test_scaling_divides_by_signed_maximum(spark):
    df = create_small_df(
        spark,
        [(-0.8, -4, 0.0, None), (0.2, -2, -1.0, None)],
        "a double, b int, zero double, empty int",
    )
    scaled_df = encoding.max_scale(df, encoding.fit_max_scaler(df, df.columns))
    assert_same_rows(
        scaled_df.collect(), [(-4.0, 2.0, None, None), (1.0, 1.0, None, None)]
    )


def test_one_hot_avoids_name_collisions_and_ignores_unseen_categories(spark):
    df = create_small_df(
        spark, enumerate(["web", "Web", None, "null", "app"]), "id int, channel string"
    )
    encoded_df = encoding.one_hot_encode(
        df, encoding.fit_one_hot(df.filter("id < 4"), ["channel"])
    )
    assert encoded_df.columns == [
        "id",
        "channel_null",
        "channel_Web",
        "channel_null_2",
        "channel_web_3",
    ]
    expected = [
        (0, 0, 0, 0, 1),
        (1, 0, 1, 0, 0),
        (2, 1, 0, 0, 0),
        (3, 0, 0, 1, 0),
        (4, 0, 0, 0, 0),
    ]
    assert_same_rows(encoded_df.collect(), expected)


def test_features_can_be_excluded_from_model(features):
    assert len(encoding.fit_encoder(features).inputs) == 21
    assert (
        len(
            encoding.fit_encoder(
                features, exclude=["order_count", "order_channel"]
            ).inputs
        )
        == 17
    )
    with pytest.raises(ValueError, match="unknown features: colour"):
        encoding.fit_encoder(features, exclude=["colour"])


def test_high_cardinality_encoder_uses_lookup_table_and_round_trips(spark, tmp_path):
    train_df = spark.range(10_001).selectExpr(
        "nullif(lpad(id, 5, '0'), '00000') AS order_channel", "'x' AS quali_relation"
    )
    save_encoder(
        spark,
        encoding.fit_encoder(train_df.withColumn("amount", F.lit(4.0))),
        str(tmp_path),
    )
    encoder = load_encoder(spark, str(tmp_path))
    assert (len(encoder.inputs), encoder.width) == (1, 10_003)
    schema = "order_channel string, quali_relation string, amount double"
    input_df = create_small_df(spark, [("09999", "x", 1.0), (None, "new", 2.0)], schema)
    actual = sorted(
        encoder.locate(input_df)
        .select(encoder.count_unseen(), encoder.vector())
        .collect()
    )
    assert [
        (n_unseen, {i: x for i, x in enumerate(vector) if x})
        for n_unseen, vector in actual
    ] == [
        (0, {0: 0.25, 10_000: 1.0, 10_002: 1.0}),
        (1, {0: 0.5, 1: 1.0}),
    ]


def test_grouped_metrics_preserve_value_type(spark):
    rows = [("a", 2**62 + n, text) for n, text in enumerate("éZZ")]
    df = create_small_df(spark, rows, "x string, id bigint, word string")
    assert metrics.compute_grouped_metrics(
        df, "x", "id", metrics.ANY_TYPE_AGGREGATES
    ).first()[3:] == (3, 3, 2**62, 2**62 + 2)
    assert metrics.compute_grouped_metrics(
        df, "x", "word", metrics.ANY_TYPE_AGGREGATES
    ).first()[3:] == (3, 2, "Z", "é")
    assert metrics.compute_grouped_metrics(df, "x", "id", ["n_unique", "mean"]).first()[
        3:
    ] == (3, 2.0**62)
    with pytest.raises(ValueError, match="Not numeric: word"):
        metrics.compute_grouped_metrics(df, "x", "word", "mean")


def test_bootstrap_intervals_match_numpy_resampling(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "BLOCK_VALUES", 20)
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(0, 2, 150).round(1),
        "small": [1.0, 2.0, 90.0],
        None: [0.1] * 7,
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_small_df(spark, [*rows, ("small", None)], "x string, y double")
    intervals = bootstrap.mean_confidence_intervals(df, ["x"], ["y"]).collect()
    assert len(intervals) == 3
    for row in intervals:
        values = groups[row.x_value]
        bounds = np.quantile(
            rng.choice(values, (40_000, len(values))).mean(axis=1),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert (row.y_count, row.y_mean) == (len(values), approx(np.mean(values)))
        assert row.ci_low == approx(np.clip(row.ci_low, *bounds[:2]))
        assert row.ci_high == approx(np.clip(row.ci_high, *bounds[2:]))
