"""Check the physical plan properties that the main jobs need in order to scale."""

import re
from datetime import date

import pytest

from staywatch.models.prediction import audit_request_scores
from staywatch.operators.encoding import fit_encoder
from staywatch.operators.features import Preparation
from staywatch.operators.skew import keys_larger_than
from staywatch.plans import encoding, features, preparation, reports, scoring
from staywatch.plans.tables import (
    load_sales_dataset,
    read_requests,
    load_or_import_model,
)
from staywatch.workspace import stage


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark_settings):
    spark_settings({"spark.sql.maxMetadataStringLength": "10000"})


def test_report_pushes_down_filters_prunes_columns_and_aggregates_before_join(
    spark, data_dir
):
    plan = get_physical_plan(reports.churn_by_relationship(spark, data_dir))
    (scan,) = [line for line in plan.splitlines() if "transaction_lines" in line]
    assert "GreaterThan(sales_net,0.0)" in scan
    assert "order_channel" not in scan
    below_first_aggregate = plan[: plan.index(scan)].rpartition("HashAggregate")[2]
    assert (
        "Join" not in below_first_aggregate and "Exchange" not in below_first_aggregate
    )
    assert plan.count("try_cast(date_order") == 1


def test_date_filter_is_pushed_down_to_parquet_scan(spark, data_dir):
    filtered_dataset = load_sales_dataset(spark, data_dir).after(
        date(2019, 8, 31), "date_invoice"
    )
    assert "GreaterThanOrEqual(date_invoice,2019-09-01)" in get_physical_plan(
        filtered_dataset.lines
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_transactions,
        encoding.model_matrix,
        reports.client_revenue,
        features.quantile_item_price,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, data_dir, job):
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(job(spark, data_dir)),
    )


def test_scoring_shuffles_lines_once_with_broadcast_joins(spark, data_dir):
    assert (
        get_physical_plan(scoring.score_sequences(spark, data_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_scoring_shuffles_lines_twice_without_broadcast_joins(
    spark, data_dir, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(scoring.score_sequences(spark, data_dir))
    assert "Broadcast" not in plan
    assert (
        plan[: plan.index("transaction_lines")].count("Exchange hashpartitioning") == 2
    )


def test_prepared_table_is_sorted_with_one_shuffle(spark, data_dir, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prepared_df = preparation.prepare_transactions(spark, data_dir)
    plan = get_physical_plan(prepared_df)
    assert (
        plan.count("transaction_lines")
        == plan[: plan.index("transaction_lines")].count("Exchange")
        == 1
    )
    index = prepared_df.toArrow()["index"].to_pylist()
    assert index == list(range(len(index)))


def test_sort_transactions_orders_by_client_date_and_product(spark, data_dir):
    rows = preparation.sort_transactions(spark, data_dir).collect()
    sort_keys = [
        (row.client_id, row.date_order, row.product_id is not None, row.product_id or 0)
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_feature_extremes_use_one_scan_and_no_window(spark, data_dir):
    plan = get_physical_plan(
        Preparation(load_sales_dataset(spark, data_dir)).feature_extremes()
    )
    assert (
        not re.findall("Window|Sort|ObjectHash", plan)
        and plan.count("transaction_lines") == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "mean_order_freq",
        "days_with_order",
        "order_count",
        "days_since_last_order",
        "churn_label",
    ],
)
def test_client_feature_scans_lines_twice(spark, data_dir, spark_settings, name):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(getattr(features, name)(spark, data_dir)).count(
            "transaction_lines"
        )
        == 2
    )


def test_feature_extremes_shuffle_once_by_client_and_once_by_product(
    spark, data_dir, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        Preparation(load_sales_dataset(spark, data_dir)).feature_extremes()
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#", plan[: plan.index("transaction_lines")]
    )
    assert shuffle_keys == ["product_id", "client_id"]


def test_encoder_fit_with_date_cutoff_does_not_build_feature_table(
    spark, data_dir, monkeypatch
):
    pipeline = Preparation(load_sales_dataset(spark, data_dir))
    cutoff = date(2017, 11, 1)
    features_df = pipeline.feature_table()
    expected = fit_encoder(features_df.filter(features_df["date_order"] < cutoff))
    monkeypatch.delattr(Preparation, "_featured")
    actual = pipeline.encoder(before=cutoff)
    assert actual.inputs == expected.inputs
    assert actual.maxima == pytest.approx(expected.maxima, rel=1e-12)


def test_unskewed_product_prices_use_one_shuffle_by_product(
    spark, data_dir, monkeypatch
):
    pipeline = Preparation(load_sales_dataset(spark, data_dir))
    plans = {}

    def stage_spy(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return stage(df, purpose)

    monkeypatch.setattr("staywatch.operators.features.stage", stage_spy)
    pipeline.feature_table()
    assert plans["product-prices"].count("Exchange hashpartitioning(product_id") == 1


def test_request_audit_joins_product_prices_once(spark, data_dir):
    pipeline = Preparation(load_sales_dataset(spark, data_dir))
    model = load_or_import_model(spark, data_dir)
    requests_df = read_requests(spark, data_dir)
    assert (
        get_physical_plan(
            audit_request_scores(pipeline, model, requests_df, pipeline.profile)
        ).count("product-prices")
        == 1
    )


def test_skewed_clients_are_split_out_before_date_parsing(spark, data_dir, monkeypatch):
    monkeypatch.setattr("staywatch.operators.histories.SHORT_HISTORY", 100)
    plan = get_physical_plan(
        Preparation(load_sales_dataset(spark, data_dir)).feature_extremes()
    )
    below_parsing = re.findall(r"Generate stack(.*?)transaction_lines", plan, re.DOTALL)
    assert [re.findall("LeftAnti|LeftSemi", subplan) for subplan in below_parsing] == [
        ["LeftAnti"],
        ["LeftSemi"],
    ]


def test_product_skew_detection_counts_lines_once(spark, data_dir, monkeypatch):
    plans = []

    def keys_larger_than_spy(df, keys, limit):
        plans.append(get_physical_plan(df))
        return keys_larger_than(df, keys, limit)

    monkeypatch.setattr("staywatch.operators.features.POPULAR_LINES", 100)
    for module in ("features", "ranking"):
        monkeypatch.setattr(
            f"staywatch.operators.{module}.keys_larger_than", keys_larger_than_spy
        )
    Preparation(load_sales_dataset(spark, data_dir)).feature_histories()
    assert sum("transaction_lines" in plan for plan in plans) == 1
