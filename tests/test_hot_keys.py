"""Tests for hot-key (data skew) code paths, triggered on small data by lowering their thresholds."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staywatch.models import batches, segments
from staywatch.models.scoring import score_sequences
from staywatch.operators import (
    audits,
    cadence,
    cleaning,
    histories,
    pricing,
    ranking,
    skew,
)
from staywatch.operators.features import Preparation
from staywatch.operators.histories import Histories
from staywatch.operators.ledger import Ledger
from staywatch.plans import encoding, features, preparation, reports, scoring, streams
from staywatch.plans.tables import load_sales_dataset
from staywatch.sources.files import create_small_df
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture
def low_limits(monkeypatch, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 20)
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(histories, "SHORT_HISTORY", 15)
    monkeypatch.setattr(segments, "SEGMENT_STEPS", 100)
    monkeypatch.setattr(segments, "WARM_UP_STEPS", 10)


@pytest.fixture
def tiny_segments(monkeypatch, spark_settings):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(batches, "CHUNK_STEPS", 5)
    monkeypatch.setattr(histories, "SHORT_HISTORY", 4)
    monkeypatch.setattr(segments, "SEGMENT_STEPS", 3)
    monkeypatch.setattr(segments, "WARM_UP_STEPS", 1)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_transactions,
        preparation.select_clients,
        preparation.join_clients,
        preparation.filter_repeat_clients,
        preparation.rejected_lines,
        features.churn_label,
        features.add_features,
        features.quantile_item_price,
        features.relative_price,
        features.client_relative_price,
        pytest.param(encoding.fit_one_hot, marks=pytest.mark.slow),
        pytest.param(encoding.client_sequences, marks=pytest.mark.slow),
        pytest.param(encoding.first_n_clients, marks=pytest.mark.slow),
        reports.client_revenue,
        reports.revenue_concentration_by_branch,
        reports.grouped_metric,
        reports.churn_by_price_paid,
        streams.stream_price_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_splitting_hot_keys_does_not_change_results(
    spark, data_dir, database, low_limits, job
):
    assert_matches_sql(job(spark, data_dir), database, SQL_BY_JOB[job])


def test_long_histories_preserve_global_sort_order(spark, data_dir, low_limits):
    index = (
        preparation.prepare_transactions(spark, data_dir).toArrow()["index"].to_pylist()
    )
    assert index == list(range(len(index)))


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, low_limits, by
):
    teams = ["hot", None, "hot", "warm"] * 50 + ["cold"] * 3
    rows = [(team, i * 37 % 203, i % 11 - 3.5) for i, team in enumerate(teams)]
    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0] if by else None].append(row)
    for group in groups.values():
        running_totals = list(accumulate(amount for *_, amount in group))
        expected += [
            (*row, running_totals[i], running_totals[-1], i, len(group))
            for i, row in enumerate(group)
        ]

    df = create_small_df(spark, rows, "team string, id int, amount double")
    totals_df = ranking.add_running_totals(
        df, [F.desc("id")], {"so_far": F.col("amount")}, by
    )
    assert_same_rows(
        ranking.add_row_numbers(totals_df, [F.desc("id")], "place", by).collect(),
        expected,
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, low_limits):
    numbered_df = ranking.add_row_numbers(
        spark.range(0, 8_000, 1, 8).select(F.lit("same").alias("text")),
        ["text"],
        "place",
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(8_000))
    assert len(numbered_df.inputFiles()) >= 4


def test_hot_key_joins_use_aqe_skew_join_when_broadcast_is_disabled(
    spark, spark_settings
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    lines_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS client_id",
        "if(id % 3 = 1, NULL, id % 1001) AS product_id",
        "date_add(date'2019-01-01', int(id % 200)) AS date_order",
        "double(xxhash64(id)) AS sales_net",
        "id AS quantity",
    )
    # Spark detects skew from compressed partition size, so each join carries columns besides the join key.
    client_features_df = cadence.days_since_last_order(cadence.order_count(lines_df))
    for joined_df in (client_features_df, pricing.weighted_mean_price(lines_df)):
        assert len(joined_df.toArrow()) == 30_000
        final_plan = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        assert (
            final_plan.count("SortMergeJoin(skew=true)")
            == final_plan.count("SortMergeJoin")
            > 0
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda dataset: dataset.clean_lines(),
        lambda dataset: cleaning.filter_repeat_clients(dataset.lines),
        lambda dataset: cadence.churn_label(dataset.lines),
        lambda dataset: audits.find_rejected_lines(
            dataset.source, dataset.clients.filter("client_id != 7")
        ),
    ],
    ids=["clean lines", "repeat clients", "churn label", "rejected lines"],
)
def test_hot_client_with_duplicate_lines_is_spread_across_partitions(
    spark, low_limits, spark_settings, join
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = spark.range(0, 8_000, 1, 8).selectExpr(
        "if(id % 2 = 0, '2019-01-01', '2019-02-01') AS date_order",
        "'2019-03-01' AS date_invoice",
        *[
            f"7 AS {name}"
            for name in (
                "product_id",
                "client_id",
                "sales_net",
                "quantity",
                "branch_id",
            )
        ],
        *[f"'own' AS {name}" for name in ("order_channel", "_salt")],
    )
    clients_df = create_small_df(
        spark, [(7, "good"), (8, "poor")], "client_id bigint, quali_relation string"
    )
    rows = (
        join(Ledger(raw_df, clients_df))
        .select(F.spark_partition_id(), "_salt")
        .collect()
    )
    assert Counter(salt_value for _, salt_value in rows) == {"own": 8_000}
    assert max(Counter(partition_id for partition_id, _ in rows).values()) <= 4_000


def test_daily_scores_for_long_histories_match_reference(
    spark, data_dir, database, low_limits
):
    tensors = brute_force.load_exported_tensors(database)
    expected = {}
    for client_id, rows in brute_force.build_exported_model_inputs(database).items():
        step_scores, _ = brute_force.forward_pass(
            tensors, [row["vector"] for row in rows]
        )
        for step, (row, score) in enumerate(zip(rows, step_scores), start=1):
            expected[client_id, row["date_order"]] = (
                client_id,
                row["date_order"],
                step,
                score,
            )
    assert max(step for _, _, step, _ in expected.values()) > 2 * segments.SEGMENT_STEPS
    assert_same_rows(
        scoring.score_history(spark, data_dir).collect(), list(expected.values())
    )


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(
    "feature",
    [
        pricing.mean_item_price,
        pricing.quantile_item_price,
        pricing.client_weighted_mean_price,
    ],
    ids=lambda feature: feature.__name__,
)
def test_price_features_spread_duplicate_lines_across_partitions(
    spark, low_limits, spark_settings, feature
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    product_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 7 END AS product_id"
    lines_df = spark.range(0, 9_000, 1, 8).selectExpr(
        product_expr, "1L AS client_id", "6D AS sales_net", "3L AS quantity"
    )
    priced_df = feature(lines_df)
    rows = priced_df.select(
        "product_id", F.spark_partition_id(), priced_df.columns[-1]
    ).collect()
    assert [price for *_, price in rows] == [2.0] * 9_000
    assert max(Counter(rows).values()) <= 1_500


def test_salted_join_spreads_duplicate_hot_product_lines_across_partitions(
    spark, low_limits, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = spark.range(0, 9_000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 7 END AS product_id"
    )
    products_df = lines_df.groupBy("product_id").count()
    hot_key_hashes = skew.get_hot_key_hashes(products_df, ["product_id"], "count")
    assert {
        row.product_id
        for row in products_df.filter(
            F.xxhash64("product_id").isin(hot_key_hashes)
        ).collect()
    } == {7, None}
    joined_df = skew.join_salted(lines_df, products_df, ["product_id"], hot_key_hashes)
    rows = joined_df.select("product_id", F.spark_partition_id()).collect()
    assert len(rows) == 9_000
    assert max(Counter(rows).values()) <= 1_500


def test_long_histories_are_batched_together_to_reduce_timesteps(spark, spark_settings):
    spark_settings({"spark.sql.shuffle.partitions": "1"})
    total_timesteps = spark.sparkContext.accumulator(0)
    lengths = [10 if client_id % 2_000 else 3_000 for client_id in range(10_000)]

    class PassthroughNetwork:
        state_size = 1

        def advance(self, sequences, initial_state):
            total_timesteps.add(int(sequences.lengths.max()))
            return sequences.steps[:, 0], initial_state

    clients_df = create_small_df(
        spark, list(enumerate(lengths)), "client_id bigint, n_steps bigint"
    )
    steps_df = clients_df.selectExpr("*", "explode(sequence(0, n_steps - 1)) AS step")
    steps_df = steps_df.selectExpr("*", "array(double(client_id + step)) AS features")
    scores = score_sequences(
        Histories.from_steps(steps_df), PassthroughNetwork()
    ).collect()
    assert sorted(scores) == [
        (client_id, length, client_id + length - 1)
        for client_id, length in enumerate(lengths)
    ]
    assert total_timesteps.value < 4_000


def test_best_seller_lines_skip_shuffle_by_product(spark, spark_settings, monkeypatch):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    raw_df = spark.range(3_000).selectExpr(
        "if(id % 2 = 0, '2019-01-01', '2019-02-01') AS date_order",
        "'2019-03-01' AS date_invoice",
        "string(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 7 END) AS product_id",
        "id % 5 AS client_id",
        "double(id % 3 + 1) AS sales_net",
        *[f"1 AS {name}" for name in ("quantity", "branch_id", "order_channel", "_id")],
    )
    clients_df = spark.range(5).selectExpr(
        "id AS client_id", "'good' AS quali_relation"
    )
    shuffled_row_counts = []

    def join_salted_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return skew.join_salted(df, *args)

    monkeypatch.setattr("staywatch.operators.features.join_salted", join_salted_spy)
    features_df = Preparation(Ledger(raw_df, clients_df)).feature_table()
    prices = features_df.select(
        "_id",
        "sales_net",
        "mean_item_price",
        "median_item_price",
        pricing.PRODUCT_PRICE_COLUMN,
    ).collect()
    assert Counter(prices) == {(1, *[price] * 4): 1_000 for price in (1.0, 2.0, 3.0)}
    assert shuffled_row_counts == [1_000]


@pytest.mark.parametrize(
    "job", [encoding.max_scale, encoding.first_n_clients], ids=lambda job: job.__name__
)
def test_pricing_best_sellers_separately_does_not_change_results(
    spark, data_dir, database, monkeypatch, job
):
    monkeypatch.setattr("staywatch.operators.features.BEST_SELLERS", 20)
    monkeypatch.setattr(histories, "SHORT_HISTORY", 100)
    assert_matches_sql(job(spark, data_dir), database, SQL_BY_JOB[job])
