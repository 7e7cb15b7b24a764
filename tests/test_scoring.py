"""Compare the scoring jobs with a reference implementation that loops over each client's transaction lines."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PythonException
from pytest import approx

from staywatch.models import prediction
from staywatch.models.scoring import (
    make_behaviour_change_scorer,
    score_sequences,
    score_with_function,
)
from staywatch.operators import histories
from staywatch.operators.histories import Histories
from staywatch.plans import scoring, streams, tables
from staywatch.sources.files import create_small_df, write_csv
from tests import brute_force
from tests.comparing import assert_same_rows, create_duckdb_connection, fetch_dicts


@pytest.fixture(scope="module")
def lines(database):
    return brute_force.build_exported_model_inputs(database)


@pytest.fixture(scope="module")
def scores(database):
    return brute_force.score_with_exported_model(database)


@pytest.fixture(scope="module")
def requested(database):
    return [row["client_id"] for row in fetch_dicts(database, "FROM score_requests")]


def get_expected_scores_as_of(data_dir, date_column, as_of):
    conn = create_duckdb_connection(data_dir)
    snapshot = (
        conn.view("transaction_lines")
        .filter(f"{date_column} <= '{as_of}'")
        .to_arrow_table()
    )
    conn.from_arrow(snapshot).create_view("transaction_lines")
    return brute_force.score_with_exported_model(conn, as_of)


def test_scores_every_client_on_full_history(spark, data_dir, lines, scores):
    expected = [(client, len(lines[client]), score) for client, score in scores.items()]
    assert_same_rows(scoring.score_sequences(spark, data_dir).collect(), expected)


def test_write_predictions_exports_all_scores(spark, data_dir, scores):
    assert_same_rows(
        scoring.write_predictions(spark, data_dir).collect(), list(scores.items())
    )


def test_score_history_returns_last_score_per_order_date(
    spark, data_dir, database, lines
):
    tensors = brute_force.load_exported_tensors(database)
    expected = {}
    for client, rows in lines.items():
        step_scores, _ = brute_force.forward_pass(
            tensors, [row["vector"] for row in rows]
        )
        for step, (row, score) in enumerate(zip(rows, step_scores), start=1):
            expected[client, row["date_order"]] = (
                client,
                row["date_order"],
                step,
                score,
            )
    assert_same_rows(
        scoring.score_history(spark, data_dir).collect(), list(expected.values())
    )


@pytest.mark.parametrize(
    "job",
    [scoring.predict_churn, streams.stream_score_requests],
    ids=lambda job: job.__name__,
)
def test_returns_one_row_per_request(spark, data_dir, scores, requested, job):
    assert_same_rows(
        job(spark, data_dir).collect(),
        [(client, scores.get(client)) for client in requested],
    )


def test_predict_churn_accepts_ids_or_request_file_with_csv_clients(
    spark, data_dir, scores, tmp_path
):
    clients_path = str(tmp_path / "clients")
    requests_path = str(tmp_path / "requests")
    write_csv(tables.read_table(spark, data_dir, tables.CLIENTS_TABLE), clients_path)
    first_id, second_id = sorted(scores)[-2:]
    create_small_df(spark, [(second_id,)], "client_id bigint").write.parquet(
        requests_path
    )
    args = (
        spark,
        tables.table_path(data_dir, tables.LINES_TABLE),
        clients_path,
        tables.load_or_import_model(spark, data_dir),
    )

    by_ids_df = prediction.predict_churn(*args, client_ids=[first_id, first_id, -5])
    assert_same_rows(
        by_ids_df.collect(),
        [(first_id, scores[first_id]), (first_id, scores[first_id]), (-5, None)],
    )
    by_file_df = prediction.predict_churn(
        *args,
        client_ids=first_id,
        requests_path=requests_path,
        quarantine=str(tmp_path / "bad"),
    )
    assert_same_rows(by_file_df.collect(), [(second_id, scores[second_id])])
    assert spark.read.parquet(str(tmp_path / "bad" / "lines")).count() > 0
    with pytest.raises(ValueError, match="Name the clients"):
        prediction.predict_churn(*args)


def test_score_quality_metrics_match_reference(spark, data_dir, lines, scores):
    labels = [lines[client][0]["churned"] for client in scores]
    confusion = Counter(
        (score > 0.5, label) for score, label in zip(scores.values(), labels)
    )
    counts = [
        confusion[True, 1],
        confusion[True, 0],
        confusion[False, 1],
        confusion[False, 0],
    ]
    loss = float(np.mean(list(map(brute_force.cross_entropy, scores.values(), labels))))
    expected = (
        len(scores),
        *counts,
        loss,
        brute_force.roc_auc(list(scores.values()), labels),
    )
    assert_same_rows(scoring.score_quality(spark, data_dir).collect(), [expected])


def test_backtest_scores_use_only_data_up_to_cutoff(spark, data_dir, lines):
    cutoff = date(2019, 3, 22)
    cutoff_scores = get_expected_scores_as_of(data_dir, "date_order", cutoff)
    retained = {
        client
        for client in lines
        for row in lines[client]
        if 0 < (row["date_order"] - cutoff).days <= 180
    }
    inactive = cutoff_scores.keys() - retained
    deciles = defaultdict(list)
    for rank, client in enumerate(
        sorted(cutoff_scores, key=lambda client: (-cutoff_scores[client], client))
    ):
        deciles[10 * rank // len(cutoff_scores) + 1].append(client)
    expected, cumulative_inactive = [], 0
    for decile, clients in deciles.items():
        n_inactive = len(inactive.intersection(clients))
        cumulative_inactive += n_inactive
        mean_score = sum(cutoff_scores[client] for client in clients) / len(clients)
        expected.append(
            (
                decile,
                len(clients),
                n_inactive,
                mean_score,
                cumulative_inactive / len(inactive),
            )
        )
    assert_same_rows(scoring.score_backtest(spark, data_dir).collect(), expected)


def test_revenue_at_risk(spark, data_dir, lines, scores):
    sales_by_group = defaultdict(Counter)
    for client, rows in lines.items():
        for row in rows:
            sales_by_group[row["branch_id"], row["quali_relation"]][client] += row[
                "sales_net"
            ]
    expected = [
        (
            *group,
            len(sales),
            sum(map(scores.get, sales)),
            sales.total(),
            sum(scores[c] * sales[c] for c in sales),
        )
        for group, sales in sales_by_group.items()
    ]
    assert_same_rows(scoring.revenue_at_risk(spark, data_dir).collect(), expected)


def test_call_list_ranks_active_clients_by_revenue_at_risk_per_branch(
    spark, data_dir, lines, scores
):
    candidates_by_branch = defaultdict(list)
    for client, rows in lines.items():
        line_counts = Counter(
            row["branch_id"] for row in rows if row["branch_id"] is not None
        )
        home_branch = min(
            line_counts, key=lambda branch: (-line_counts[branch], branch), default=None
        )
        revenue = sum(row["sales_net"] for row in rows)
        if not rows[0]["churned"]:
            candidates_by_branch[home_branch].append(
                (-revenue * scores[client], client, revenue)
            )
    expected = [
        (client, home_branch, rank, revenue, scores[client], -neg_revenue_at_risk)
        for home_branch, candidates in candidates_by_branch.items()
        for rank, (neg_revenue_at_risk, client, revenue) in enumerate(
            sorted(candidates)[:10], start=1
        )
    ]
    assert_same_rows(scoring.retention_call_list(spark, data_dir).collect(), expected)


def test_refresh_upserts_only_requested_clients_and_is_idempotent(
    spark, data_dir, scores, requested, tmp_path
):
    close_date = date(2019, 8, 31)
    previous_scores = get_expected_scores_as_of(data_dir, "date_invoice", close_date)
    expected = {
        client: (client, score, close_date, "kept")
        for client, score in previous_scores.items()
    }
    for client in scores.keys() & requested:
        expected[client] = (
            client,
            scores[client],
            date(2019, 9, 22),
            "updated" if client in previous_scores else "inserted",
        )
    for _ in range(2):
        assert_same_rows(
            scoring.refresh_predictions(spark, data_dir, str(tmp_path)).collect(),
            list(expected.values()),
        )


def test_score_sequences_accepts_custom_model(spark):
    class RunningSum:
        state_size = 1

        def advance(self, sequences, start):
            segments = np.split(
                sequences.steps[:, 0], np.cumsum(sequences.lengths)[:-1]
            )
            sums = np.concatenate(
                [state + np.cumsum(segment) for state, segment in zip(start, segments)]
            )
            return sums, sums[sequences.last_steps, None]

    rows = [
        (client, step, client, [1 / 8])
        for client in (3, 1, 5)
        for step in range(client)
    ]
    steps_df = create_small_df(
        spark,
        rows,
        "client_id bigint, step bigint, n_steps bigint, features array<double>",
    )
    result_df = score_sequences(Histories.from_steps(steps_df), RunningSum())
    assert_same_rows(result_df.collect(), [(1, 1, 1 / 8), (3, 3, 3 / 8), (5, 5, 5 / 8)])


def test_custom_scorer_uses_full_histories_with_as_of_date_and_csv_clients(
    spark, data_dir, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(histories, "SHORT_HISTORY", 100)
    as_of, expected = date(2019, 12, 1), []
    for client, rows in brute_force.build_exported_model_inputs(
        database, as_of
    ).items():
        steps = np.array([row["vector"] for row in rows])
        midpoint = len(rows) // 2
        mean_shift = np.linalg.norm(
            steps[:midpoint].mean(axis=0) - steps[midpoint:].mean(axis=0)
        )
        (recency_input,) = database.sql(
            "FROM network_inputs WHERE source_column = 'days_since_last_order'"
        ).fetchall()
        expected.append(
            (
                client,
                len(rows),
                1 / (1 + np.exp(-mean_shift - steps[-1, recency_input[0]])),
            )
        )
    write_csv(
        tables.read_table(spark, data_dir, tables.CLIENTS_TABLE),
        str(tmp_path / "clients"),
    )
    result_df = scoring.score_with_custom_model(
        spark, data_dir, as_of=as_of, clients=str(tmp_path / "clients")
    )
    assert not any(path.endswith(".csv") for path in result_df.inputFiles())
    assert_same_rows(result_df.collect(), expected)


def test_scorer_with_aggregate_steps_is_not_called_on_long_histories(
    spark, monkeypatch
):
    monkeypatch.setattr(histories, "SHORT_HISTORY", 5)
    model = make_behaviour_change_scorer(1)
    inputs = {
        size: np.random.default_rng(size).normal(size=(size, 3)) for size in (4, 8, 9)
    }
    rows = [
        (size, step, size, vector)
        for size, history in inputs.items()
        for step, vector in enumerate(history.tolist())
    ]
    steps_df = create_small_df(
        spark,
        rows,
        "client_id bigint, step bigint, n_steps bigint, features array<double>",
    )

    def score_short_history(history):
        return model(history) if len(history) <= 5 else -1.0

    score_short_history.aggregate_steps = model.aggregate_steps
    expected = [(size, size, model(history)) for size, history in inputs.items()]
    for score_fn in (score_short_history, lambda history: model(history)):
        assert_same_rows(
            score_with_function(Histories.from_steps(steps_df), score_fn).collect(),
            expected,
        )


def test_scorer_must_return_one_scalar_per_client(spark):
    steps_df = spark.sql(
        "SELECT 1L AS client_id, 0L AS step, 1L AS n_steps, array(0.5D, 1D) AS features"
    )
    with pytest.raises(PythonException, match="one number per client"):
        score_with_function(
            Histories.from_steps(steps_df), lambda history: history[-1]
        ).collect()
