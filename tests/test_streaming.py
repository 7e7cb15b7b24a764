"""Tests that streaming jobs and incremental merges match batch results regardless of arrival order or restarts."""

from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staywatch.operators import incremental
from staywatch.operators.incremental import ProfileStore
from staywatch.plans import scoring, streams, streams_sql, tables
from staywatch.sources.transactions import validate_lines
from staywatch.streaming import sales
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_jobs_match_sql import SQL_BY_JOB


@pytest.fixture
def deliveries(data_dir):
    """Split the transaction lines into three random batches, so that most arrive late and out of order."""
    lines = pq.read_table(tables.table_path(data_dir, tables.LINES_TABLE))
    return [
        lines.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(lines)), 3
        )
    ]


def create_input_dir(table_name, data_dir, base_dir):
    """Create an empty input directory for one table, alongside copies of the other tables."""
    input_dir = Path(tables.table_path(str(base_dir), table_name))
    input_dir.mkdir(parents=True)
    for other_table in {
        tables.LINES_TABLE,
        tables.CLIENTS_TABLE,
        tables.NETWORK_INPUTS_TABLE,
        tables.NETWORK_WEIGHTS_TABLE,
    } - {table_name}:
        pq.write_table(
            pq.read_table(tables.table_path(data_dir, other_table)),
            tables.table_path(str(base_dir), other_table),
        )
    return input_dir


def remove_batch_commit(output_dir, batch_id):
    """Delete a micro-batch's commit file to simulate a crash between writing its output and committing it."""
    (commit_file,) = Path(output_dir).glob(f"*/checkpoint/commits/{batch_id}")
    commit_file.unlink()
    commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_valid_lines,
        streams.stream_client_profile,
        streams.stream_product_prices,
        streams.stream_daily_channel_revenue,
    ],
    ids=lambda job: job.__name__,
)
def test_restarted_stream_processes_lines_exactly_once(
    spark, data_dir, database, deliveries, tmp_path, job
):
    input_dir = create_input_dir(tables.LINES_TABLE, data_dir, tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    assert job(spark, str(input_dir.parent), output_dir).count() == 0
    for index, batch in enumerate(deliveries):
        pq.write_table(batch, input_dir / f"{index}.parquet")
        if index == 2:
            remove_batch_commit(output_dir, 1)
        result_df = job(spark, str(input_dir.parent), output_dir)
    assert_matches_sql(result_df, database, SQL_BY_JOB[job])


def test_running_stream_processes_backlog_and_quarantines_malformed_lines(
    spark, data_dir, database, deliveries, tmp_path
):
    input_dir = create_input_dir(tables.LINES_TABLE, data_dir, tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    for index, batch in enumerate(deliveries):
        pq.write_table(batch, input_dir / f"{index}.parquet")
    lines_stream = sales.read_lines_stream(spark, str(input_dir), batch_bytes=1)
    job = sales.build_valid_lines_job(
        lines_stream, tables.load_sales_dataset(spark, data_dir).clients, output_dir
    )
    for query in job.start("100 milliseconds"):
        query.processAllAvailable()
        query.stop()
        assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_matches_sql(job.read(), database, streams_sql.VALID_JOINED_LINES)
    malformed_df = validate_lines(
        tables.read_table(spark, data_dir, tables.LINES_TABLE)
    ).malformed
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine/table").collect(),
        malformed_df.collect(),
    )


def test_price_alerts_reuse_initial_reference_prices_after_restart(
    spark, data_dir, database, tmp_path
):
    input_dir = create_input_dir(tables.LINES_TABLE, data_dir, tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    lines = database.view(tables.LINES_TABLE)
    lines.filter("date_invoice < '2019-05'").write_parquet(
        str(input_dir / "early.parquet")
    )
    streams.stream_price_alerts(spark, str(input_dir.parent), output_dir)
    remove_batch_commit(output_dir, 0)
    lines.filter("date_invoice >= '2019-05'").write_parquet(
        str(input_dir / "late.parquet")
    )
    overpriced_lines = lines.filter("date_invoice < '2019'").project(
        "* REPLACE (sales_net * 9 AS sales_net)"
    )
    overpriced_lines.write_parquet(str(input_dir / "backdated.parquet"))
    alerts_df = streams.stream_price_alerts(spark, str(input_dir.parent), output_dir)
    assert_matches_sql(alerts_df, database, streams_sql.PRICE_ALERTS)


def test_requests_are_scored_exactly_once_across_restart(
    spark, data_dir, database, tmp_path
):
    input_dir = create_input_dir(tables.REQUESTS_TABLE, data_dir, tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    scores = brute_force.score_with_exported_model(database)
    requested_ids = [min(scores), max(scores), max(scores), None, -7]
    pq.write_table(pa.table({"client_id": requested_ids}), input_dir / "first.parquet")
    streams.stream_score_requests(spark, str(input_dir.parent), output_dir)
    remove_batch_commit(output_dir, 0)
    pq.write_table(pa.table({"client_id": requested_ids}), input_dir / "second.parquet")
    predictions = streams.stream_score_requests(
        spark, str(input_dir.parent), output_dir
    ).collect()
    assert_same_rows(
        predictions,
        [(client_id, scores.get(client_id)) for client_id in requested_ids * 2],
    )


def test_merge_is_resumable_and_idempotent(
    spark, data_dir, database, tmp_path, monkeypatch
):
    dataset = tables.load_sales_dataset(spark, data_dir)
    store = ProfileStore(spark, str(tmp_path))
    batches = [
        dataset.lines.filter(F.pmod(F.hash(*dataset.lines.columns), F.lit(3)) == bucket)
        for bucket in range(3)
    ]
    store.merge(batches[0], dataset.clients, "first")
    profiles_before = store.profiles.read().collect()

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "profile_from_activity", raise_interrupt)
        store.merge(batches[1], dataset.clients, "second")
    assert_same_rows(store.profiles.read().collect(), profiles_before)

    for index, batch_name in [(1, "second"), (2, "third"), (0, "first"), (2, "third")]:
        store.merge(batches[index], dataset.clients, batch_name)
    assert store.profiles.deliveries() == ["first", "second", "third"]
    assert_matches_sql(store.profiles.read(), database, streams_sql.CURRENT_PROFILES)


def test_incremental_merge_ingests_only_new_files(
    spark, data_dir, database, deliveries, tmp_path
):
    input_dir = create_input_dir(tables.LINES_TABLE, data_dir, tmp_path / "my tables")
    output_dir = str(tmp_path / "output")
    pq.write_table(deliveries[0], input_dir / "0.parquet")
    initial_rows = streams.merge_client_profiles(
        spark, str(input_dir.parent), output_dir
    ).collect()
    assert_same_rows(
        streams.merge_client_profiles(
            spark, str(input_dir.parent), output_dir
        ).collect(),
        initial_rows,
    )
    for index in (1, 2):
        pq.write_table(deliveries[index], input_dir / f"{index}.parquet")
    for close_date in (date(2019, 8, 31), date(2019, 9, 30)):
        merged_df = streams.merge_client_profiles(
            spark, str(input_dir.parent), output_dir, close_date
        )
        assert_matches_sql(
            merged_df.drop("change"), database, streams_sql.CURRENT_PROFILES
        )
    pq.write_table(deliveries[1][:9], input_dir / "1.parquet")
    with pytest.raises(ValueError, match="has changed"):
        streams.merge_client_profiles(spark, str(input_dir.parent), output_dir)


def test_refresh_scores_new_requests_and_rescores_on_new_close_date(
    spark, data_dir, database, tmp_path
):
    input_dir = create_input_dir(tables.REQUESTS_TABLE, data_dir, tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    scores = brute_force.score_with_exported_model(database)
    for requested_id in (min(scores), max(scores)):
        pq.write_table(
            pa.table({"client_id": [requested_id]}), input_dir / "requests.parquet"
        )
        changed_df = scoring.refresh_predictions(
            spark, str(input_dir.parent), output_dir
        ).filter("change != 'kept'")
        assert_same_rows(
            [row[:2] for row in changed_df.collect()],
            [(requested_id, scores[requested_id])],
        )
    close_date = date(2019, 9, 30)
    today = date(2019, 10, 5)
    rows = scoring.refresh_predictions(
        spark, str(input_dir.parent), output_dir, last_close=close_date, as_of=today
    ).collect()
    assert {row.scored_as_of for row in rows if row.client_id != requested_id} == {
        close_date
    }
    expected = (
        requested_id,
        brute_force.score_with_exported_model(database, today)[requested_id],
        today,
    )
    assert_same_rows(
        [row[:3] for row in rows if row.client_id == requested_id], [expected]
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, data_dir, tmp_path
):
    lines_stream = sales.read_lines_stream(
        spark, tables.table_path(data_dir, tables.LINES_TABLE)
    )
    (query,) = sales.build_product_prices_job(lines_stream, str(tmp_path)).start(
        "100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
