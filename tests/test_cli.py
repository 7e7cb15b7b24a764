"""Tests for the command-line interface."""

from datetime import date

import pytest

from staywatch.cli import build_parser, main, get_builtin_jobs
from staywatch.plans import reports, tables
from staywatch.sources.model_store import save_model
from staywatch.sources.predictions import read_predictions
from tests import brute_force
from tests.comparing import assert_same_rows


def test_every_job_has_subcommand_requiring_only_data_dir():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "tables"]).job is job
        for name, job in get_builtin_jobs().items()
    )


def test_job_parameters_become_typed_options():
    parse = build_parser().parse_args
    assert vars(
        parse(
            "churn_threshold_sweep tables --as-of 2019-01-31 --thresholds 1 2.5".split()
        )
    ) == {
        "job": reports.churn_threshold_sweep,
        "data_dir": "tables",
        "as_of": date(2019, 1, 31),
        "thresholds": [1.0, 2.5],
        "clients": None,
        "result": None,
    }
    assert parse("prepare_transactions tables --no-clean".split()).clean is False
    with pytest.raises(SystemExit):
        parse("predict lines clients model --ids print(1)".split())


def test_job_writes_result_to_parquet(spark, data_dir, tmp_path):
    main(["cleaning_funnel", data_dir, "--result", str(tmp_path / "funnel")])
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 5


def test_predict_scores_requested_clients_with_saved_model(
    spark, data_dir, database, tmp_path
):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "predictions")
    save_model(spark, tables.load_or_import_model(spark, data_dir), model_path)
    client_id, score = max(brute_force.score_with_exported_model(database).items())
    input_paths = [
        tables.table_path(data_dir, name)
        for name in (tables.LINES_TABLE, tables.CLIENTS_TABLE)
    ]
    main(
        [
            "predict",
            *input_paths,
            model_path,
            "--ids",
            str(client_id),
            "0",
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        read_predictions(spark, output_path).collect(), [(client_id, score), (0, None)]
    )
