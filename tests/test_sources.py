"""Tests for file readers and writers. All rows are synthetic, and some are deliberately malformed."""

from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywatch.functions.parsing import parse_iso_date
from staywatch.models.network import RecurrentNetwork
from staywatch.operators.encoding import FeatureEncoder, InputFeature
from staywatch.plans.tables import (
    NETWORK_INPUTS_TABLE,
    NETWORK_WEIGHTS_TABLE,
    read_table,
)
from staywatch.sources.clients import client_ids_to_df, load_client_ids, load_clients
from staywatch.sources.files import create_small_df, write_csv, write_table
from staywatch.sources.keyed_table import KeyedTable
from staywatch.sources.model_store import (
    ChurnModel,
    import_model,
    load_model,
    save_encoder,
    save_model,
)
from staywatch.sources.numeric_table import load_numeric_table
from staywatch.sources.predictions import (
    PREDICTION_SCHEMA,
    read_predictions,
    write_predictions,
)
from staywatch.sources.transactions import (
    RAW_LINE_SCHEMA,
    load_transactions,
    validate_lines,
)
from tests.comparing import assert_same_rows
from tests.odd_rows import INVALID_DATES, INF, LARGE_ID, NAN, EDGE_CASE_TEXTS, make_line


def parse_strict_date(text):
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def test_parse_iso_date_accepts_only_strict_iso_format(spark):
    texts = {
        *INVALID_DATES,
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2000-02-29",
        "1900-02-29",
    }
    for i, j, char_i, char_j in product(range(10), range(10), "01- T+\x7f\t", "09- Té"):
        characters = list("2019-03-17")
        characters[i], characters[j] = char_i, char_j
        texts.add("".join(characters))
    parsed_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).select("text", parse_iso_date("text"))
    assert dict(parsed_df.collect()) == {
        text: parse_strict_date(text) for text in texts
    }


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    malformed_rows = {
        "date_order": make_line("2019-3-7", 1, invoiced="2019-03-07"),
        "date_invoice": make_line("2019-03-07", 1, invoiced=""),
        "product_id": make_line("2019-03-07", 1, product=-1),
        "client_id": make_line("2019-03-07", -1),
        "sales_net": make_line("2019-03-07", 1, amount=INF),
        "quantity": make_line("2019-03-07", 1, quantity=-2),
        "branch_id": make_line("2019-03-07", 1, branch=-1),
    }
    valid_rows = [
        make_line("0001-01-01", LARGE_ID, amount=-1.0, quantity=0),
        (None,) * 8,
    ]
    path = str(tmp_path / "lines")
    quarantine_path = str(tmp_path / "quarantine")
    create_small_df(
        spark, [*malformed_rows.values(), *valid_rows], RAW_LINE_SCHEMA
    ).write.parquet(path)

    loaded_df = load_transactions(spark, path, quarantine=quarantine_path)

    assert_same_rows(
        loaded_df.collect(), [(date.min, date.min, *valid_rows[0][2:]), valid_rows[1]]
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).collect(),
        [(*row, column) for column, row in malformed_rows.items()],
    )
    with pytest.raises(ValueError, match="malformed"):
        load_transactions(spark, path, strict=True)


def test_line_columns_are_resolved_by_name_and_cast(spark):
    schema = (
        "`a.note` string, branch_id smallint, order_channel string, quantity double, sales_net string, "
        "client_id string, product_id int, date_invoice date, date_order date"
    )
    day = date(2019, 3, 7)
    rows = [
        ("kept", 4, "web", 3.0, "9.5", "2", 1, day, day),
        ("fraction", 4, "web", 3.5, "9.5", "2", 1, day, day),
    ]
    valid_df, malformed_df = validate_lines(create_small_df(spark, rows, schema))
    assert valid_df.collect() == [(day, day, 1, 2, 9.5, 3, "web", 4, "kept")]
    assert [row.offending_column for row in malformed_df.collect()] == ["quantity"]


def test_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="sales_net, branch_id"):
        validate_lines(
            create_small_df(spark, [], RAW_LINE_SCHEMA).drop("sales_net", "branch_id")
        )
    (tmp_path / "clients.csv").write_text("client_id,grade\n1,high\n")
    with pytest.raises(ValueError, match="quali_relation"):
        load_clients(spark, str(tmp_path / "clients.csv"))
    spark.range(1).write.parquet(str(tmp_path / "requests"))
    with pytest.raises(ValueError, match="client_id"):
        load_client_ids(spark, str(tmp_path / "requests"))


def test_client_text_round_trips_through_csv(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\n",
        "\r",
        "\t",
        "x" * 5_000,
        "﻿a",
        "a\x00b",
        '\\"',
        ' "a" ',
        None,
    ]
    rows = [(text, index) for index, text in enumerate(texts)] + [
        (None, None),
        ("a", 2**63 - 1),
        ("a", 2**63 - 1),
    ]
    write_csv(
        create_small_df(spark, rows, "quali_relation string, client_id bigint"),
        str(tmp_path),
    )
    assert_same_rows(
        load_clients(spark, str(tmp_path)).collect(),
        [(client_id, text or None) for text, client_id in rows],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_clients_with_invalid_ids_are_quarantined(spark, tmp_path, multiline):
    path = tmp_path / "clients.csv"
    quarantine_path = str(tmp_path / "quarantine")
    path.write_bytes(
        b"region,quali_relation,client_id\r\nnorth,high,1\r\n,low,-2\r\n,mid,1.5\r\n,mid,x\r\n,,\r\n"
    )
    loaded_df = load_clients(
        spark, str(path), quarantine=quarantine_path, multiline=multiline
    )
    assert_same_rows(loaded_df.collect(), [(1, "high", "north"), (None, None, None)])
    assert sorted(
        row.client_id for row in spark.read.parquet(quarantine_path).collect()
    ) == ["-2", "1.5", "x"]


def test_client_files_can_have_different_column_orders(spark, tmp_path):
    (tmp_path / "north.csv").write_text("client_id,quali_relation\n1,high\n")
    (tmp_path / "south east.csv").write_text("quali_relation,client_id\nlow,2\n")
    assert_same_rows(
        load_clients(spark, str(tmp_path)).collect(), [(1, "high"), (2, "low")]
    )


def test_client_ids_to_df_accepts_scalar_iterable_or_dataframe(spark):
    assert client_ids_to_df(spark, 7).collect() == [(7,)]
    assert client_ids_to_df(spark, iter([7, 7, None])).collect() == [
        (7,),
        (7,),
        (None,),
    ]
    assert client_ids_to_df(
        spark, create_small_df(spark, [("a", 7)], "note string, client_id int")
    ).collect() == [(7,)]


def test_numbers_round_trip_through_csv_without_precision_loss(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3, 1e22]
    rows = [(row_id, value, 1.0, -value) for row_id, value in enumerate(values)]
    rows += [(LARGE_ID, NAN, 0.0, None), (-1, INF, -INF, 2.0), (-2, 1.0, None, 2.0)]
    write_csv(
        create_small_df(
            spark, rows, "row_id bigint, b double, target double, a double"
        ),
        str(tmp_path),
        "|",
    )
    expected = [
        (row_id, [value, -value], 1.0, 0, True) for row_id, value in enumerate(values)
    ]
    expected += [
        (LARGE_ID, [None, None], 0.0, 2, False),
        (-1, [None, 2.0], None, 1, False),
    ]
    expected += [(-2, [1.0, 2.0], None, 0, False)]
    assert_same_rows(
        load_numeric_table(spark, str(tmp_path), separator="|").collect(),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("cell", ["abc", "1f", "0x1p3", "1.2.3"])
def test_numeric_table_rejects_non_numeric_cell(spark, tmp_path, cell):
    (tmp_path / "table.csv").write_text(f"row_id,a,target\n1,{cell},0\n")
    with pytest.raises(Exception, match="Column a holds a non-numeric cell"):
        load_numeric_table(spark, str(tmp_path)).collect()


def test_numeric_table_requires_target_column(spark, tmp_path):
    (tmp_path / "table.csv").write_text("row_id,a,outcome\n1,2,0\n")
    with pytest.raises(ValueError, match="target"):
        load_numeric_table(spark, str(tmp_path))


def test_row_ids_follow_sort_order_when_id_column_is_missing(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,target\n3,0\n1,1\n3,0\n,1\n")
    loaded_df = load_numeric_table(spark, str(tmp_path)).select(
        "row_id", "features", "target"
    )
    assert_same_rows(
        loaded_df.collect(),
        [(0, [None], 1.0), (1, [1.0], 1.0), (2, [3.0], 0.0), (3, [3.0], 0.0)],
    )


def test_write_predictions_overwrites_previous_output(spark, tmp_path):
    rows = [(1, 0.1 + 0.2), (1, 0.1 + 0.2), (2, None), (None, None)]
    write_predictions(
        create_small_df(spark, [(9, 0.9)], PREDICTION_SCHEMA), str(tmp_path)
    )
    write_predictions(create_small_df(spark, rows, PREDICTION_SCHEMA), str(tmp_path))
    assert_same_rows(
        read_predictions(spark, str(tmp_path)).collect(), rows, tolerance=0
    )
    assert all(
        path.read_text().startswith("client_id,churn_prediction\n")
        for path in tmp_path.glob("*.csv")
    )


def test_writers_overwrite_previous_output_but_not_unrelated_files(spark, tmp_path):
    df = spark.range(4).withColumn("half", F.col("id") % 2)
    notes_path = tmp_path / "notes.txt"
    write_table(df, str(tmp_path), partition_by=["half"])
    assert (
        write_table(df.filter("half = 1"), str(tmp_path), partition_by=["half"]).count()
        == 2
    )
    notes_path.write_text("not a table")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(df, str(path))
    assert notes_path.read_text() == "not a table"


@pytest.mark.parametrize("maxima", [{"b": -2.5, "a": None}, None])
def test_model_round_trips_through_save_and_load(spark, tmp_path, maxima):
    inputs = (
        InputFeature("b"),
        InputFeature("channel", True, None),
        InputFeature("a"),
        InputFeature("channel", True, ""),
    )
    model = ChurnModel(
        RecurrentNetwork.random(4, 3, 3, seed=1), FeatureEncoder(inputs, maxima)
    )
    save_model(
        spark,
        model._replace(network=RecurrentNetwork.random(4, 5, 1, seed=2)),
        str(tmp_path),
    )
    save_model(spark, model, str(tmp_path))
    network, encoder, outputs = load_model(spark, str(tmp_path))
    assert outputs == ("churned",)
    assert encoder == model.encoder
    assert (network.hidden, network.layers) == (3, 3)
    assert np.array_equal(network.weights, model.network.weights)


def test_invalid_network_is_rejected(spark, data_dir, tmp_path):
    weights_df = read_table(spark, data_dir, NETWORK_WEIGHTS_TABLE)
    inputs_df = read_table(spark, data_dir, NETWORK_INPUTS_TABLE)
    tensor_name = F.col("tensor_name")
    invalid_cases = [
        (
            "Missing tensors: fc.bias",
            weights_df.filter(tensor_name != "fc.bias"),
            inputs_df,
        ),
        (
            "Missing tensors: rnn.weight_ih_l1",
            weights_df.filter(~tensor_name.endswith("l1")),
            inputs_df,
        ),
        (
            "has shape",
            weights_df.withColumn("tensor_shape", F.reverse("tensor_shape")),
            inputs_df,
        ),
        (
            "do not fill",
            weights_df.withColumn("tensor_values", F.slice("tensor_values", 1, 100)),
            inputs_df,
        ),
        ("listed twice", weights_df.union(weights_df), inputs_df),
        ("has shape", weights_df, inputs_df.filter("input_position < 22")),
        ("without gaps", weights_df, inputs_df.filter("input_position != 3")),
    ]
    for expected_error, *tables in invalid_cases:
        with pytest.raises(ValueError, match=expected_error):
            import_model(*tables)
    save_encoder(spark, FeatureEncoder((InputFeature("a"),), {"a": 1.0}), str(tmp_path))
    with pytest.raises(ValueError, match="Missing tensors"):
        load_model(spark, str(tmp_path))


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_upsert_keeps_latest_row_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], snapshot_every)
    batches = {
        "c": [(1, "a"), (2, "a"), (None, "a")],
        "b": [(2, "b"), (3, "b")],
        "a": [(None, None), (4, "c")],
    }
    for batch_name, rows in [*batches.items(), ("b", [(2, "replayed")])]:
        table.upsert(create_small_df(spark, rows, "id int, value string"), batch_name)
    assert table.deliveries() == ["c", "b", "a"]
    assert_same_rows(table.read_last_delivery().collect(), batches["a"])
    assert_same_rows(
        table.read_changes().collect(),
        [
            (1, "a", "kept"),
            (2, "b", "kept"),
            (3, "b", "kept"),
            (4, "c", "inserted"),
            (None, None, "updated"),
        ],
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(2).withColumn("value", F.lit("old")), "first")
    failing_expr = F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(4).withColumn("value", failing_expr), "second")
    assert_same_rows(table.read().collect(), [(0, "old"), (1, "old")])
    table.upsert(spark.range(1, 3).withColumn("value", F.lit("new")), "second")
    assert_same_rows(table.read().collect(), [(0, "old"), (1, "new"), (2, "new")])
    with pytest.raises(ValueError, match="name"):
        table.upsert(spark.range(1), "../elsewhere")
