from __future__ import annotations

import os
from pathlib import Path

import pytest

from staywatch.session import build_session
from tests import odd_rows
from tests.comparing import create_duckdb_connection


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="Check the jobs on this folder of tables instead of the small odd one.",
    )
    parser.addoption("--thorough", action="store_true", help="Also run the slow tests.")


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("slow")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("slow")]


@pytest.fixture(scope="session")
def spark():
    # On small tables the JVM's optimising JIT compiler costs far more time than it saves.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = build_session("local[*]", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, sample_root, tmp_path_factory):
    """Return the --tables directory, or a copy of the smallest sample tables with edge-case rows added."""
    custom_dir = request.config.getoption("--tables", None)
    return custom_dir or odd_rows.write_edge_case_tables(
        sample_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def database(data_dir):
    return create_duckdb_connection(data_dir)


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
