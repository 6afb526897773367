"""Shared fixtures for Spark sessions and sample data."""

import os
from pathlib import Path

import pytest

from fieldcost.scale.skew import HOT_GROUP_ROWS_CONF, SMALL_INPUT_BYTES_CONF
from fieldcost.session import build_session
from tests.odd_rows import write_edge_case_tables
from tests.worked import submit_cases


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST transitions, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session that treats even tiny groups as hot keys, forcing the skew-handling path."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES_CONF, "0")
    session.conf.set(HOT_GROUP_ROWS_CONF, "2")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    return write_edge_case_tables(samples / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def selected_cases(request) -> list[dict]:
    """Return the parameters of this module's tests that are selected to run."""
    items = [item for item in request.session.items if item.module is request.module]
    return [item.callspec.params for item in items]


@pytest.fixture(scope="module")
def worked_results(spark, selected_cases, tmp_path_factory):
    """Submit this module's hand-calculated cases and return their pending results."""
    return submit_cases(
        spark, [case["worked"] for case in selected_cases], tmp_path_factory
    )
