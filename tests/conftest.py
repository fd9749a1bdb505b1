"""Shared fixtures for the Spark session and the shop test datasets."""

import os
from pathlib import Path

import pytest

from tests.settings import (
    NON_UTC_CONF,
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    session_settings,
)
from tests.shops import EXTRACTED_AT, generate_edge_case_tables, write_shop
from tillwork import clock
from tillwork.operators import joins
from tillwork.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Fail on missing join keys instead of silently producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def as_of_the_extracts():
    clock.set_fixed_time(EXTRACTED_AT)


@pytest.fixture
def in_the_present():
    clock.set_fixed_time(None)
    yield
    clock.set_fixed_time(EXTRACTED_AT)


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so that small tables execute like large ones."""
    with session_settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        yield


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Disable broadcast joins, lower ``ROWS_PER_TASK`` and yield its new value."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2000)
    with session_settings(spark, NO_BROADCAST_CONF):
        yield joins.ROWS_PER_TASK


@pytest.fixture
def far_from_utc(spark):
    with session_settings(spark, NON_UTC_CONF):
        yield


@pytest.fixture(scope="session")
def extracts() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(extracts) -> str:
    return str(extracts / "sf0.001")


@pytest.fixture(scope="session")
def extract(extracts) -> str:
    return str(extracts / "sf0.01")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(tmp_path) -> str:
    """Return a fresh store path with no published data."""
    return str(tmp_path / "store")
