"""Shared fixtures: a local SparkSession and the test data directories."""

from __future__ import annotations

import os

import pytest

from statloom.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose results that wrongly depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(params=["one slice", "many slices"])
def any_slicing(request, spark):
    """Run a test with AQE partition coalescing on, then off so that sorts span partitions as they do on large data."""
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": request.param == "one slice"},
    ):
        yield
