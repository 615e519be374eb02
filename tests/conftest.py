"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from tableside.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "tableside-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
