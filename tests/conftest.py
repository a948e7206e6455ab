"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import os
import tempfile

import pytest

from ranklab.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the test tables; TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="ranklab-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")
