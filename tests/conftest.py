"""Shared fixtures: a local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stationpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no folder of test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stationpulse-tests-")
    session = build_session(
        app_name="stationpulse-tests", master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="stationpulse-run-")
