"""Shared fixtures: one local session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from demographix.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        master="local[8]",
        app_name="demographix-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": scratch + "/checkpoints",
              "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_odd() -> str:
    """The small copy with nulls, repeated rows and repeated keys."""
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
