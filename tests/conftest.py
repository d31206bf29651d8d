"""Shared fixtures: a local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pulseframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulseframe-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
