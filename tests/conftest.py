"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import sys

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)
sys.path.insert(0, os.path.dirname(HERE))

from barwise.session import configure


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("barwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def as_float(x):
    """A value as float, with None and NaN both as None."""
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


def assert_close_lists(got, expected, rel=1e-9, label=""):
    assert len(got) == len(expected), label
    for i, (a, b) in enumerate(zip(got, expected)):
        a, b = as_float(a), as_float(b)
        assert (a is None) == (b is None), f"{label}[{i}]: {a} vs {b}"
        if a is not None:
            assert abs(a - b) <= rel * max(1.0, abs(b)), f"{label}[{i}]: {a} vs {b}"
