"""Shared fixtures: a local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("schedlens-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def lines_df(spark, lines, file_name="exports/test.csv"):
    """A lines table built from text lines, numbered from 1."""
    import datetime as dt
    landed = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(file_name, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string, landed_at timestamp")


def rows_of(df, columns=None):
    """Sorted list of row tuples, for order-free comparison."""
    cols = columns or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
