"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and
the ``odd`` set with NULLs, repeated rows and repeated keys next to them) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("logtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for files a test writes."""
    return str(tmp_path)
