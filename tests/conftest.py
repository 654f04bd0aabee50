"""Shared fixtures: one local Spark session per test run, a fresh scratch
folder per test, and the location of the sample data tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="linkrank-test-ckpt-")
    session = (SparkSession.builder.master("local[4]")
               .appName("linkrank-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="linkrank-test-")


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def edges_frame(spark, text: str):
    """An edge list from 'dst,src' lines (target first, as in edge files);
    an empty field is NULL."""
    rows = []
    for line in text.strip().splitlines():
        dst, src = (line.split(",") + [""])[:2]
        rows.append((dst or None, src or None))
    return spark.createDataFrame(rows, "dst string, src string")
