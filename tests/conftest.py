"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sillon-test-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("sillon-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "6g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set next to the scale folders")
    return path
