"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from gridcast import session

    spark = (
        session.builder("gridcast-tests", master="local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config(session.CHECKPOINT_CONF, tempfile.mkdtemp(prefix="gridcast-test-ckpt-"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.prepare(spark)
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    """A fresh local folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="gridcast-test-")
