"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from souk.session import build_session
from souk.sources.tables import Tables


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="souk-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[8]", "souk-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
        "spark.souk.store.dir": os.path.join(scratch, "store"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001(spark):
    return Tables.read(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark):
    return Tables.read(spark, os.path.join(os.path.dirname(data_dir("sf0.01")), "odd"))
