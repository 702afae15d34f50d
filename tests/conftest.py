"""Test set-up: one local Spark session for the run, UTC everywhere.

The data folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session("local[4]", "tidemark-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) != os.path.join(scratch, "shared"):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "shared"))
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tidemark-case-")
