"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table
sets (and ``odd``, a small set with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dugout.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app="dugout-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
                                   "spark.driver.memory": "4g"})
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="dugout-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
