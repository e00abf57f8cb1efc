"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from streamgauge.operators import ordered
from streamgauge.session import build_session
from tests.support import SMALL_BLOCK_SIZE


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the process time zone. The session uses a different zone, with
    # daylight saving time, to check that results do not depend on the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("streamgauge-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    assert not session.streams.active


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def narrow_blocks(monkeypatch):
    """Reduce the block width so small inputs span many blocks, simulating keys with many rows."""
    monkeypatch.setattr(ordered, "BLOCK_WIDTH", SMALL_BLOCK_SIZE)


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, since each partition writes files in every micro-batch."""
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    spark.conf.set(key, "2")
    yield
    spark.conf.set(key, original_value)
