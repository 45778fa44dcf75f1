"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caregrid.session import SKEW_SETTINGS, create_local_session
from tests.awkward import write_corrupted_copy, write_empty_copy

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = create_local_session("tests", min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def plain(spark: SparkSession) -> SparkSession:
    """Return a session without the library's SQL settings, like one supplied by a caller."""
    session = spark.newSession()
    for key in SKEW_SETTINGS:
        session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(
        write_corrupted_copy(Path(small_tables), tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def empty_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_empty_copy(Path(small_tables), tmp_path_factory.mktemp("empty")))
