"""Shared fixtures for the Spark session and the source data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from pledgeline.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, configured, write_tables

# Every Hypothesis example runs Spark jobs, so use few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force cluster-scale query plans and code paths on small test data."""
    with configured(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the representative sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, malformed values, ties, boundary values and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the test JVM."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"
