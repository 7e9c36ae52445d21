"""Shared pytest fixtures for the Spark session and test archives."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from aerolake.session import build_session
from tests.awkward import write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with an unusual UTC offset to catch time-zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The tests run many short queries, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark, request):
    """Return a function that overrides a Spark config option for the duration of the test."""

    def set_option(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return set_option


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE coalescing so that small inputs span many partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "9")


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the sample archive path: four days of both feeds, about 300 aircraft and 60 cities."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    """Write a small archive with nulls, duplicates, ties, boundary values and malformed documents."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(folder)
    return str(folder)
