"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tabprep.execution import lookup
from tests import made_up_tables

# The predefined jobs run on the provided tables and on two small synthetic edge-case datasets.
DATA_SETS = ("sf0.01", *made_up_tables.BUILDERS)


def pytest_addoption(parser):
    parser.addoption(
        "--data", help="comma-separated data sets to run the ready-made jobs on"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        selected = metafunc.config.getoption("--data", None)
        metafunc.parametrize(
            "data_dir",
            selected.split(",") if selected else DATA_SETS,
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    if request.param not in made_up_tables.BUILDERS:
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    dataset_dir = tmp_path_factory.mktemp(request.param)
    made_up_tables.write(made_up_tables.BUILDERS[request.param](), dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def nothing_fits_in_memory(monkeypatch):
    """Force every lookup and ranking onto the non-broadcast code path used for large tables."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)


@pytest.fixture
def uncoalesced_shuffles(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as with a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
