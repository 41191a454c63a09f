"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from forgelake.session import build_session
from forgelake.storage.warehouse import Warehouse
from tests.building import write_export
from tests.odd_export import write_edge_case_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # A suite that imports this fixture reruns its setup, so the paths must match those of the running session.
    scratch_dir = tmp_path_factory.getbasetemp() / "spark"
    scratch_dir.mkdir(exist_ok=True)
    spark_conf = {
        # Use a zone with DST and a half-hour offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.local.dir": str(scratch_dir / "local"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample_export() -> str:
    """Path to a sample export of about 14,000 events."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    """Path to an export ten times the sample's size, needed to evaluate the accuracy of models and estimates."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small export of edge cases: nulls, ties, duplicates, hot keys and malformed text."""
    return write_edge_case_export(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an export in which every table is empty."""
    return write_export(tmp_path_factory.mktemp("empty"))


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample export {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
