"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from paytide.operators.sizes import BROADCAST_ROWS_SETTING
from paytide.operators.skew import HOT_KEY_SETTING
from paytide.runtime import build_session, session_settings
from tests.awkward import build_edge_case_tables
from tests.builders import write_tables
from tests.crowded import generate_dense_tables

# On a local filesystem, the default manager spawns several processes per file rename.
_CHECKPOINT_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.system.home={temp_dir}"
    )
    session = build_session(
        "paytide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER_CLASS,
            "spark.sql.warehouse.dir": str(temp_dir / "tables"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated() -> str:
    """Return the path to a marketplace dataset of 10,000 payments with realistic quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a dataset of a few hundred rows covering the jobs' edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> str:
    """Write a random dataset with ties, duplicates and nulls in every column that allows them."""
    return write_tables(tmp_path_factory.mktemp("crowded"), **generate_dense_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force hot-key handling, non-broadcast joins and multiple shuffle partitions on small data."""
    settings = {
        HOT_KEY_SETTING: "3",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings):
        yield
