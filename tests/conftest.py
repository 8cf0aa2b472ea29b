"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from marquee.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "marquee tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone. This one has a DST change within the feed.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs do not benefit from the optimizing JIT compiler or large pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small versions of all tables with many nulls, ties, duplicates and malformed values."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))
