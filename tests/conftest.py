from __future__ import annotations

import os
from pathlib import Path

import pytest

from plumeline.session import get_session
from tests.rough_network import write_noisy_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Results must not depend on the session time zone, so the tests use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("plumeline-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Directory of small, noisy tables with many ties, boundary values and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_noisy_dataset(data_dir)
    return str(data_dir)
