"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from appgauge.session import local_session
from tests.awkward import generate_edge_case_tables
from tests.support import append_input_files


def samples_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark with session and JVM time zones at large, fractional UTC offsets to expose time zone dependence."""
    session = local_session(
        settings={
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(samples_folder() / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(samples_folder() / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return append_input_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path):
    """Return a per-test directory for input tables."""
    return tmp_path / "input"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
