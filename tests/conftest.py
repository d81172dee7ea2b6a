import os
from pathlib import Path

import pytest

from platewise import build_session
from platewise.operators.frames import run_concurrently
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties, skewed keys and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    """Tables with matching join keys and nulls in the remaining nullable columns."""
    return write_tables(tmp_path_factory.mktemp("blank"), **awkward.make_blank_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_every_folder(spark, sample_dir, awkward_dir, blank_dir, empty_dir):
    """Run a check concurrently on all four data directories. Failures show the directory path."""
    data_dirs = [sample_dir, awkward_dir, blank_dir, empty_dir]
    return lambda check: run_concurrently(spark, check, data_dirs)


@pytest.fixture
def market(tmp_path_factory):
    """Return a factory that writes rows to a data directory; omitted tables and columns are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("market"), **rows)
