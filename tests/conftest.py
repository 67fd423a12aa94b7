import os
from pathlib import Path

import pytest

from riskgauge.session import session_builder
from riskgauge.sources import formats
from tests.awkward_tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("riskgauge-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables for 20 instruments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def one_file_splits(spark):
    """Force one input split per file to simulate scanning a much larger dataset."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture every DataFrame passed to ``formats.writer`` during the test."""
    original_writer, captured_dfs = formats.writer, []

    def spy_writer(df, file_format):
        captured_dfs.append(df)
        return original_writer(df, file_format)

    monkeypatch.setattr(formats, "writer", spy_writer)
    return captured_dfs
