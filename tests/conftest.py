"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import Tables
from tillwatch.session import build_local_session
from tillwatch.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short queries, which are fastest with the JVM's C1 compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
    )
    session = build_local_session(
        "tillwatch-tests",
        4,
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "4g",
            # A zone far from UTC that observes DST exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return the location of a temporary directory that does not exist yet."""
    return Location(spark, str(tmp_path / "work"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows to input tables by name. Omitted tables are empty."""
    return lambda **rows: Tables.write(spark, tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture
def make_log(make_tables):
    """Return a factory that builds a ``behavior_log`` DataFrame from events."""
    return lambda events: make_tables(behavior_log=events).read("behavior_log")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Tables:
    """Return sample tables covering three weeks of a small shop's traffic."""
    return Tables(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    """Return small edge-case tables with ties, boundary values and dirty data."""
    return Tables.write(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1)
    )
