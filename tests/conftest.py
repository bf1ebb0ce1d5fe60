import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.event_log import event_log_settings
from tests.jobs import new_database
from tests.tables import arrow_table, write_tables

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, so favor JVM startup time over peak throughput.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(map=event_log_settings(tmp_path_factory.mktemp("events")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with a large UTC offset and DST to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from a schema and row tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def reported(caplog):
    """Return a function that reads the library's log output captured during the test."""
    caplog.set_level(logging.INFO, logger="shelfledger")
    return lambda: caplog.text


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Return JDBC connection settings for an isolated per-test database."""
    return new_database(spark)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes or overwrites per-test tables and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor to its sample data directory."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale_factor: str(Path(root, scale_factor))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Write empty tables and header-only sheets, and return their directory."""
    sheets = {year: [["Item", "WH01", "Date"]] for year in (2021, 2022, 2023)}
    return write_tables(tmp_path_factory.mktemp("empty"), sheets=sheets)
