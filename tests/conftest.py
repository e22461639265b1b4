"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from moodwire import settings
from tests.support.folders import DataFolder, session_settings, write_tables
from tests.support.odd_data import make_edge_case_tables

# Low thresholds force small tables through the large-scale code paths: broadcasts are disabled,
# hot keys are split, and streams read one file per batch.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES_KEY: 0,
    settings.SPLIT_ABOVE_ROWS_KEY: 0,
    settings.BATCH_BYTES_KEY: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, fractional-hour UTC offset to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def given():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large():
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    layers = make_edge_case_tables(seed=1)["network_layers"]
    return write_tables(tmp_path_factory.mktemp("empty"), {"network_layers": layers})


@pytest.fixture(params=["given", "odd", "empty"])
def data(request):
    """Provide the sample, skewed edge-case (with large-scale settings) and empty datasets."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)
