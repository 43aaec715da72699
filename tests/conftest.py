"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.dirty_data import generate_dirty_tables
from tests.support import LARGE_DATA_CONF, session_settings, write_tables
from tillbook.session import build_session

# Many short queries run faster with the optimising JIT compiler disabled.
_SHORT_QUERY_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch jobs that treat wall-clock times as instants.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _SHORT_QUERY_JVM_OPTIONS,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")
