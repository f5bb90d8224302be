"""Shared fixtures for the local Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.builders import DataFrameFactory, write_tables
from tests.odd_tables import generate_edge_case_tables
from voltledger.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def no_broadcast(settings):
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test on both the small-table (broadcast) and large-table (non-broadcast) code paths."""
    if request.param == "large":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def frames(spark):
    return DataFrameFactory(spark)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
