from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import samples


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to catch timezone-naive timestamps that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    tables = {
        name: rows if name.startswith("saved") else []
        for name, rows in samples.edge_case_tables().items()
    }
    return samples.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
