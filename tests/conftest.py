"""Shared fixtures for the Spark session and test feeds."""

import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverlake import settings
from coverlake.session import build_session
from coverlake.sources.locations import open_warehouse
from coverlake.sources.tables import Warehouse
from tests.odd_feeds import make_edge_case_feeds
from tests.support import write_feeds

# The tests run many plans on few rows, where the JVM's optimizing JIT costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Dummy salt, for tests only.
            settings.TOKEN_SALT.key: "example-salt",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return open_warehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def alerts(caplog) -> Callable[[], list[str]]:
    """Return a function that lists the names of the alerts logged so far in this test."""
    caplog.set_level(logging.INFO, "coverlake")
    return lambda: sorted(
        record.alert for record in caplog.records if hasattr(record, "alert")
    )


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("odd"), make_edge_case_feeds())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
