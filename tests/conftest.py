"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.store import Store
from tests.oddities import EDGE_CASE_ROWS
from tests.rows import DATASET_TABLES, read_rows, write_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dataset(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest dataset with edge-case rows added and return its path."""
    tables = {
        table.name: read_rows(data_root / "sf0.001", table) + EDGE_CASE_ROWS[table.name]
        for table in DATASET_TABLES
    }
    for name in ("airports", "airlines"):
        tables[name] = {row["iata"]: row for row in tables[name]}.values()
    return write_dataset(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
