"""Shared fixtures for the Spark session and test tables."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import SMALL_DATA_SETTINGS, build_session
from tests.rough_tables import write_dirty_tables
from tests.support import data_dir

# The tests run thousands of tiny jobs, which benefit from fast JIT compilation (C1) and a small young generation.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms1500m -Xmn400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("skyledger-tests", SMALL_DATA_SETTINGS | settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dirty copy of the sample tables, with added nulls, duplicates and edge cases."""
    return write_dirty_tables(data_dir("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture
def folder(request: pytest.FixtureRequest) -> str:
    """Return the data directory for an indirect parameter: a scale factor, or 'rough' for the dirty tables."""
    return (
        request.getfixturevalue("rough_tables")
        if request.param == "rough"
        else data_dir(request.param)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
