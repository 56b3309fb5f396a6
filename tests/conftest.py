"""Shared fixtures: a local SparkSession and the input data directories for queries."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_data_folder

# Tests run many short jobs, which do not benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


def get_test_data_dir(name: str) -> str:
    """Return the path of a dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # A fractional UTC offset and DST expose any unintended time zone conversion.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a dataset of empty tables, except for the saved models, which are always present."""
    models = {"mortality_models": odd_tables.TABLES["mortality_models"]}
    return write_data_folder(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture
def data_dir(request):
    """Resolve an indirectly parametrised fixture name to its data directory."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
