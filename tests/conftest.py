import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import LARGE_INPUT_SETTINGS, write_table
from userlake.generation.word_lists import WordLists
from userlake.schemas import TABLE_SCHEMAS
from userlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a non-UTC zone to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_tables.build_input_tables().items():
        write_table(directory / f"{table}.parquet", table, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which all tables are empty except the two lookup tables."""
    directory = tmp_path_factory.mktemp("empty")
    lookup_tables = {
        "vocabulary": awkward_tables.VOCABULARY,
        "cities": awkward_tables.CITIES,
    }
    for table in TABLE_SCHEMAS:
        write_table(directory / f"{table}.parquet", table, lookup_tables.get(table, []))
    return str(directory)


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with the large-input code paths enabled."""
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture(scope="session")
def words(spark, awkward_dir):
    return WordLists.load(spark, awkward_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides session config, and restore the original values after the test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    for key, value in LARGE_INPUT_SETTINGS.items():
        set_conf(key, value)
