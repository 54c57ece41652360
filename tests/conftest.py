import os
from pathlib import Path

import duckdb
import pytest

from offerlake.session import build_session
from offerlake.sources.catalog import SCHEMAS, table_path
from tests.support import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to run whole jobs on",
    )


def pytest_itemcollected(item):
    if "sample" in item.fixturenames:
        item.add_marker("sample")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Cluster containers often have no locale set, so results must be locale-independent.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the path of the folder containing all sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables, or pass -m 'not sample'.",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("tables", "sf0.01"))
    )


@pytest.fixture(scope="session")
def duck(sample):
    """Yield a DuckDB connection with the sample tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(sample, name)).create_view(name)
        yield connection


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Return an empty data folder for tables created by a test."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Override Spark configuration for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
