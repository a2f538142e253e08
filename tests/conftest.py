"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from chartfold.layouts import TABLE_SCHEMAS
from chartfold.session import get_or_create_local_session
from tests.awkward import generate_edge_case_tables
from tests.support import read_table_rows, write_tables

# Query planning dominates on small inputs, so limiting the JIT to the C1 compiler is faster.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_local_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir):
    """Return each table's rows at the smallest scale factor, plus edge-case rows."""
    edge_cases = generate_edge_case_tables()
    return {
        name: read_table_rows(data_dir / "sf0.001", name) + edge_cases[name]
        for name in TABLE_SCHEMAS
    }


@pytest.fixture(scope="session")
def tables_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
