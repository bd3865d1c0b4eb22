"""Shared fixtures."""

from __future__ import annotations

import os

import pytest

from heliospark.queries import catalogue
from heliospark.session import build_session, temporary_settings
from tests.awkward_data import make_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a DST time zone to expose session time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test queries are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with many ties, nulls and malformed values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a named query on the given tables and returns sorted rows."""

    def run_query(name, tables, **parameters):
        return collect_sorted_rows(
            catalogue()[name](spark, write_tables(tmp_path, tables), **parameters)
        )

    return run_query


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan, partition and batch small inputs like large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with temporary_settings(spark, settings):
        yield
