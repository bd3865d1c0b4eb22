"""Read input tables from a data folder, stored as `<table>.parquet` or committed by a job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from heliospark.operators.frames import empty_frame
from heliospark.schemas import Table
from heliospark.session import apply_defaults
from heliospark.storage import files
from heliospark.storage.table_store import TableStore

log = logging.getLogger(__name__)


def read_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Recursively read Parquet files from a path using the table's declared schema."""
    reader = apply_defaults(spark).read.schema(table.schema)
    return reader.option("recursiveFileLookup", True).parquet(path)


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's Parquet path within a data folder."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder. A missing table (e.g. before the initial load) is empty."""
    path = table_path(data_dir, table)
    if files.exists(spark, path):
        return read_files(spark, path, table)
    store = TableStore(apply_defaults(spark), data_dir)
    if table.name in store:
        return store.read(table.name).select(table.columns)
    log.warning("%s is absent and counts as empty", path)
    return empty_frame(spark, table.schema)
