"""Shared query helpers for reading a data folder and resolving output locations."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.jobs.transform import TIMELINE
from heliospark.plans.archive import to_archive_entries
from heliospark.plans.staging import stage
from heliospark.plans.timeline import build_timeline
from heliospark.schemas import (
    ARCHIVE_EVENTS,
    EVENT_COLUMNS,
    EVENT_TABLES,
    FEED_RESPONSES,
    FEEDS,
    RawTable,
)
from heliospark.sources.feeds import validate_responses
from heliospark.sources.tables import read_table, table_path
from heliospark.storage import files
from heliospark.storage.scratch import create_scratch_folder
from heliospark.storage.site import Site
from heliospark.storage.table_store import TableStore

# Default UTC run time for time-dependent queries, fixed so that results are reproducible.
RUN_TIME = datetime(2024, 3, 12, 18)


def read_raw(
    spark: SparkSession, data_dir: str, *tables: RawTable
) -> dict[RawTable, DataFrame]:
    """Read the given raw tables from a data folder."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_staged(
    spark: SparkSession, data_dir: str, *tables: RawTable
) -> list[DataFrame]:
    """Read and stage the given raw tables, returning them in argument order."""
    return [stage(read_table(spark, data_dir, table), table) for table in tables]


def read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unsorted timeline from a data folder's flares, CMEs and storms."""
    return build_timeline(*read_staged(spark, data_dir, *EVENT_TABLES))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table, falling back to the published archive and then the timeline mart."""
    if not files.exists(spark, table_path(data_dir, ARCHIVE_EVENTS)):
        if (site := Site(spark, data_dir)).edition.number:
            return site.events().select(
                F.col("position").alias("entry_no"), *EVENT_COLUMNS
            )
        if TIMELINE in (store := TableStore(spark, data_dir)):
            entries = to_archive_entries(store.read(TIMELINE))
            return entries.select(F.lit(0).cast("bigint").alias("entry_no"), "*")
    return read_table(spark, data_dir, ARCHIVE_EVENTS)


def read_validated_responses(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = tuple(FEEDS)
) -> DataFrame:
    """Read, parse and validate a data folder's landed responses."""
    return validate_responses(read_table(spark, data_dir, FEED_RESPONSES), feeds)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or a new scratch folder that lasts until the application ends."""
    return output_dir or create_scratch_folder(spark, "output")


def get_output_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Return a table store in the folder given by `resolve_output_folder`."""
    return TableStore(spark, resolve_output_folder(spark, output_dir))
