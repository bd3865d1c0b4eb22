"""Queries that maintain the event archive or build calendar views from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.jobs import archive as archive_jobs
from heliospark.jobs import export
from heliospark.plans import archive, calendar
from heliospark.queries.inputs import (
    resolve_output_folder,
    get_output_store,
    read_archive,
    read_timeline,
)
from heliospark.schemas import ARCHIVE_FILES, EVENT_COLUMNS
from heliospark.sources.archive import explode_entries, parse_document
from heliospark.sources.tables import read_table


def import_archive_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import published JSON archives into a table, skipping corrupt files."""
    store = get_output_store(spark, output_dir)
    archive_jobs.import_documents(read_table(spark, data_dir, ARCHIVE_FILES), store)
    return store.read(archive_jobs.IMPORTED_ENTRIES)


def archive_merge_by_month(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest timeline into the monthly archive, and return rows with their `change`."""
    store = get_output_store(spark, output_dir)
    archive_jobs.init_monthly_archive(
        archive.get_current_events(read_archive(spark, data_dir)), store
    )
    merge_results = archive_jobs.merge_by_month(read_timeline(spark, data_dir), store)
    merged = store.read(archive_jobs.MONTHLY_ARCHIVE).join(
        merge_results.select("event_id", "previous_month", "change"), "event_id", "left"
    )
    previous_month = F.nvl2(
        F.col("change"), F.col("previous_month"), F.col("event_month")
    )
    return merged.withColumn("previous_month", previous_month).fillna(
        {"change": "kept"}
    )


def archive_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts of an archive merge before publishing it."""
    return archive.compute_merge_counts(
        read_archive(spark, data_dir), read_timeline(spark, data_dir)
    )


def export_monthly_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as JSON by month, newest first, and read the output back."""
    site_dir = resolve_output_folder(spark, output_dir)
    export.export_by_month(
        archive.get_current_events(read_archive(spark, data_dir)), site_dir
    )
    exported = export.read_monthly_export(spark, site_dir)
    return exported.select("event_month", "position", *EVENT_COLUMNS)


def export_timeline_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    page_events: int = export.PAGE_EVENTS,
) -> DataFrame:
    """Export the archive as paginated JSON arrays, newest first, and read the output back."""
    site_dir = resolve_output_folder(spark, output_dir)
    events = archive.get_current_events(read_archive(spark, data_dir))
    export.export_pages(events, site_dir, page_events)
    return explode_entries(
        export.read_pages(spark, site_dir), parse_document("content"), "page"
    )


def events_by_type(
    spark: SparkSession, data_dir: str, *, types: tuple[str, ...] = ("CME", "GST")
) -> DataFrame:
    """List all archived events of the given types."""
    return calendar.get_events_by_type(read_archive(spark, data_dir), types)


def events_in_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = date(2024, 2, 1),
    types: tuple[str, ...] = ("FLR", "GST"),
) -> DataFrame:
    """List one calendar month's events of the given types."""
    return calendar.get_month_events(read_archive(spark, data_dir), month, types)


def events_on_day(
    spark: SparkSession, data_dir: str, *, day: date = date(2024, 2, 21)
) -> DataFrame:
    """List one day's events, newest first."""
    return calendar.get_day_events(read_archive(spark, data_dir), day)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's events per day, in total and by type."""
    return calendar.count_daily_events(read_archive(spark, data_dir))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly calendar grids for the whole archive, including days without events."""
    return calendar.build_month_grids(daily_event_counts(spark, data_dir))


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's event count and date range."""
    return calendar.summary(daily_event_counts(spark, data_dir))


def rolling_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's activity over a rolling 27-day window (one solar rotation)."""
    return calendar.compute_rolling_activity(daily_event_counts(spark, data_dir))
