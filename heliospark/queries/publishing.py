"""Queries that publish JSON and return it as read back from the published files."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.functions.times import utc_date
from heliospark.jobs.publish import OUTLOOK_FILE, publish_archive, publish_document
from heliospark.jobs.refresh import CHANGE_LOG, refresh
from heliospark.jobs.transform import TIMELINE
from heliospark.plans.archive import (
    FRESH,
    with_finite_severity,
    filter_valid_ids,
    with_origin,
)
from heliospark.plans.outlook import build_outlook
from heliospark.queries.inputs import (
    RUN_TIME,
    resolve_output_folder,
    read_raw,
    read_staged,
    read_timeline,
)
from heliospark.schemas import (
    ARCHIVE_EVENTS,
    ARCHIVE_FILES,
    DOUBLE,
    EVENT_COLUMNS,
    EVENT_TABLES,
    FEED_RESPONSES,
    KP_READINGS,
    TEXT,
    make_schema,
)
from heliospark.sources.archive import document_entries
from heliospark.sources.documents import read_documents, write_documents
from heliospark.sources.tables import read_table
from heliospark.storage.landing import land_new_responses, read_unprocessed_responses
from heliospark.storage.scratch import materialize
from heliospark.storage.site import Site
from heliospark.storage.warehouse import Warehouse


def publish_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the aurora outlook as one JSON document with ISO timestamps."""
    path = f"{resolve_output_folder(spark, output_dir)}/{OUTLOOK_FILE}"
    outlook = build_outlook(*read_staged(spark, data_dir, KP_READINGS), run_time)
    publish_document(outlook, path)
    json_schema = make_schema(
        **dict.fromkeys(outlook.columns, TEXT) | {"last_kp_index": DOUBLE}
    )
    document = spark.read.text(path, wholetext=True).toDF("document")
    return document.withColumn("fields", F.from_json("document", json_schema)).select(
        "fields.*", "document"
    )


def publish_timeline(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the current timeline into the archive documents and publish them, newest first."""
    site = Site(spark, resolve_output_folder(spark, output_dir))
    _publish_stored_events(spark, data_dir, site)
    events = with_origin(
        site.events(), read_raw(spark, data_dir, *EVENT_TABLES), F.lit(FRESH)
    )
    return events.select(*EVENT_COLUMNS, "origin", "position")


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline: load the three feeds, rebuild views and marts, and publish."""
    folder = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, f"{folder}/warehouse", seed_dir=data_dir)
    site = Site(spark, f"{folder}/site")
    responses = read_table(spark, data_dir, FEED_RESPONSES)
    with document_entries(
        read_table(spark, data_dir, ARCHIVE_FILES)
    ) as archive_entries:
        refresh(
            warehouse, responses, site, run_time, earlier=archive_entries, strict=strict
        )
    return _get_events_with_lineage(site, warehouse)


def refresh_after_warehouse_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild a lost warehouse from the feeds alone, preserving all archived history."""
    folder = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    site = Site(spark, f"{folder}/site")
    responses = read_table(spark, data_dir, FEED_RESPONSES)
    archive_entries = read_table(spark, data_dir, ARCHIVE_EVENTS)
    refresh(warehouse, responses, site, run_time, earlier=archive_entries)
    return _get_events_with_lineage(site, warehouse)


def refresh_new_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate three daily incremental refreshes and return the change log.

    The first run sees the responses fetched before yesterday, the second those fetched before
    today, and the third all of them.
    """
    folder = resolve_output_folder(spark, output_dir)
    site = Site(spark, f"{folder}/site")
    landing_dir = f"{folder}/landing"
    if not site.edition.number:
        _publish_stored_events(spark, data_dir, site)
    responses = read_table(spark, data_dir, FEED_RESPONSES)
    today = run_time.date()
    snapshots = [
        responses.filter(utc_date("fetched_at") < day)
        for day in (today - timedelta(1), today)
    ]
    for snapshot in (*snapshots, responses):
        land_new_responses(snapshot, landing_dir)
        warehouse = Warehouse(spark, f"{folder}/warehouse", seed_dir=data_dir)
        refresh(
            warehouse,
            read_unprocessed_responses(warehouse, landing_dir),
            site,
            run_time,
        )
    return warehouse.read(CHANGE_LOG)


def restore_published_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a restore using only a backup of the published JSON, then refresh and republish."""
    folder = resolve_output_folder(spark, output_dir)
    lost_site = Site(spark, f"{folder}/lost-site")
    _publish_stored_events(spark, data_dir, lost_site)
    published = lost_site.documents(lost_site.edition.files)
    write_documents(
        published.withColumnRenamed("content", "document"), f"{folder}/copy"
    )

    warehouse = Warehouse(spark, f"{folder}/warehouse")
    site = Site(spark, f"{folder}/site")
    responses = read_table(spark, data_dir, FEED_RESPONSES)
    with document_entries(read_documents(spark, f"{folder}/copy")) as backup_entries:
        restored_ids = materialize(filter_valid_ids(backup_entries).select("event_id"))
        refresh(warehouse, responses, site, run_time, earlier=backup_entries)

    events = with_finite_severity(filter_valid_ids(site.events())).drop("position")
    flag_sources = {"was_restored": restored_ids, "is_fresh": warehouse.read(TIMELINE)}
    for flag, df in flag_sources.items():
        ids = df.select("event_id", F.lit(True).alias(flag)).distinct()
        events = events.join(ids, "event_id", "left")
    return events.fillna(False)


def _publish_stored_events(spark: SparkSession, data_dir: str, site: Site) -> None:
    with document_entries(
        read_table(spark, data_dir, ARCHIVE_FILES)
    ) as archive_entries:
        publish_archive(read_timeline(spark, data_dir), site, archive_entries)


def _get_events_with_lineage(site: Site, warehouse: Warehouse) -> DataFrame:
    origin = F.when(F.isnull("response_id"), "warehouse").otherwise("feed")
    raw_tables = {table: warehouse.raw(table) for table in EVENT_TABLES}
    return with_origin(site.events().drop("position"), raw_tables, origin)
