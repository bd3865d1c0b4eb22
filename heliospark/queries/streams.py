"""Queries that replay recorded tables through a streaming job and return its final output.

The rows arrive as files in several batches, and the job restarts from its checkpoint for each.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliospark.functions.times import utc_date, parse_feed_time
from heliospark.operators.frames import union_by_name
from heliospark.plans.archive import FRESH, with_origin
from heliospark.plans.live import get_latest_poll
from heliospark.plans.staging import stage
from heliospark.queries.inputs import RUN_TIME, read_raw, read_timeline
from heliospark.schemas import (
    ARCHIVE_EVENTS,
    CMES,
    EVENT_TABLES,
    FEED_RESPONSES,
    FLARES,
    KP_READINGS,
    LIVE_POLLS,
    RAW_TABLES,
)
from heliospark.sources.tables import read_table
from heliospark.storage.scratch import create_scratch_folder
from heliospark.storage.site import Site
from heliospark.storage.table_store import TableStore
from heliospark.storage.warehouse import Warehouse
from heliospark.streaming import aurora, feeds, links, poll_summaries
from heliospark.streaming.batches import ReplaySource, replay


def stream_feed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed responses into the seven raw tables and return their final rows."""
    folder = create_scratch_folder(spark, "warehouse")
    job = partial(feeds.maintain_raw_tables, warehouse_dir=folder, seed_dir=data_dir)
    replay(job, _read_response_recording(spark, data_dir))
    warehouse = Warehouse(spark, folder)
    return union_by_name(
        warehouse.raw(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.col(table.main_time).alias("time_text"),
            "response_id",
        )
        for table in RAW_TABLES
    )


def stream_archive_refresh(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild the marts and merge the timeline into the archive after each streamed load."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    site_dir = create_scratch_folder(spark, "site")
    job = partial(
        feeds.maintain_site,
        warehouse_dir=warehouse_dir,
        site_dir=site_dir,
        seed_dir=data_dir,
        earlier=read_table(spark, data_dir, ARCHIVE_EVENTS),
        tables=(*EVENT_TABLES, KP_READINGS),
        run_time=run_time,
    )
    replay(job, _read_response_recording(spark, data_dir))
    warehouse = Warehouse(spark, warehouse_dir)
    raw_tables = {table: warehouse.raw(table) for table in EVENT_TABLES}
    return with_origin(
        Site(spark, site_dir).events().drop("position"), raw_tables, F.lit(FRESH)
    )


def stream_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts as responses add events and revisions move them between days."""
    folder = create_scratch_folder(spark, "calendar")
    initial_timeline = read_timeline(spark, data_dir)
    job = partial(
        feeds.maintain_daily_counts, timeline=initial_timeline, output_dir=folder
    )
    replay(job, _read_response_recording(spark, data_dir))
    return TableStore(spark, folder).read(feeds.DAILY_COUNTS)


def stream_flare_cme_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each CME to the flares it references, streaming both in submission order."""
    folder = create_scratch_folder(spark, "links")

    def start_query(flares: DataFrame, cmes: DataFrame) -> StreamingQuery:
        return links.maintain_linked_pairs(
            stage(flares, FLARES),
            stage(cmes, CMES),
            folder,
            state_partitions=spark.sparkContext.defaultParallelism,
        )

    submission_day = F.unix_date(utc_date(parse_feed_time("submissionTime")))
    raw_tables = read_raw(spark, data_dir, FLARES, CMES)
    replay(
        start_query,
        *(ReplaySource(table, df, submission_day) for table, df in raw_tables.items()),
    )
    return spark.read.parquet(f"{folder}/{links.LINKED_PAIRS}")


def stream_live_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published aurora outlook as live polls arrive."""
    folder = create_scratch_folder(spark, "outlook")
    polls = _read_poll_recording(spark, data_dir)
    replay(partial(aurora.maintain_live_outlook, output_dir=folder), polls)
    reader = spark.read.schema(get_latest_poll(polls.rows).schema)
    return reader.json(f"{folder}/{aurora.LIVE_OUTLOOK_FILE}").dropna(subset="poll_id")


def stream_aurora_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification whenever a live source's aurora level changes."""
    folder = create_scratch_folder(spark, "notices")
    replay(
        partial(aurora.maintain_notices, output_dir=folder),
        _read_poll_recording(spark, data_dir),
    )
    return TableStore(spark, folder).read(aurora.NOTICES)


def stream_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the poll stream, keeping the latest row per reading."""
    return _run_summary_stream(spark, data_dir, poll_summaries.READINGS).drop(
        "last_poll_id"
    )


def stream_kp_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live Kp per source over the three-hour windows of the Kp scale."""
    return _run_summary_stream(spark, data_dir, poll_summaries.KP_PERIODS).drop(
        "total_kp"
    )


def stream_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source's storm episodes from live Kp readings as they arrive."""
    return _run_summary_stream(spark, data_dir, poll_summaries.STORM_EPISODES)


def _run_summary_stream(
    spark: SparkSession, data_dir: str, summary: poll_summaries.PollSummary
) -> DataFrame:
    folder = create_scratch_folder(spark, summary.table)
    job = partial(poll_summaries.maintain_summary, summary=summary, output_dir=folder)
    replay(job, _read_poll_recording(spark, data_dir))
    return summary.read(TableStore(spark, folder))


def _read_response_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        FEED_RESPONSES, read_table(spark, data_dir, FEED_RESPONSES), "response_id"
    )


def _read_poll_recording(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(LIVE_POLLS, read_table(spark, data_dir, LIVE_POLLS), "poll_id")
