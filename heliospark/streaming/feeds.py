"""Streaming jobs that process incoming feed responses.

There is no watermark because events of any age can be revised. State lives in the output tables,
where each row records the response that wrote it, so a replayed or late batch cannot overwrite
newer data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliospark.functions.times import utc_date, month_label, parse_feed_time
from heliospark.jobs.load import load_responses
from heliospark.jobs.refresh import refresh
from heliospark.operators.merge import last_per_key
from heliospark.plans.flatten import extract_delivered_events
from heliospark.schemas import RAW_TABLES, RawTable
from heliospark.sources.feeds import validate_responses
from heliospark.storage.site import Site
from heliospark.storage.table_store import TableStore
from heliospark.storage.upserts import merge_into
from heliospark.storage.warehouse import Warehouse
from heliospark.streaming.batches import for_each_batch, start

DAILY_COUNTS = "daily_counts"

_EVENT_DAYS = "event_days"
_ARRIVAL_ORDER_COLUMNS = ("response_id", "record_pos")


def maintain_raw_tables(
    responses: DataFrame,
    warehouse_dir: str,
    *,
    seed_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each batch of responses into the seven raw tables."""

    def process_batch(batch: DataFrame) -> None:
        load_responses(Warehouse(batch.sparkSession, warehouse_dir, seed_dir), batch)

    return start(
        for_each_batch(responses, process_batch), warehouse_dir, "raw_tables", every
    )


def maintain_site(
    responses: DataFrame,
    warehouse_dir: str,
    site_dir: str,
    *,
    seed_dir: str | None = None,
    earlier: DataFrame | None = None,
    tables: Sequence[RawTable] = RAW_TABLES,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """After each batch of responses, update the marts and publish the outlook and the archive.

    Args:
        earlier: Initial archive entries, used only until the site has its own archive.
        run_time: A fixed run time for the outlook. Defaults to each batch's processing time.
    """

    def process_batch(batch: DataFrame) -> None:
        site = Site(batch.sparkSession, site_dir)
        refresh(
            Warehouse(batch.sparkSession, warehouse_dir, seed_dir),
            batch,
            site,
            run_time or datetime.now(timezone.utc),
            earlier=None if site.edition.number else earlier,
            tables=tables,
        )

    return start(for_each_batch(responses, process_batch), warehouse_dir, "site", every)


def maintain_daily_counts(
    responses: DataFrame,
    timeline: DataFrame,
    output_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain event counts by day and type, initialized from a stored timeline.

    A narrow state table tracks each event's day, so a revised event can be removed from the day
    it was previously counted on. Each batch recomputes counts only for the months it rewrites.
    """
    store = TableStore(timeline.sparkSession, output_dir)
    if _EVENT_DAYS not in store:
        seed = timeline.withColumns(
            dict.fromkeys(_ARRIVAL_ORDER_COLUMNS, F.lit(None).cast("bigint"))
        )
        store.write(
            _EVENT_DAYS, _event_days(seed, F.col("event_time")), partition_by="month"
        )
        _recompute_daily_counts(store)
        store.commit()

    def process_batch(batch: DataFrame) -> None:
        _upsert_event_days(batch, TableStore(batch.sparkSession, output_dir))

    return start(
        for_each_batch(responses, process_batch), output_dir, DAILY_COUNTS, every
    )


def _upsert_event_days(batch: DataFrame, store: TableStore) -> None:
    def deduplicate_events(versions: DataFrame) -> DataFrame:
        return last_per_key(
            versions, ["event_id", "event_type"], *_ARRIVAL_ORDER_COLUMNS
        )

    events = extract_delivered_events(validate_responses(batch)).withColumnRenamed(
        "feed", "event_type"
    )
    updates = _event_days(events, parse_feed_time("event_time"))
    months = merge_into(
        store,
        _EVENT_DAYS,
        updates,
        key="event_id",
        partition_by="month",
        settle=deduplicate_events,
    )
    _recompute_daily_counts(store, months)
    store.commit()


def _recompute_daily_counts(
    store: TableStore, months: Collection[str] | None = None
) -> None:
    events = store.read(_EVENT_DAYS, months)
    counts = events.groupBy("day", "event_type").agg(F.count("*").alias("events"))
    if months is not None:
        unchanged_counts = store.read(DAILY_COUNTS).filter(
            ~month_label("day").isin(list(months))
        )
        counts = counts.unionByName(unchanged_counts).hint("rebalance")
    store.write(DAILY_COUNTS, counts)


def _event_days(events: DataFrame, event_time: Column) -> DataFrame:
    day = utc_date(event_time).alias("day")
    month = month_label(event_time).alias("month")
    return events.select("event_id", "event_type", *_ARRIVAL_ORDER_COLUMNS, day, month)
