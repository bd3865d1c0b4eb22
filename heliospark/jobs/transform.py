"""The transform stage: typed views over the raw tables, and the two materialized marts."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.concurrency import run_concurrently
from heliospark.functions.times import month_label
from heliospark.plans import outlook, staging, timeline
from heliospark.schemas import EVENT_TABLES, KP_READINGS, RAW_TABLES, RawTable
from heliospark.storage.table_store import TableStore, changed_partitions
from heliospark.storage.warehouse import MONTH_COLUMN, Warehouse

log = logging.getLogger(__name__)

TIMELINE = "timeline"
OUTLOOK = "outlook"

Tables = Mapping[RawTable, DataFrame]


class MalformedTimesError(ValueError):
    """Raised in strict mode when timestamps cannot be parsed."""


def transform(
    raw: Tables, store: TableStore, run_time: datetime, *, strict: bool = False
) -> Tables:
    """Register and return the staging views, and overwrite both marts in one commit."""
    staged = create_staging_views(raw, strict=strict)
    run_concurrently(
        store.spark,
        partial(write_timeline, staged, store),
        partial(write_outlook, staged, store, run_time),
    )
    store.commit()
    return staged


def update_marts(
    warehouse: Warehouse,
    run_time: datetime,
    tables: Sequence[RawTable] = RAW_TABLES,
    *,
    strict: bool = False,
) -> None:
    """Like `transform`, but updates a warehouse incrementally and does not commit.

    The timeline is partitioned by month, sorted newest first within each partition, and records
    the raw directories it was built from. Only months loaded since then are validated and
    recomputed, and only those whose events changed are written. A `strict` run validates the
    timestamps of all months.
    """
    previous_version = warehouse.built_from(TIMELINE)
    version = None
    if all(table.name in warehouse for table in EVENT_TABLES):
        version = warehouse.version(*(table.name for table in tables))
    months = (
        changed_partitions(previous_version, version)
        if previous_version and version
        else None
    )

    staged = _register_views({table: warehouse.raw(table) for table in tables})
    tables_to_check = {
        table: warehouse.raw(table, None if strict else months) for table in tables
    }
    run_concurrently(
        warehouse.spark,
        partial(check_times, tables_to_check, strict=strict),
        partial(_update_timeline, warehouse, months),
        partial(write_outlook, staged, warehouse, run_time),
    )
    if version:
        warehouse.record_sources(TIMELINE, version)


def create_staging_views(
    raw: Tables, *, strict: bool = False
) -> dict[RawTable, DataFrame]:
    """Validate the raw tables' timestamps, then register and return their staging views."""
    check_times(raw, strict=strict)
    return _register_views(raw)


def check_times(raw: Tables, *, strict: bool = False) -> None:
    """Warn for each column with malformed timestamps; raise `MalformedTimesError` if `strict`."""
    messages = [
        f"{table}.{column} has {count} malformed times, such as {example!r:.40}"
        for table, column, count, example in sorted(
            staging.count_malformed_times(raw).collect()
        )
    ]
    if messages and strict:
        raise MalformedTimesError("; ".join(messages))
    for message in messages:
        log.warning("%s; they count as null", message)


def write_timeline(staged: Tables, store: TableStore) -> None:
    """Write the timeline mart, newest first, without committing it."""
    events = timeline.build_timeline(*(staged[table] for table in EVENT_TABLES))
    store.write(TIMELINE, timeline.sort_newest_first(events))


def write_outlook(staged: Tables, store: TableStore, run_time: datetime) -> None:
    """Write the outlook mart without committing it."""
    store.write(OUTLOOK, outlook.build_outlook(staged[KP_READINGS], run_time))


def _register_views(raw: Tables) -> dict[RawTable, DataFrame]:
    staged = {table: staging.stage(df, table) for table, df in raw.items()}
    for table, df in staged.items():
        df.createOrReplaceTempView(staging.view_name(table))
    return staged


def _update_timeline(warehouse: Warehouse, months: Collection[str] | None) -> None:
    """Overwrite the partitions in `months` whose events changed, or rebuild all if it is None."""
    staged = (
        staging.stage(warehouse.raw(table, months), table) for table in EVENT_TABLES
    )
    events = timeline.build_timeline(*staged).withColumn(
        MONTH_COLUMN, month_label("event_time")
    )
    if months is None:
        warehouse.write(
            TIMELINE,
            timeline.sort_newest_first(events, MONTH_COLUMN),
            partition_by=MONTH_COLUMN,
        )
        return
    old_checksums = _compute_monthly_checksums(warehouse.read(TIMELINE, months))
    new_checksums = _compute_monthly_checksums(events)
    if changed_months := [
        month
        for month in months
        if old_checksums.get(month) != new_checksums.get(month)
    ]:
        sorted_events = timeline.sort_newest_first(
            events.filter(F.col(MONTH_COLUMN).isin(changed_months)), MONTH_COLUMN
        )
        warehouse.write_partitions(
            TIMELINE, sorted_events, MONTH_COLUMN, replacing=changed_months
        )


def _compute_monthly_checksums(events: DataFrame) -> dict[str, object]:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
    return dict(events.groupBy(MONTH_COLUMN).agg(F.sum(row_hash)).collect())
