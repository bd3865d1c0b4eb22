"""The event archive: all history ever published, kept current by merging in the timeline.

An archive's entries have the five event columns. Where an id can repeat they also have their
place in it: `entry_no`, or `file_id` and `entry_pos`. A later entry supersedes an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import finite_or_null
from heliospark.functions.times import format_iso_time, month_label, parse_archive_time
from heliospark.operators.frames import union_by_name
from heliospark.operators.merge import first_per_key, last_per_key
from heliospark.schemas import EVENT_COLUMNS, RawTable

FRESH = "fresh"
ARCHIVED = "archive"

_POSITION_COLUMNS = ("entry_no", "file_id", "entry_pos")


def filter_valid_ids(entries: DataFrame) -> DataFrame:
    """The entries whose id is neither null nor empty."""
    return entries.filter(_has_id())


def get_current_events(entries: DataFrame) -> DataFrame:
    """Each id's entry with the highest `entry_no`.

    That number is unique, so every column can be chosen on its own, and those that a caller
    doesn't use are neither read nor shuffled.
    """
    latest = (
        F.max_by(name, "entry_no").alias(name) for name in _value_columns(entries)
    )
    return filter_valid_ids(entries).groupBy("event_id").agg(*latest)


def get_current_events_where(entries: DataFrame, condition: Column) -> DataFrame:
    """The current events that meet a selective condition.

    The condition is pushed to the scan. Of the other entries only the id and number are read,
    to rule out matches that were superseded.
    """
    entries = filter_valid_ids(entries)
    matches = last_per_key(entries.filter(condition), ["event_id"], "entry_no")
    latest = entries.groupBy("event_id").agg(F.max("entry_no").alias("latest_no"))
    current = matches.join(latest, "event_id").filter(
        F.col("entry_no") >= F.col("latest_no")
    )
    return current.select("event_id", *_value_columns(entries))


def to_archive_entries(timeline: DataFrame) -> DataFrame:
    """Timeline rows with their time written as the archive writes it."""
    return timeline.withColumn("event_time", format_iso_time("event_time")).select(
        *EVENT_COLUMNS
    )


def merge_archive(timeline: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """One event per id: the timeline's row if there is one, else the last entry (`is_archived`).

    Among timeline rows of one id the one without a time wins, then the oldest, then the smallest
    type. Repeats on both sides and the merge itself are settled in a single aggregation.
    """
    candidates = to_archive_entries(timeline).withColumn("is_archived", F.lit(False))
    if entries is not None:
        candidates = union_by_name(
            [
                candidates,
                filter_valid_ids(entries).withColumn("is_archived", F.lit(True)),
            ]
        )
    latest_first = [
        F.bitwise_not(name) for name in _POSITION_COLUMNS if name in candidates.columns
    ]
    order = ["is_archived", *latest_first, "event_time", "event_type"]
    return first_per_key(candidates, ["event_id"], *order).select(
        *EVENT_COLUMNS, "is_archived"
    )


def classify_merge_changes(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """What each row of `merge_archive` does to an archive that has one row per id.

    `change` is `added`, `revised` or `unchanged`; only a timeline row revises. `previous_time` and
    `previous_month` tell how the archive has the id.
    """
    values = F.struct(*EVENT_COLUMNS[1:])
    before = archive.select(
        "event_id", values.alias("before"), F.col("event_month").alias("previous_month")
    )
    change = (
        F.when(F.isnull("before"), "added")
        .when(F.col("is_archived") | (F.col("before") == values), "unchanged")
        .otherwise("revised")
    )
    added = {"change": change, "previous_time": F.col("before.event_time")}
    return incoming.join(before, "event_id", "left").withColumns(added).drop("before")


def compute_merge_counts(entries: DataFrame, timeline: DataFrame) -> DataFrame:
    """One row that sizes a merge from the ids alone, before anything is written."""
    sides = union_by_name(
        [
            timeline.select("event_id", F.lit(True).alias("is_fresh")),
            entries.select("event_id", F.lit(False).alias("is_fresh")),
        ]
    )
    per_id = sides.groupBy("event_id").agg(
        F.count_if("is_fresh").alias("fresh"),
        F.count_if(~F.col("is_fresh")).alias("archived"),
    )
    valid = F.when(_has_id(), F.col("archived")).otherwise(0)
    is_fresh = F.col("fresh") > 0
    is_archived = valid > 0
    measures = {
        "fresh_rows": F.col("fresh"),
        "archive_rows": F.col("archived"),
        "invalid_rows": F.col("archived") - valid,
        "repeated_rows": F.greatest(valid - 1, F.lit(0)),
        "added_ids": is_fresh & ~is_archived,
        "replaced_ids": is_fresh & is_archived,
        "kept_ids": ~is_fresh & is_archived,
        "merged_rows": is_fresh | is_archived,
    }
    return per_id.agg(
        *(
            F.coalesce(F.sum(measure.cast("bigint")), F.lit(0)).alias(name)
            for name, measure in measures.items()
        )
    )


def with_origin(
    published: DataFrame, raw: Mapping[RawTable, DataFrame], origin: Column
) -> DataFrame:
    """Add each published event's `origin`: as given for its raw row, or `archive` without one."""
    origins = union_by_name(
        rows.select(
            F.col(table.key).alias("event_id"),
            F.lit(table.feed).alias("event_type"),
            origin.alias("origin"),
        )
        for table, rows in raw.items()
    )
    return published.join(origins, ["event_id", "event_type"], "left").fillna(
        {"origin": ARCHIVED}
    )


def with_event_month(events: DataFrame) -> DataFrame:
    """Add `event_month`, like `2024-03`, or `unknown` where the archived time isn't valid."""
    return events.withColumn(
        "event_month", month_label(parse_archive_time("event_time"))
    )


def with_sorting_month(events: DataFrame) -> DataFrame:
    """Add an `event_month` that never contradicts the order of the time texts.

    That is the month of any time that begins like one. Other texts get the nearest label of that
    shape: no time is `0000-00`, `2024/03/01` is `2024-99` and `soon` is `9999-99`.
    """
    text = F.coalesce("event_time", F.lit(""))
    start = F.regexp_extract(text, r"\A(\d{4}-\d{0,2}|\d{0,4})", 1)
    lowest, highest = (
        F.overlay(F.lit(label), start, 1) for label in ("0000-00", "9999-99")
    )
    return events.withColumn(
        "event_month", F.when(text < lowest, lowest).otherwise(highest)
    )


def with_finite_severity(events: DataFrame) -> DataFrame:
    """Events with null for a severity that JSON cannot express."""
    return events.withColumn("severity_score", finite_or_null("severity_score"))


def published_order() -> list[Column]:
    """By descending time text, so that events without one come last, and then by id."""
    return [F.coalesce("event_time", F.lit("")).desc(), F.col("event_id")]


def to_json_pages(numbered: DataFrame, page_events: int, *folders: str) -> DataFrame:
    """One `document` per `page`, in order: a JSON array of up to `page_events` events.

    Args:
        numbered: Events with their `position` from 1.
        folders: Columns by which the pages will be partitioned when written.
    """
    if page_events < 1:
        raise ValueError("a page must hold at least one event")
    placed = F.struct("position", F.struct(*EVENT_COLUMNS).alias("event"))
    in_order = F.sort_array(F.collect_list(placed))["event"]
    return (
        numbered.withColumn("page", F.ceil(F.col("position") / page_events))
        .repartitionByRange(*folders, "page")
        .groupBy(*folders, "page")
        .agg(F.to_json(in_order, {"ignoreNullFields": "false"}).alias("document"))
        .sortWithinPartitions(*folders, "page")
    )


def to_monthly_documents(events: DataFrame, most_events: int) -> DataFrame:
    """Each `event_month` in published order, as JSON arrays of up to `most_events` events.

    A `document` comes with its number of `events` and a `place`, a text that sorts in that order.
    Unlike pages, documents needn't be full, so each task cuts its own part of a single sort.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        numbers = count()
        rows = chain.from_iterable(
            zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            for batch in batches
        )
        for month, run in groupby(rows, itemgetter(0)):
            while texts := [text for _, text in islice(run, most_events)]:
                place = f"{task:09d}-{next(numbers):09d}"
                document = b"[%b]" % b",".join(texts)
                yield pa.record_batch(
                    [[month], [place], [len(texts)], [document]], names
                )

    names = ["event_month", "place", "events", "document"]
    text = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return (
        events.orderBy("event_month", *published_order())
        .select("event_month", text.cast("binary").alias("text"))
        .mapInArrow(
            gather, "event_month string, place string, events long, document binary"
        )
        .withColumn("document", F.col("document").cast("string"))
    )


def _has_id() -> Column:
    return F.col("event_id") != ""


def _value_columns(entries: DataFrame) -> list[str]:
    return [name for name in entries.columns if name not in ("event_id", "entry_no")]
