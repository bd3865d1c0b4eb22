"""Event calendar queries and aggregates, computed from the entries of a row archive.

Only the current entry for each id is counted. Everything downstream of `count_daily_events`
operates on one row per day.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.times import utc_date, month_start, parse_archive_time
from heliospark.operators.ordering import sort_into_slices, with_position
from heliospark.plans.archive import get_current_events, get_current_events_where

SOLAR_ROTATION_DAYS = 27

# Maps each event type to its count column.
_TYPE_COLUMNS = {"FLR": "flares", "CME": "cmes", "GST": "storms"}
_COUNT_COLUMNS = ("events", *_TYPE_COLUMNS.values())


def get_events_by_type(entries: DataFrame, event_types: Collection[str]) -> DataFrame:
    """Return the events of the given types, with parsed timestamps."""
    return _parse_event_time(
        get_current_events_where(entries, F.col("event_type").isin(*event_types))
    )


def get_month_events(
    entries: DataFrame, month: date, event_types: Collection[str]
) -> DataFrame:
    """Return the events of the given types in the month that contains the given date."""
    condition = _time_starts_with(month.isoformat()[:7]) & F.col("event_type").isin(
        *event_types
    )
    return _parse_event_time(get_current_events_where(entries, condition))


def get_day_events(entries: DataFrame, day: date) -> DataFrame:
    """Return one day's events of all types, numbered newest first in `position`."""
    events = _parse_event_time(
        get_current_events_where(entries, _time_starts_with(day.isoformat()))
    )
    return with_position(sort_into_slices(events, F.desc("event_time"), "event_id"))


def count_daily_events(entries: DataFrame) -> DataFrame:
    """Count events per day, in total and by type. Events without a valid time get a null `day`."""
    # Project to fixed-width values so that deduplication can use a hash aggregation.
    flagged = entries.select(
        "entry_no",
        "event_id",
        utc_date(parse_archive_time("event_time")).alias("day"),
        *(
            (F.col("event_type") == code).alias(name)
            for code, name in _TYPE_COLUMNS.items()
        ),
    )
    type_counts = (F.count_if(name).alias(name) for name in _TYPE_COLUMNS.values())
    return (
        get_current_events(flagged)
        .groupBy("day")
        .agg(F.count("*").alias("events"), *type_counts)
    )


def summary(counts: DataFrame) -> DataFrame:
    """Aggregate daily counts into one row with the archive's event totals and date range."""

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return counts.agg(
        sum_or_zero(F.col("events")).alias("events"),
        sum_or_zero(F.when(F.isnull("day"), F.col("events"))).alias("undated_events"),
        F.min("day").alias("first_day"),
        F.max("day").alias("latest_day"),
        F.count("day").alias("active_days"),
    )


def build_month_grids(counts: DataFrame) -> DataFrame:
    """Return one row per calendar day, from the first event's month through the last event's."""
    days = _fill_missing_days(counts, month_start("day"), F.last_day("day"))
    return days.withColumn("month", month_start("day")).select(
        "day",
        "month",
        (F.weekday("day") + 1).alias("weekday"),
        *_COUNT_COLUMNS,
        F.sum("events").over(Window.partitionBy("month")).alias("month_events"),
    )


def compute_rolling_activity(
    counts: DataFrame, window_days: int = SOLAR_ROTATION_DAYS
) -> DataFrame:
    """Return daily counts per type, with a rolling sum and mean over the trailing `window_days`."""
    active_days = counts.filter(F.greatest(*_TYPE_COLUMNS.values()) > 0)
    type_columns = [F.col(name).alias(code) for code, name in _TYPE_COLUMNS.items()]
    series = _fill_missing_days(active_days, F.col("day"), F.col("day")).unpivot(
        "day", type_columns, "event_type", "events"
    )
    rolling_window = (
        Window.partitionBy("event_type").orderBy("day").rowsBetween(1 - window_days, 0)
    )
    return series.select(
        "event_type",
        "day",
        "events",
        F.sum("events").over(rolling_window).alias(f"events_{window_days}d"),
        F.avg("events").over(rolling_window).alias(f"mean_{window_days}d"),
    )


def _time_starts_with(prefix: str) -> Column:
    return (
        F.col("event_time").startswith(prefix)
        & parse_archive_time("event_time").isNotNull()
    )


def _parse_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", parse_archive_time("event_time"))


def _fill_missing_days(counts: DataFrame, start: Column, end: Column) -> DataFrame:
    """Fill missing days with zero counts, from the first row's `start` to the last row's `end`.

    Each row is exploded to cover the gap that follows it, so `counts` is evaluated only once.
    """
    day_window = Window.orderBy("day")
    date_ranges = counts.dropna(subset="day").select(
        F.col("day").alias("counted_day"),
        *_COUNT_COLUMNS,
        F.when(F.lag("day").over(day_window).isNull(), start)
        .otherwise(F.col("day"))
        .alias("first"),
        F.coalesce(F.lead("day").over(day_window) - 1, end).alias("last"),
    )
    has_counts = F.col("day") == F.col("counted_day")
    return date_ranges.withColumn("day", F.explode(F.sequence("first", "last"))).select(
        "day",
        *(
            F.when(has_counts, F.col(name)).otherwise(0).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
