"""Sessionization: split each key's events wherever inactivity exceeds a gap threshold.

Time is divided into buckets as long as the gap. Events in one bucket always share a session, so
they are aggregated before any shuffle, and the window processes one row per key and bucket. Its
size is bounded by the time range, regardless of how many events a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.times import period_number
from heliospark.operators.joins import lookup_join


def assign_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add `session_no` (1-based per key) and `session_events` (the session's event count)."""
    events = events.withColumn("_cell", _time_bucket(time_col, gap))
    buckets = _aggregate_buckets(
        events, keys, time_col, time_col, F.count("*").alias("_events")
    )
    event_count = F.sum("_events").over(Window.partitionBy(*keys, "session_no"))
    sessions = _number_sessions(buckets, keys, gap).select(
        *keys, "_cell", "session_no", event_count.alias("session_events")
    )
    return lookup_join(events, sessions, [*keys, "_cell"]).drop("_cell")


def find_session_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return the gaps between each key's sessions as `pause_start` and `pause_end`."""
    buckets = _aggregate_buckets(
        events.withColumn("_cell", _time_bucket(time_col, gap)),
        keys,
        time_col,
        time_col,
    )
    bucket_gaps = buckets.select(
        *keys,
        _preceding_max_time(keys).alias("pause_start"),
        F.col("first_time").alias("pause_end"),
    )
    return bucket_gaps.filter(F.col("pause_end") > F.col("pause_start") + F.lit(gap))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge intervals from `first_time` to `last_time` that overlap or are at most `gap` apart.

    Args:
        aggs: Aggregates that can be reapplied to their own output, like `sum("n").alias("n")`.
    """
    intervals = intervals.withColumn("_cell", _time_bucket("first_time", gap))
    buckets = _aggregate_buckets(intervals, keys, "first_time", "last_time", *aggs)
    sessions = _number_sessions(buckets, keys, gap).withColumn(
        "_cell", F.col("session_no")
    )
    return _aggregate_buckets(sessions, keys, "first_time", "last_time", *aggs).drop(
        "_cell"
    )


def _time_bucket(time_col: str, gap: timedelta) -> Column:
    return period_number(time_col, max(gap, timedelta.resolution))


def _aggregate_buckets(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, *aggs: Column
) -> DataFrame:
    return df.groupBy(*keys, "_cell").agg(
        F.min(start_col).alias("first_time"), F.max(end_col).alias("last_time"), *aggs
    )


def _preceding_max_time(keys: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("last_time").over(preceding)


def _number_sessions(
    buckets: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    exceeds_gap = F.col("first_time") > _preceding_max_time(keys) + F.lit(gap)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumn("_after_pause", exceeds_gap).withColumn(
        "session_no", F.count_if("_after_pause").over(running_window) + 1
    )
