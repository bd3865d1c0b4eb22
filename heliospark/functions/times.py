"""Parsing, formatting and arithmetic for UTC timestamps.

Timestamps are TIMESTAMP_NTZ throughout. `date_format`, `date_trunc` and `timestampdiff` are
deliberately avoided: they apply the session time zone and shift values near DST transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, as_column

UNKNOWN_MONTH = "unknown"
ALL = "all"

_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"


def parse_feed_time(text: ColumnLike) -> Column:
    """The time written exactly like `2024-03-10T02:30Z`; null for any other or unreal time."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN + r"Z\z"),
        text.substr(1, 16).try_cast("timestamp_ntz"),
    )


def is_malformed_feed_time(text: ColumnLike) -> Column:
    """Check whether the text is non-null but not a valid feed timestamp."""
    return as_column(text).isNotNull() & parse_feed_time(text).isNull()


def parse_archive_time(text: ColumnLike) -> Column:
    """The time written exactly like `2024-03-10T02:30:00`; null for any other or unreal time."""
    text = as_column(text)
    return F.when(
        text.rlike(_ISO_MINUTE_PATTERN + r":\d\d\z"), text.try_cast("timestamp_ntz")
    )


def format_iso_time(time: ColumnLike) -> Column:
    """The time as text like `2024-03-10T02:30:00`, with a fraction only if it has one."""
    return F.replace(as_column(time).cast("string"), F.lit(" "), F.lit("T"))


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp_ntz")


def timestamp_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP literal that is independent of the session and system time zones."""
    return F.lit(to_utc(dt).isoformat() + "Z").cast("timestamp_ltz")


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return `end` minus `start` in whole minutes, truncated toward zero."""
    return _divide_interval(as_column(end) - as_column(start), timedelta(minutes=1))


def time_desc_key(time: ColumnLike) -> Column:
    """Build an ascending sort key that orders timestamps newest first, with nulls last."""
    return F.struct(
        F.isnull(time), timestamp_ntz_literal(datetime.min) - as_column(time)
    )


def period_number(time: ColumnLike, duration: timedelta) -> Column:
    """Return the index of the timestamp's period, counting from midnight on `datetime.min`."""
    return _divide_interval(
        as_column(time) - timestamp_ntz_literal(datetime.min), duration
    )


def period_start(time: ColumnLike, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its period."""
    return timestamp_ntz_literal(datetime.min) + period_number(time, duration) * F.lit(
        duration
    )


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date."""
    return as_column(time).cast("date")


def month_start(time: ColumnLike) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_date(time), "month")


def month_label(time: ColumnLike) -> Column:
    """Format the UTC month like `2024-03`, or return `unknown` for a null timestamp."""
    return F.coalesce(utc_date(time).cast("string").substr(1, 7), F.lit(UNKNOWN_MONTH))


def rollup_periods(month: ColumnLike) -> Column:
    """Return the rollup labels for a month: the month itself, its year and `all`."""
    return F.array(month, F.substring(month, 1, 4), F.lit(ALL))


def _divide_interval(interval: Column, step: timedelta) -> Column:
    return F.call_function("div", interval, F.lit(step))
