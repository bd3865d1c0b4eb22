"""Flatten the nested records of validated responses into rows, without shuffling."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.json_text import variant_to_json
from heliospark.functions.times import utc_date, parse_feed_time
from heliospark.schemas import EVENT_TABLES, FLARES, KP_READINGS, RawTable
from heliospark.sources.feeds import accepted_records

# A daily request covers its own date plus this many preceding days.
TRAILING_DAYS = 7

# A change in any of these `extract_delivered_events` columns starts a new revision.
EVENT_STATE_COLUMNS = (
    "version_id",
    "submission_time",
    "event_time",
    "class_type",
    "source_location",
)


def flatten(responses: DataFrame, table: RawTable) -> DataFrame:
    """Extract a raw table's rows from accepted responses, one per delivery, keeping duplicates.

    The output has `response_id`, `load_day`, one zero-based position per nesting level, and then
    the table's columns. A missing, null or empty child array produces no rows.
    """
    df = responses.filter(F.col("feed") == table.feed).withColumnRenamed(
        "end_date", "load_day"
    )
    lineage_columns = ["response_id", "load_day"]
    for level in table.levels:
        df = df.select(*lineage_columns, *_explode_to_level(level))
        lineage_columns.append(level.position)
    return df.select(*lineage_columns, *_table_columns(table))


def extract_delivered_events(responses: DataFrame) -> DataFrame:
    """Extract the top-level records of all three feeds into a common schema in a single pass.

    Timestamps are left as strings.
    """
    per_feed = (
        F.transform(accepted_records(table.feed), partial(_common_fields, table))
        for table in EVENT_TABLES
    )
    records = F.posexplode(F.coalesce(*per_feed)).alias("record_pos", "event")
    events = responses.select(
        "response_id", "feed", F.col("end_date").alias("load_day"), records
    )
    return events.select("response_id", "load_day", "record_pos", "feed", "event.*")


def filter_by_start_window(
    events: DataFrame, as_of: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the delivered events whose UTC start date is `as_of` or up to `days` days earlier."""
    parsed = events.withColumn("start_time", parse_feed_time("start_time"))
    return parsed.filter(
        utc_date("start_time").between(as_of - timedelta(days=days), as_of)
    )


def start_column(table: RawTable) -> str:
    """Return the event table's time column that the catalogue uses to filter by date range."""
    return "beginTime" if table is FLARES else "startTime"


@cache
def _explode_to_level(level: RawTable) -> tuple[Column, ...]:
    """Return the parent key, if any, and this level's array exploded into a position and `item`."""
    if level.parent is None:
        return (
            F.posexplode(accepted_records(level.feed)).alias(level.position, "item"),
        )
    items = F.posexplode(f"item.{level.list_field}").alias(level.position, "item")
    return _key_column(level.parent), items


@cache
def _table_columns(table: RawTable) -> tuple[Column, ...]:
    return _key_column(table), *(
        _value_column(table, name) for name in table.columns[1:]
    )


def _key_column(table: RawTable) -> Column:
    if table.key_field:
        key = F.col(f"item.{table.key_field}")
    elif table is KP_READINGS:
        key = F.concat(
            table.parent.key, F.lit("-kp-"), F.col(table.position).cast("string")
        )
    else:
        key = F.col(table.parent.key)
    return key.alias(table.key)


def _value_column(table: RawTable, name: str) -> Column:
    if table.parent and name == table.parent.key:
        return F.col(name)
    field = F.col(f"item.{name}")
    if name not in table.json_columns:
        return field
    json_str = variant_to_json(field)
    # The stored tables represent missing instruments as the JSON literal `null`.
    return (
        F.coalesce(json_str, F.lit("null")) if name == "instruments" else json_str
    ).alias(name)


def _common_fields(table: RawTable, record: Column) -> Column:
    def get_field_or_null(name: str) -> Column:
        return record[name] if name in table.columns else F.lit(None).cast("string")

    return F.struct(
        record[table.key_field].alias("event_id"),
        record[start_column(table)].alias("start_time"),
        record[table.main_time].alias("event_time"),
        record["versionId"].alias("version_id"),
        record["submissionTime"].alias("submission_time"),
        get_field_or_null("classType").alias("class_type"),
        get_field_or_null("sourceLocation").alias("source_location"),
    )
