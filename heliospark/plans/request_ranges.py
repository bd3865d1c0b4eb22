"""Audit the requested date ranges for coverage gaps and captured revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.times import utc_date, parse_feed_time
from heliospark.operators.merge import last_per_key
from heliospark.plans.flatten import EVENT_STATE_COLUMNS, extract_delivered_events
from heliospark.sources.feeds import is_accepted


def compute_date_coverage(validated_responses: DataFrame) -> DataFrame:
    """Count the responses covering each date from a feed's first requested date to its last.

    `needs_fetch` is true if a date was never requested or all its responses were rejected.
    Responses are pre-aggregated by range, so only distinct ranges are exploded into dates.
    """

    def null_for_feed_subtotal(aggregate: Column) -> Column:
        return F.when(F.grouping_id() == 0, aggregate)

    # A feed's subtotal row spans all its dates with null counts, which fills gaps between ranges.
    range_columns = ["feed", "start_date", "end_date"]
    ranges = (
        validated_responses.filter(F.col("start_date") <= F.col("end_date"))
        .withColumns({"first": F.col("start_date"), "last": F.col("end_date")})
        .groupingSets([range_columns, ["feed"]], *range_columns)
        .agg(
            F.sequence(F.min("first"), F.max("last")).alias("days"),
            null_for_feed_subtotal(F.count("*")).alias("responses"),
            null_for_feed_subtotal(F.count_if(is_accepted())).alias("accepted"),
            null_for_feed_subtotal(
                F.max(F.when(is_accepted(), F.col("fetched_at")))
            ).alias("latest"),
        )
    )
    return (
        ranges.withColumn("day", F.explode("days"))
        .groupBy("feed", "day")
        .agg(
            F.coalesce(F.sum("responses"), F.lit(0)).alias("responses"),
            F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted_responses"),
            F.max("latest").alias("last_accepted_at"),
        )
        .withColumn("needs_fetch", F.col("accepted_responses") == 0)
    )


def count_changes_by_age(validated_responses: DataFrame) -> DataFrame:
    """Count total, new and revised events per feed and `age_days` (event start to load day).

    Events are deduplicated to their last delivery per load, so the window has one row per load.
    An event is new if no earlier load had it, and revised if its state differs from the previous
    load's.
    """
    event_key = ["feed", "event_id"]
    arrival_order = ["response_id", "record_pos"]
    age_days = F.datediff("load_day", utc_date(parse_feed_time("start_time")))
    deliveries = extract_delivered_events(validated_responses).select(
        *event_key,
        "load_day",
        *arrival_order,
        age_days.alias("age_days"),
        F.struct(*EVENT_STATE_COLUMNS).alias("state"),
    )
    previous_state = F.lag("state").over(
        Window.partitionBy(event_key).orderBy("load_day")
    )
    return (
        last_per_key(deliveries, [*event_key, "load_day"], *arrival_order)
        .withColumn("earlier_state", previous_state)
        .groupBy("feed", "age_days")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.isnull("earlier_state")).alias("new_events"),
            F.count_if(F.col("earlier_state") != F.col("state")).alias(
                "revised_events"
            ),
        )
    )
