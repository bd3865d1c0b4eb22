"""Event observation metrics: source locations, instrument coverage and reporting delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.solar import (
    parse_disc_position,
    instrument_names,
    notification_times,
)
from heliospark.functions.times import utc_date, minutes_between, month_start
from heliospark.operators.frames import union_by_name
from heliospark.plans.flatten import TRAILING_DAYS
from heliospark.plans.outlook import DAILY_RUN_AT


def count_by_grid_cell(
    flares: DataFrame, cmes: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count events per type, year and solar disc grid cell; nulls form their own groups."""
    events = _union_with_event_type(
        {"FLR": (flares, "peak_time"), "CME": (cmes, "start_time")}, "source_location"
    )
    # Aggregate before parsing, as there are far fewer distinct locations than events.
    location_counts = events.groupBy(
        "event_type", F.year(utc_date("time")).alias("year"), "source_location"
    ).count()
    lat_band, lon_band = (
        (F.floor(angle / cell_degrees) * cell_degrees).cast("int")
        for angle in parse_disc_position("source_location")
    )
    return location_counts.groupBy(
        "event_type", "year", lat_band.alias("lat_band"), lon_band.alias("lon_band")
    ).agg(F.sum("count").alias("events"))


def compute_instrument_coverage(flares: DataFrame, cmes: DataFrame) -> DataFrame:
    """Count the events each instrument observed, in total and as the only instrument.

    Events without an instrument are counted under null.
    """
    events = _union_with_event_type(
        {"FLR": (flares, "begin_time"), "CME": (cmes, "start_time")}, "instruments"
    )
    # Aggregate before parsing, as there are only a few distinct instrument lists.
    instrument_list_stats = events.groupBy("event_type", "instruments").agg(
        F.count("*").alias("events"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return (
        instrument_list_stats.withColumn("names", instrument_names("instruments"))
        .withColumn("instrument", F.explode_outer("names"))
        .groupBy("event_type", "instrument")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(F.size("names") == 1, F.col("events")).otherwise(0)).alias(
                "sole_events"
            ),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def compute_monthly_delays(
    flares: DataFrame,
    cmes: DataFrame,
    storms: DataFrame,
    lookback_days: int = TRAILING_DAYS,
) -> DataFrame:
    """Compute exact quantiles of the delay from event start to submission, per type and month.

    `missed_events` counts events submitted after the last daily run whose `lookback_days` cover
    their start. Ranks come from a histogram of whole minutes, which doesn't grow with event volume.
    """
    last_run_time = F.date_add(utc_date("time"), lookback_days).cast(
        "timestamp_ntz"
    ) + F.lit(DAILY_RUN_AT)
    histogram = (
        _union_with_event_type(
            _start_time_sources(flares, cmes, storms), "submission_time"
        )
        .select(
            "event_type",
            month_start("time").alias("month"),
            minutes_between("time", "submission_time").alias("minutes"),
            (F.col("submission_time") > last_run_time).alias("is_missed"),
        )
        .dropna(subset="minutes")
        .groupBy("event_type", "month", "minutes")
        .agg(
            F.count("*").alias("events"), F.count_if("is_missed").alias("missed_events")
        )
    )
    cumulative_window = Window.partitionBy("event_type", "month").orderBy("minutes")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "rank": F.sum("events").over(cumulative_window),
            "size": F.sum("events").over(unbounded_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("size") * percent, F.col("minutes"))
        )

    return ranked.groupBy("event_type", "month").agg(
        F.sum("events").alias("events"),
        percentile(50).alias("median_minutes"),
        percentile(90).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.sum("missed_events").alias("missed_events"),
    )


def summarise_monthly_notifications(
    flares: DataFrame, cmes: DataFrame, storms: DataFrame
) -> DataFrame:
    """Summarise notification counts and delays per event type and month.

    The delay runs from an event's start to its first notification; advance warnings are negative.
    """
    events = _union_with_event_type(
        _start_time_sources(flares, cmes, storms), "sent_notifications"
    ).dropna(subset="time")
    delay_minutes = minutes_between("time", F.array_min("issued"))
    return (
        events.withColumn("issued", notification_times("sent_notifications"))
        .groupBy("event_type", month_start("time").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.count(delay_minutes).alias("notified_events"),
            F.sum(F.size("issued")).alias("notifications"),
            F.avg(delay_minutes).alias("mean_minutes"),
            F.max(delay_minutes).alias("max_minutes"),
        )
    )


def _start_time_sources(
    flares: DataFrame, cmes: DataFrame, storms: DataFrame
) -> dict[str, tuple[DataFrame, str]]:
    return {
        "FLR": (flares, "begin_time"),
        "CME": (cmes, "start_time"),
        "GST": (storms, "start_time"),
    }


def _union_with_event_type(
    sources: dict[str, tuple[DataFrame, str]], shared_column: str
) -> DataFrame:
    """Union staged event tables, selecting `event_type`, the given `time` and one shared column."""
    return union_by_name(
        df.select(
            F.lit(event_type).alias("event_type"),
            F.col(time_column).alias("time"),
            shared_column,
        )
        for event_type, (df, time_column) in sources.items()
    )
