"""The live Kp feed: current conditions, source health and reconciliation with stored readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import nan_to_null
from heliospark.functions.kp import (
    KP_PERIOD,
    aurora_chance,
    is_valid_kp,
    parse_scale_level,
)
from heliospark.functions.times import (
    utc_date,
    minutes_between,
    period_number,
    period_start,
    timestamp_ntz_literal,
)
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.operators.sessions import find_session_gaps
from heliospark.plans.outlook import get_latest_reading
from heliospark.plans.storms import filter_valid_readings

STALE_AFTER = timedelta(minutes=180)
GAP_THRESHOLD = timedelta(minutes=5)

_MINUTE = timedelta(minutes=1)

# The storm scales reported by the live feed, keyed by letter code.
_SCALES = {"R": "radio_blackout", "S": "radiation_storm", "G": "geomagnetic_storm"}


def filter_usable_polls(polls: DataFrame) -> DataFrame:
    """Return the polls that have a source, an observation time and a valid Kp."""
    return filter_valid_readings(polls).dropna(subset="source")


def get_latest_poll(polls: DataFrame) -> DataFrame:
    """Return the most recently observed valid poll, or an empty DataFrame if there is none.

    Any source qualifies, including null, and ties are broken by the highest `poll_id`. In a
    streaming query this keeps a single row of state.
    """
    poll = F.struct("poll_id", "observed_time", "kp_index", "source", "storm_scales")
    latest = F.max_by(poll, F.struct("observed_time", "poll_id"))
    return (
        filter_valid_readings(polls)
        .agg(latest.alias("latest"))
        .filter(F.isnotnull("latest"))
        .select("latest.*")
        .withColumn("aurora_chance", aurora_chance("kp_index"))
    )


def get_current_conditions(
    live_poll: DataFrame,
    readings: DataFrame,
    run_time: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the live reading and its age, falling back to the latest stored reading.

    Storm readings stop between storms, so the live reading is preferred even when it is older.

    Args:
        live_poll: The result of `get_latest_poll`; empty if the live feed is unavailable.
    """
    candidates = union_by_name(
        [
            live_poll.withColumn("origin", F.lit("live")),
            get_latest_reading(readings).withColumn("origin", F.lit("snapshot")),
        ]
    )
    current = candidates.orderBy(F.col("origin") != "live").limit(1)
    return current.select(
        "origin",
        "observed_time",
        "kp_index",
        "source",
        "storm_scales",
        aurora_chance("kp_index").alias("aurora_chance"),
        *_age_columns("observed_time", run_time, stale_after),
    )


def compute_source_freshness(
    polls: DataFrame, run_time: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return each source's latest valid reading and its age. A source without one is stale."""
    is_valid = F.isnotnull("observed_time") & is_valid_kp("kp_index")
    reading = F.when(is_valid, F.struct("observed_time", "poll_id", "kp_index"))
    return (
        polls.dropna(subset="source")
        .groupBy("source")
        .agg(F.max(reading).alias("latest"), F.max("polled_at").alias("last_polled_at"))
        .select(
            "source",
            "latest.observed_time",
            "latest.kp_index",
            *_age_columns("latest.observed_time", run_time, stale_after),
            "last_polled_at",
        )
    )


def compute_daily_peaks(polls: DataFrame) -> DataFrame:
    """Compute the maximum Kp and storm scale levels per observation day, across all sources."""
    # A day has few distinct `storm_scales` strings, so group first and parse each only once.
    pre_aggregated = (
        polls.dropna(subset="observed_time")
        .groupBy(utc_date("observed_time").alias("day"), "storm_scales")
        .agg(F.max(F.when(is_valid_kp("kp_index"), F.col("kp_index"))).alias("kp"))
    )
    return pre_aggregated.groupBy("day").agg(
        F.max("kp").alias("max_kp"),
        aurora_chance(F.max("kp")).alias("aurora_chance"),
        *(
            F.max(parse_scale_level("storm_scales", key)).alias(name)
            for key, name in _SCALES.items()
        ),
    )


def find_reading_gaps(
    polls: DataFrame, threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive readings from the same source."""
    gaps = find_session_gaps(
        filter_usable_polls(polls), ["source"], "observed_time", threshold
    )
    return gaps.toDF("source", "gap_start", "gap_end").withColumn(
        "gap_minutes", minutes_between("gap_start", "gap_end")
    )


def compare_with_live(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Compare each stored reading with the live readings in the three hours ending at its time.

    Stored timestamps are whole minutes, so live readings are pre-aggregated per minute. Each
    distinct stored timestamp then joins to at most two Kp periods of per-minute rows, regardless
    of how dense either feed is.
    """
    minute_end = period_start(
        F.col("observed_time") + F.lit(_MINUTE - timedelta.resolution), _MINUTE
    )
    minute_stats = (
        filter_usable_polls(polls)
        .groupBy("source", "observed_time")
        .agg(F.max_by("kp_index", "poll_id").alias("kp"))
        .groupBy(minute_end.alias("minute_end"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("kp").alias("total"),
            F.max("kp").alias("peak"),
        )
        .withColumn("period", period_number("minute_end", KP_PERIOD))
    )
    stored = readings.select(
        "kp_id", "observed_time", nan_to_null("kp_index").alias("kp_index")
    )
    period = period_number("observed_time", KP_PERIOD)
    time_diff = F.col("observed_time") - F.col("minute_end")
    live_stats = (
        stored.select("observed_time")
        .distinct()
        .withColumn("period", F.explode(F.array(period - 1, period)))
        .join(minute_stats, "period")
        .filter((time_diff >= timedelta(0)) & (time_diff < KP_PERIOD))
        .groupBy("observed_time")
        .agg(
            F.sum("readings").alias("live_readings"),
            (F.sum("total") / F.sum("readings")).alias("live_mean_kp"),
            F.max("peak").alias("live_max_kp"),
        )
    )
    return lookup_join(stored, live_stats, "observed_time", "inner").withColumn(
        "same_chance", aurora_chance("kp_index") == aurora_chance("live_max_kp")
    )


def _age_columns(
    time_column: str, run_time: datetime, stale_after: timedelta
) -> list[Column]:
    age = minutes_between(time_column, timestamp_ntz_literal(run_time))
    is_stale = F.coalesce(age > stale_after / _MINUTE, F.lit(True))
    return [age.alias("age_minutes"), is_stale.alias("is_stale")]
