"""Geomagnetic storms, summarised from their Kp readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.functions.kp import (
    KP_PERIOD,
    STORM_KP,
    STRONG_STORM_KP,
    aurora_chance,
    is_valid_kp,
)
from heliospark.functions.times import minutes_between
from heliospark.operators.joins import lookup_join


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings or polls with a non-null `observed_time` and a Kp index in the valid range."""
    return readings.filter(F.isnotnull("observed_time") & is_valid_kp("kp_index"))


def build_storm_profiles(storms: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each storm's mean and peak Kp, time range of readings and peak aurora chance."""
    strongest_then_earliest = F.struct(-F.col("kp_index"), "observed_time")
    aggregates = {
        "readings": F.count("*"),
        "mean_kp": F.avg("kp_index"),
        "peak_kp": F.max("kp_index"),
        "peak_time": F.min_by("observed_time", strongest_then_earliest),
        "first_time": F.min("observed_time"),
        "last_time": F.max("observed_time"),
    }
    storm_stats = (
        filter_valid_readings(readings)
        .groupBy("gst_id")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return (
        storms.join(storm_stats, "gst_id", "left")
        .select(
            "gst_id",
            "start_time",
            *aggregates,
            aurora_chance("peak_kp").alias("aurora_chance"),
        )
        .fillna({"readings": 0})
    )


def aggregate_by_elapsed_hours(storms: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate all storms' valid readings into Kp periods ending `hours` after the storm start."""
    period_hours = KP_PERIOD // timedelta(hours=1)
    period_index = F.ceil(
        minutes_between("start_time", "observed_time") / (60 * period_hours)
    )
    start_times = storms.select("gst_id", "start_time").dropna()
    kp = F.col("kp_index")
    return (
        lookup_join(filter_valid_readings(readings), start_times, "gst_id", "inner")
        .groupBy((period_index * period_hours).alias("hours"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(kp).alias("mean_kp"),
            F.max(kp).alias("max_kp"),
            (F.count_if(kp >= STORM_KP) / F.count("*")).alias("storm_share"),
            (F.count_if(kp >= STRONG_STORM_KP) / F.count("*")).alias(
                "strong_storm_share"
            ),
        )
    )
