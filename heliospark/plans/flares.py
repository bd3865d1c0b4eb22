"""Statistics on solar flares and the active regions that produce them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions import solar
from heliospark.functions.times import (
    ALL,
    rollup_periods,
    minutes_between,
    month_label,
    month_start,
)
from heliospark.operators.frames import union_by_name
from heliospark.operators.ordering import sort_into_slices, with_preceding
from heliospark.operators.sessions import assign_sessions

BURST_GAP = timedelta(hours=6)

_REGION_COLUMN = "active_region_num"
# 2**14 registers give HyperLogLog a standard error under one percent.
_SKETCH_PRECISION = 14


def rollup_by_class(flares: DataFrame) -> DataFrame:
    """Aggregate flare counts, regions and durations by class, per month, per year and overall.

    Flares are pre-aggregated once by month, class and region; only that result is rolled up.
    """
    letter = F.col("flare_class")
    normalized_class = F.when(letter.isin(*solar.FLUX_EXPONENTS), letter).otherwise(
        "other"
    )
    duration = minutes_between("begin_time", "end_time")
    pre_aggregated = (
        flares.dropna(subset="peak_time")
        .withColumns(
            {
                "flare_class": normalized_class,
                "minutes": F.when(duration >= 0, duration),
            }
        )
        .groupBy(month_label("peak_time").alias("month"), "flare_class", _REGION_COLUMN)
        .agg(
            F.count("*").alias("flares"),
            F.count("minutes").alias("timed_flares"),
            F.sum("minutes").alias("total_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )
    return (
        pre_aggregated.withColumn("period", F.explode(rollup_periods("month")))
        .withColumn("flare_class", F.explode(F.array("flare_class", F.lit(ALL))))
        .groupBy("period", "flare_class")
        .agg(
            F.sum("flares").alias("flares"),
            F.count_distinct(_REGION_COLUMN).alias("regions"),
            F.try_divide(F.sum("total_minutes"), F.sum("timed_flares")).alias(
                "mean_minutes"
            ),
            F.max("max_minutes").alias("max_minutes"),
        )
    )


def get_strongest_per_month(flares: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` flares by flux, breaking ties by earliest peak, then smallest id.

    Spark applies the limit in each task before the shuffle, so no task receives a whole month.
    """
    rank_window = Window.partitionBy("month").orderBy("weakness", "peak_time", "flr_id")
    return (
        flares.filter(F.isnotnull("peak_time") & solar.is_valid_class("class_type"))
        .withColumns(
            {
                "month": month_start("peak_time"),
                "weakness": solar.flux_desc_key("class_type"),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn("flux", solar.flux("class_type"))
        .select(
            "month",
            "place",
            "flr_id",
            "class_type",
            "peak_time",
            "flux",
            _REGION_COLUMN,
        )
    )


def compute_waiting_times(flares: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Compute the time between consecutive flares per region. A wait over `gap` ends a burst."""
    valid_flares = flares.select("flr_id", _REGION_COLUMN, "begin_time").dropna()
    sessionized = assign_sessions(valid_flares, [_REGION_COLUMN], "begin_time", gap)
    sorted_flares = sort_into_slices(
        sessionized, _REGION_COLUMN, "begin_time", "flr_id"
    )
    return with_preceding(
        sorted_flares, [_REGION_COLUMN], previous=["begin_time", "flr_id"]
    ).select(
        *valid_flares.columns,
        F.col("previous.flr_id").alias("previous_flr_id"),
        minutes_between("previous.begin_time", "begin_time").alias("wait_minutes"),
        F.col("session_no").alias("burst_no"),
        F.col("session_events").alias("burst_flares"),
    )


def build_region_profiles(flares: DataFrame, cmes: DataFrame) -> DataFrame:
    """Summarize each region's flare and CME counts, active time range and strongest flare."""
    is_valid = solar.is_valid_class("class_type")
    sort_key = F.when(is_valid, F.struct(solar.flux_desc_key("class_type"), "flr_id"))
    return (
        _union_region_events(flares, cmes)
        .groupBy(_REGION_COLUMN)
        .agg(
            F.count_if("is_flare").alias("flares"),
            F.count_if(~F.col("is_flare")).alias("cmes"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(is_valid & solar.is_major_class("class_type")).alias(
                "major_flares"
            ),
            F.coalesce(F.sum(solar.flux("class_type")), F.lit(0.0)).alias("total_flux"),
            F.min_by("flr_id", sort_key).alias("strongest_flr_id"),
        )
    )


def find_dominant_regions(flares: DataFrame, min_percent: float = 2) -> DataFrame:
    """Find the regions with at least `min_percent` of a month's flares, using exact counts."""
    counts = (
        flares.select(month_start("peak_time").alias("month"), _REGION_COLUMN)
        .dropna()
        .groupBy("month", _REGION_COLUMN)
        .agg(F.count("*").alias("flares"))
    )
    # Small enough to broadcast: one row per calendar month.
    totals = F.broadcast(
        counts.groupBy("month").agg(F.sum("flares").alias("month_flares"))
    )
    is_dominant = F.col("flares") * 100 >= F.col("month_flares") * min_percent
    return counts.join(totals, "month").filter(is_dominant)


def build_monthly_region_sketches(flares: DataFrame, cmes: DataFrame) -> DataFrame:
    """Return each month's event count and a mergeable HyperLogLog sketch of its regions."""
    return (
        _union_region_events(flares, cmes)
        .dropna(subset="time")
        .groupBy(month_label("time").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(_REGION_COLUMN, _SKETCH_PRECISION).alias("region_sketch"),
        )
    )


def estimate_regions_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct region counts per month, per year and overall from monthly sketches."""
    return (
        sketches.withColumn("period", F.explode(rollup_periods("month")))
        .groupBy("period")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("region_sketch")).alias("regions"),
        )
    )


def _union_region_events(flares: DataFrame, cmes: DataFrame) -> DataFrame:
    def normalize(
        df: DataFrame, time_column: str, is_flare: bool, *extra_columns: str
    ) -> DataFrame:
        common_columns = (
            F.col(time_column).alias("time"),
            F.lit(is_flare).alias("is_flare"),
        )
        return df.dropna(subset=_REGION_COLUMN).select(
            _REGION_COLUMN, *common_columns, *extra_columns
        )

    return union_by_name(
        [
            normalize(flares, "begin_time", True, "flr_id", "class_type"),
            normalize(cmes, "start_time", False),
        ]
    )
