"""Build examples for forecasting whether a sunspot region produces a major flare the next day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.solar import is_major_class
from heliospark.functions.times import utc_date
from heliospark.models.training import HOLDOUT_START, input_array
from heliospark.plans.calendar import SOLAR_ROTATION_DAYS

_LOOKBACK_DAYS = (1, 3, SOLAR_ROTATION_DAYS)


def build_region_day_examples(
    flares: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Build one example per region and day with a flare, using recent activity as features.

    The day before the holdout period is excluded because its label would leak holdout data.
    Flares are aggregated by day first, so each region's window has at most one row per day.
    """
    daily_counts = (
        flares.withColumn("day", utc_date("begin_time"))
        .dropna(subset=["active_region_num", "day"])
        .groupBy("active_region_num", "day")
        .agg(
            F.count("*").alias("flares"),
            F.count_if(is_major_class("class_type")).alias("majors"),
        )
        .withColumn("day_no", F.unix_date("day"))
    )
    window = Window.partitionBy("active_region_num").orderBy("day_no")
    rolling_counts = (
        F.sum(count_col).over(window.rangeBetween(1 - days, 0))
        for days in _LOOKBACK_DAYS
        for count_col in ("flares", "majors")
    )
    first_seen = F.min("day_no").over(window.rangeBetween(1 - SOLAR_ROTATION_DAYS, 0))
    major_next_day = (
        F.coalesce(F.sum("majors").over(window.rangeBetween(1, 1)), F.lit(0)) > 0
    )
    examples = daily_counts.select(
        "active_region_num",
        "day",
        major_next_day.alias("major_next_day"),
        input_array(*map(F.log1p, [*rolling_counts, F.col("day_no") - first_seen])),
        (F.col("day") < holdout_start).alias("is_training"),
    )
    return examples.filter(
        F.col("day") != holdout_start - timedelta(days=1)
    ).withColumn("label", F.col("major_next_day").cast("double"))
