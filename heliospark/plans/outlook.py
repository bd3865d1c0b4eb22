"""Build the aurora outlook: the chance of an aurora, derived from the latest storm Kp reading."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.columns import finite_or_null, nan_to_null
from heliospark.functions.kp import aurora_chance
from heliospark.functions.times import (
    utc_date,
    format_iso_time,
    timestamp_literal,
    minutes_between,
)
from heliospark.operators.merge import first_per_key

# Scheduled time of the daily refresh, in UTC.
DAILY_RUN_AT = timedelta(hours=6)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def get_latest_reading(readings: DataFrame) -> DataFrame:
    """Return the latest staged reading across storms, if any. Ties go to the smallest `kp_id`."""
    latest = readings.orderBy(F.desc_nulls_last("observed_time"), "kp_id").limit(1)
    return latest.withColumn("kp_index", nan_to_null("kp_index"))


def build_outlook(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Build the outlook from the latest reading, regardless of its age."""
    return get_latest_reading(readings).select(
        *_reading_columns(),
        "source",
        aurora_chance("kp_index").alias("aurora_chance"),
        timestamp_literal(run_time).alias("calculated_at"),
    )


def build_daily_outlooks(readings: DataFrame, end_date: date) -> DataFrame:
    """Backfill the outlook and its reading's age for each daily run up to `end_date`, inclusive.

    Each reading is assigned to the first run that could see it, and only the latest per run is
    kept. The window used to forward-fill days without readings thus has at most one row per day.
    """
    shifted_time = F.col("observed_time") - F.lit(DAILY_RUN_AT + timedelta.resolution)
    run_time = F.col("run_day").cast("timestamp_ntz") + F.lit(DAILY_RUN_AT)
    age_minutes = minutes_between("observed_time", run_time)
    run_readings = readings.select(
        "kp_id",
        "gst_id",
        "observed_time",
        "kp_index",
        (utc_date(shifted_time) + 1).alias("run_day"),
    ).filter(F.col("run_day") <= end_date)
    last_day = F.coalesce(
        F.lead("run_day").over(Window.orderBy("run_day")) - 1, F.lit(end_date)
    )
    return (
        first_per_key(run_readings, ["run_day"], age_minutes, "kp_id")
        .withColumn("last_day", last_day)
        .withColumn("run_day", F.explode(F.sequence("run_day", "last_day")))
        .select(
            "run_day",
            *_reading_columns(),
            aurora_chance("kp_index").alias("aurora_chance"),
            age_minutes.alias("age_minutes"),
        )
    )


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialise each row to a JSON `document` with ISO timestamps and explicit nulls.

    Non-finite doubles are written as null.
    """
    formatters = {"double": finite_or_null, "timestamp_ntz": format_iso_time}
    columns = (
        formatters.get(dtype, F.col)(name).alias(name) for name, dtype in df.dtypes
    )
    return df.select(F.to_json(F.struct(*columns), _JSON_OPTIONS).alias("document"))


def _reading_columns() -> list[Column]:
    return [
        F.col("gst_id"),
        F.col("observed_time").alias("last_observed_time"),
        nan_to_null("kp_index").alias("last_kp_index"),
    ]
