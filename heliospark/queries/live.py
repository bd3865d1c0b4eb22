"""Batch queries over the polls of the live Kp feed."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.operators.frames import empty_frame, union_by_name
from heliospark.plans import live
from heliospark.queries.inputs import RUN_TIME, read_staged
from heliospark.schemas import KP_READINGS, LIVE_POLLS
from heliospark.sources.tables import read_table

log = logging.getLogger(__name__)


def current_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    stale_after: timedelta = live.STALE_AFTER,
) -> DataFrame:
    """Report the current Kp and aurora chance with the live feed (`online`) and without it."""
    (readings,) = read_staged(spark, data_dir, KP_READINGS)
    empty_poll = live.get_latest_poll(empty_frame(spark, LIVE_POLLS.schema))
    try:
        latest_arrow = live.get_latest_poll(
            read_table(spark, data_dir, LIVE_POLLS)
        ).toArrow()
    except (PySparkException, Py4JJavaError):
        log.warning(
            "the live feed cannot be read; showing the stored outlook", exc_info=True
        )
        latest_poll = empty_poll
    else:
        latest_poll = (
            spark.createDataFrame(latest_arrow, empty_poll.schema)
            if latest_arrow
            else empty_poll
        )
    return union_by_name(
        live.get_current_conditions(poll, readings, run_time, stale_after).select(
            F.lit(scenario).alias("scenario"), "*"
        )
        for scenario, poll in {"online": latest_poll, "offline": empty_poll}.items()
    )


def reading_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    stale_after: timedelta = live.STALE_AFTER,
) -> DataFrame:
    """Report the age of each live source's latest reading and whether it is stale."""
    return live.compute_source_freshness(
        read_table(spark, data_dir, LIVE_POLLS), run_time, stale_after
    )


def daily_storm_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak live Kp and its radio, radiation and geomagnetic storm levels."""
    return live.compute_daily_peaks(read_table(spark, data_dir, LIVE_POLLS))


def live_feed_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = live.GAP_THRESHOLD
) -> DataFrame:
    """Find gaps in each live source's readings."""
    return live.find_reading_gaps(read_table(spark, data_dir, LIVE_POLLS), longer_than)


def storm_live_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored storm readings with live readings from the same three-hour window."""
    (readings,) = read_staged(spark, data_dir, KP_READINGS)
    return live.compare_with_live(readings, read_table(spark, data_dir, LIVE_POLLS))
