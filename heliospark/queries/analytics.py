"""Analytical queries over the stored flares, coronal mass ejections (CMEs) and storms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from heliospark.plans import ejections, flares, links, observations, storms
from heliospark.queries.inputs import get_output_store, read_staged
from heliospark.schemas import (
    ANALYSES,
    CMES,
    EVENT_TABLES,
    FLARES,
    IMPACTS,
    KP_READINGS,
    MODEL_RUNS,
    STORMS,
)

REGION_SKETCHES = "monthly_region_sketches"


def active_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the flares and CMEs produced by each active region."""
    return flares.build_region_profiles(*read_staged(spark, data_dir, FLARES, CMES))


def flare_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flare counts and durations by class, per month, per year and overall."""
    return flares.rollup_by_class(*read_staged(spark, data_dir, FLARES))


def strongest_flares_per_month(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each month's strongest flares by physical flux."""
    return flares.get_strongest_per_month(*read_staged(spark, data_dir, FLARES), places)


def flare_waiting_times(
    spark: SparkSession, data_dir: str, *, gap: timedelta = flares.BURST_GAP
) -> DataFrame:
    """Compute the time between a region's consecutive flares, and sessionise them into bursts."""
    return flares.compute_waiting_times(*read_staged(spark, data_dir, FLARES), gap)


def dominant_flare_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions that produce at least two percent of a month's flares."""
    return flares.find_dominant_regions(*read_staged(spark, data_dir, FLARES))


def distinct_active_regions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly active region sketches, and estimate distinct counts over longer periods."""
    store = get_output_store(spark, output_dir)
    sketches = flares.build_monthly_region_sketches(
        *read_staged(spark, data_dir, FLARES, CMES)
    )
    store.write(REGION_SKETCHES, sketches)
    store.commit()
    return flares.estimate_regions_per_period(store.read(REGION_SKETCHES))


def source_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flares and CMEs per year and solar disc grid cell."""
    return observations.count_by_grid_cell(*read_staged(spark, data_dir, FLARES, CMES))


def instrument_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each instrument observed, in total and as the only instrument."""
    return observations.compute_instrument_coverage(
        *read_staged(spark, data_dir, FLARES, CMES)
    )


def submission_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure submission delays, and count late-arriving events the daily request would miss."""
    return observations.compute_monthly_delays(
        *read_staged(spark, data_dir, *EVENT_TABLES)
    )


def notification_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that trigger a notification, and measure the delay to the first one."""
    return observations.summarise_monthly_notifications(
        *read_staged(spark, data_dir, *EVENT_TABLES)
    )


def cme_best_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best analysis of speed, width and direction for each CME."""
    return ejections.select_best_analyses(*read_staged(spark, data_dir, CMES, ANALYSES))


def cme_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of CME speed, per month and overall."""
    return ejections.estimate_speed_quantiles(*read_staged(spark, data_dir, ANALYSES))


def cme_impact_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the four CME tables into one wide table of predicted impacts."""
    return ejections.build_impact_forecasts(
        *read_staged(spark, data_dir, *IMPACTS.levels)
    )


def earth_arrival_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the aurora chance for each CME from its latest model run."""
    return ejections.get_earth_arrivals(
        *read_staged(spark, data_dir, ANALYSES, MODEL_RUNS)
    )


def arrival_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each predicted Earth arrival against the start of the storm that followed."""
    return ejections.compute_arrival_errors(
        *read_staged(spark, data_dir, ANALYSES, MODEL_RUNS, STORMS)
    )


def aurora_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits, misses and false alarms in the model runs' aurora forecasts."""
    tables = (ANALYSES, MODEL_RUNS, STORMS, KP_READINGS)
    return ejections.compare_forecast_outcomes(*read_staged(spark, data_dir, *tables))


def impact_alert_periods(
    spark: SparkSession, data_dir: str, *, margin: timedelta = ejections.ALERT_MARGIN
) -> DataFrame:
    """Merge predicted impacts into continuous alert periods for each planet or spacecraft."""
    return ejections.compute_alert_periods(
        *read_staged(spark, data_dir, IMPACTS), margin
    )


def storm_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each storm from its readings: peak Kp, time range and peak aurora chance."""
    return storms.build_storm_profiles(
        *read_staged(spark, data_dir, STORMS, KP_READINGS)
    )


def storm_kp_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Kp by time since storm start, to show how long an aurora chance typically lasts."""
    return storms.aggregate_by_elapsed_hours(
        *read_staged(spark, data_dir, STORMS, KP_READINGS)
    )


def flare_cme_association(
    spark: SparkSession, data_dir: str, *, within: timedelta = links.LAUNCH_DELAY
) -> DataFrame:
    """Find each CME's likely source flare by region and time, and compare with its event links."""
    return links.likely_source_flares(
        *read_staged(spark, data_dir, FLARES, CMES), within
    )


def event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge table of event links, flagging dangling and non-reciprocal ones."""
    return links.link_table(
        links.linkable_events(*read_staged(spark, data_dir, *EVENT_TABLES))
    )


def event_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flares, CMEs and storms into chains: the connected components of the link graph."""
    return links.chains(
        links.linkable_events(*read_staged(spark, data_dir, *EVENT_TABLES))
    )


def storm_source_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each storm back through linked events to its nearest flare."""
    return links.nearest_flares(*read_staged(spark, data_dir, *EVENT_TABLES))
