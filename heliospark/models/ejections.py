"""Build examples for predicting from a CME's measurements whether and when it causes a storm."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.times import utc_date, minutes_between
from heliospark.models.training import HOLDOUT_START, input_array
from heliospark.operators.joins import lookup_join
from heliospark.plans.links import storm_causes

_MAX_SPEED_KM_PER_SECOND = 5000
_MAX_HALF_ANGLE_DEGREES = 180
# CMEs slower than the ambient solar wind are carried along at roughly the wind's speed.
_SLOW_WIND_KM_PER_SECOND = 200


def plausible_speed() -> Column:
    """Return an analysis's speed, or null for fill values and out-of-range values."""
    return _null_if_out_of_range("speed", _MAX_SPEED_KM_PER_SECOND)


def plausible_half_angle() -> Column:
    """Return an analysis's half angle, or null for fill values and out-of-range values."""
    return _null_if_out_of_range("half_angle", _MAX_HALF_ANGLE_DEGREES)


def build_storm_examples(
    cmes: DataFrame,
    analyses: DataFrame,
    storms: DataFrame,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Build one example per CME with a start time, labelled by whether any storm links to it."""
    linked_cmes = (
        storm_causes(storms).groupBy("cme_id").agg(F.lit(True).alias("is_named"))
    )
    caused_storm = F.isnotnull("is_named")
    features = (
        F.log("speed"),
        *map(F.col, ("half_angle", "off_equator", "off_meridian")),
    )
    return (
        cmes.dropna(subset="start_time")
        .join(_average_measurements(analyses), "cme_id", "left")
        .join(linked_cmes, "cme_id", "left")
        .select(
            "cme_id",
            caused_storm.alias("caused_storm"),
            caused_storm.cast("double").alias("label"),
            _inputs_with_missing_indicators(*features),
            (utc_date("start_time") < holdout_start).alias("is_training"),
        )
    )


def build_transit_examples(
    cmes: DataFrame,
    analyses: DataFrame,
    storms: DataFrame,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Build one example per storm and earlier linked CME, labelled by transit time in hours."""
    measurements = cmes.select("cme_id", "start_time").join(
        _average_measurements(analyses), "cme_id", "left"
    )
    speed = F.when(
        F.isnotnull("speed"), F.greatest("speed", F.lit(_SLOW_WIND_KM_PER_SECOND))
    )
    return (
        lookup_join(storm_causes(storms), measurements, "cme_id", "inner")
        .filter(F.col("storm_time") > F.col("start_time"))
        .select(
            "gst_id",
            "cme_id",
            (minutes_between("start_time", "storm_time") / 60).alias("label"),
            _inputs_with_missing_indicators(
                1000 / speed, F.log(speed), F.col("half_angle")
            ),
            (utc_date("storm_time") < holdout_start).alias("is_training"),
        )
    )


def _average_measurements(analyses: DataFrame) -> DataFrame:
    """Average each CME's valid measurements across its analyses."""
    latitude = F.abs("latitude")
    longitude = F.abs("longitude")
    return analyses.groupBy("cme_id").agg(
        F.avg(plausible_speed()).alias("speed"),
        F.avg(plausible_half_angle()).alias("half_angle"),
        F.avg(F.when(latitude <= 90, latitude)).alias("off_equator"),
        F.avg(F.when(longitude <= 180, longitude)).alias("off_meridian"),
    )


def _inputs_with_missing_indicators(*values: Column) -> Column:
    """Zero-fill nulls and add missing indicators, so a linear model can learn imputed values."""
    return input_array(
        *(F.coalesce(value, F.lit(0)) for value in values), *map(F.isnull, values)
    )


def _null_if_out_of_range(col_name: str, max_value: float) -> Column:
    return F.when(
        (F.col(col_name) > 0) & (F.col(col_name) <= max_value), F.col(col_name)
    )
