"""Coronal mass ejections (CMEs) with their analyses, model runs and predicted impacts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import finite_or_null, nan_to_null
from heliospark.functions.kp import aurora_chance, is_valid_kp
from heliospark.functions.times import ALL, time_desc_key, minutes_between, month_label
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import first_per_key
from heliospark.operators.sessions import assign_sessions
from heliospark.plans.links import storm_causes
from heliospark.plans.storms import filter_valid_readings

ALERT_MARGIN = timedelta(hours=6)

# Columns holding a model run's predicted Kp for each magnetic field angle.
_EXPECTED_KP = ("kp_18", "kp_90", "kp_135", "kp_180")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def select_best_analyses(cmes: DataFrame, analyses: DataFrame) -> DataFrame:
    """Join each CME to its best analysis, ranked by `is_most_accurate`, then latest submission."""
    measurement = F.struct(
        "analysis_link",
        "is_most_accurate",
        "speed",
        "half_angle",
        "latitude",
        "longitude",
    )
    sort_key = F.struct(
        ~F.col("is_most_accurate").eqNullSafe(True),
        time_desc_key("submission_time"),
        "analysis_link",
    )
    best_analyses = analyses.groupBy("cme_id").agg(
        F.count("*").alias("analyses"), F.min_by(measurement, sort_key).alias("best")
    )
    return cmes.join(best_analyses, "cme_id", "left").select(
        "cme_id",
        "start_time",
        F.coalesce("analyses", F.lit(0)).alias("analyses"),
        "best.*",
    )


def estimate_speed_quantiles(analyses: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate speed quantiles per month and overall, with a rank error of 1 / `accuracy`."""
    periods = F.array(month_label("time_21_5"), F.lit(ALL))
    summary = (
        analyses.filter(finite_or_null("speed") > 0)
        .select(F.explode(periods).alias("period"), "speed")
        .groupBy("period")
        .agg(
            F.count("*").alias("analyses"),
            F.percentile_approx("speed", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
            F.max("speed").alias("max_speed"),
        )
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return summary.select("period", "analyses", *quantiles, "max_speed")


def build_impact_forecasts(
    cmes: DataFrame, analyses: DataFrame, runs: DataFrame, impacts: DataFrame
) -> DataFrame:
    """Join each predicted impact to its run, analysis and CME, keeping orphaned impacts."""
    # Join from parent to child so that the impacts are shuffled only once.
    joined = cmes.select("cme_id", "start_time", "source_location")
    for children in (
        analyses.select("analysis_link", "cme_id", "is_most_accurate", "speed"),
        runs.select("enlil_link", "analysis_link", "model_completion_time"),
        impacts.select("enlil_link", "location", "arrival_time", "is_glancing_blow"),
    ):
        joined = lookup_join(children, joined, joined.columns[0])
    return joined.withColumns(
        {
            "transit_minutes": minutes_between("start_time", "arrival_time"),
            "warning_minutes": minutes_between("model_completion_time", "arrival_time"),
        }
    )


def get_earth_arrivals(analyses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the CMEs whose latest model run predicts an Earth arrival, with the aurora chance.

    If the latest run predicts a miss, it supersedes all earlier runs.
    """
    return _get_latest_predictions(analyses, runs).dropna(subset="arrival_time")


def compare_forecast_outcomes(
    analyses: DataFrame, runs: DataFrame, storms: DataFrame, readings: DataFrame
) -> DataFrame:
    """Build a confusion matrix of predicted versus observed aurora chance for modelled CMEs.

    The prediction comes from the latest run, and is `none` for a miss. The observation is based on
    the peak Kp across all storms linked to the CME, and is `none` if there are no linked storms.
    """
    peaks = (
        filter_valid_readings(readings)
        .groupBy("gst_id")
        .agg(F.max("kp_index").alias("peak_kp"))
    )
    observed = (
        lookup_join(storm_causes(storms), peaks, "gst_id")
        .groupBy("cme_id")
        .agg(F.max("peak_kp").alias("peak_kp"))
        .withColumn("observed_chance", aurora_chance("peak_kp"))
    )
    predicts_hit = F.isnotnull("arrival_time")
    kp_error = F.when(
        predicts_hit & is_valid_kp("max_kp"), F.col("max_kp") - F.col("peak_kp")
    )
    return (
        _get_latest_predictions(analyses, runs)
        .withColumn("predicted_chance", F.when(predicts_hit, F.col("aurora_chance")))
        .join(observed, "cme_id", "left")
        .fillna("none", ["predicted_chance", "observed_chance"])
        .groupBy("predicted_chance", "observed_chance")
        .agg(F.count("*").alias("cmes"), F.avg(kp_error).alias("mean_kp_error"))
    )


def compute_arrival_errors(
    analyses: DataFrame, runs: DataFrame, storms: DataFrame
) -> DataFrame:
    """Compare each predicted Earth arrival with the first storm linked to the run's CME."""
    first_storms = first_per_key(
        storm_causes(storms.dropna(subset="start_time")),
        ["cme_id"],
        "storm_time",
        "gst_id",
    )
    predictions = runs.withColumnRenamed(
        "estimated_shock_arrival_time", "predicted_time"
    )
    predictions = _with_cme_id(predictions.dropna(subset="predicted_time"), analyses)
    return lookup_join(predictions, first_storms, "cme_id", "inner").select(
        "enlil_link",
        "cme_id",
        "gst_id",
        "predicted_time",
        "storm_time",
        minutes_between("storm_time", "predicted_time").alias("error_minutes"),
        minutes_between("model_completion_time", "storm_time").alias("lead_minutes"),
    )


def compute_alert_periods(
    impacts: DataFrame, margin: timedelta = ALERT_MARGIN
) -> DataFrame:
    """Return the contiguous periods within `margin` of a predicted impact, per location."""
    valid_impacts = impacts.filter(
        (F.col("location") != "") & F.isnotnull("arrival_time")
    )
    return (
        assign_sessions(valid_impacts, ["location"], "arrival_time", 2 * margin)
        .groupBy("location", "session_no")
        .agg(
            (F.min("arrival_time") - F.lit(margin)).alias("period_start"),
            (F.max("arrival_time") + F.lit(margin)).alias("period_end"),
            F.count("*").alias("impacts"),
            F.count_distinct("enlil_link").alias("runs"),
            F.count_if(~F.col("is_glancing_blow")).alias("direct_impacts"),
        )
        .drop("session_no")
    )


def _get_latest_predictions(analyses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each modelled CME's latest run and the range of arrival times across all its runs."""
    arrival = F.col("estimated_shock_arrival_time")
    prediction = F.struct(
        "enlil_link",
        arrival.alias("arrival_time"),
        "is_earth_gb",
        F.greatest(*map(nan_to_null, _EXPECTED_KP)).alias("max_kp"),
    )
    sort_key = F.struct(time_desc_key("model_completion_time"), "enlil_link")
    return (
        _with_cme_id(runs, analyses)
        .groupBy("cme_id")
        .agg(
            F.min_by(prediction, sort_key).alias("newest"),
            F.min(arrival).alias("earliest_arrival"),
            F.max(arrival).alias("latest_arrival"),
        )
        .withColumn("aurora_chance", aurora_chance("newest.max_kp"))
        .select(
            "cme_id", "newest.*", "aurora_chance", "earliest_arrival", "latest_arrival"
        )
    )


def _with_cme_id(runs: DataFrame, analyses: DataFrame) -> DataFrame:
    return lookup_join(
        runs, analyses.select("analysis_link", "cme_id"), "analysis_link", "inner"
    )
