"""Build examples for forecasting a storm's next Kp reading from its previous readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.functions.times import utc_date
from heliospark.models.training import HOLDOUT_START, input_array
from heliospark.operators.ordering import sort_into_slices, with_preceding
from heliospark.plans.storms import filter_valid_readings

# A storm intensifies over its first readings and then decays, so each gets an indicator feature.
_ONSET_READINGS = (1, 2, 3)


def build_next_kp_examples(
    readings: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Build one example per valid reading except each storm's first, labelled by its Kp index."""
    valid_df = filter_valid_readings(readings).select(
        "gst_id", "observed_time", "kp_id", "kp_index"
    )
    history = with_preceding(
        sort_into_slices(valid_df, "gst_id", "observed_time", "kp_id"),
        ["gst_id"],
        previous=["kp_index"],
        sums={"earlier_readings": F.lit(1)},
    )
    previous_kp = F.col("previous.kp_index")
    prior_count = F.col("earlier_readings")
    return history.filter(prior_count > 0).select(
        "kp_id",
        previous_kp.alias("previous_kp"),
        F.col("kp_index").alias("label"),
        input_array(
            previous_kp,
            F.log(prior_count),
            *(prior_count == n for n in _ONSET_READINGS),
        ),
        (utc_date("observed_time") < holdout_start).alias("is_training"),
    )
