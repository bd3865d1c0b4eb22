"""As-of joins: match each row to the latest candidate at or before its timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.times import period_number
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import first_per_key

_MIN_BUCKET_DURATION = timedelta(days=1)


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    row_time: str,
    candidate_time: str,
    tolerance: timedelta,
    tie_break: str,
) -> DataFrame:
    """Left-join each row to the latest candidate with the same key, at most `tolerance` earlier.

    Candidate columns are null for unmatched rows; null keys and timestamps never match. Among
    candidates with the same timestamp, the one with the smallest `tie_break` is selected.

    To avoid a many-to-many join, both sides are deduplicated by key and timestamp and scanned in
    time order. Time buckets of about a day distribute a hot key over many tasks.
    """
    bucket_duration = max(tolerance, _MIN_BUCKET_DURATION)
    value_cols = [name for name in candidates.columns if name != key]
    expiry = F.col(candidate_time) + F.lit(tolerance)
    buckets = F.sequence(
        period_number(candidate_time, bucket_duration),
        period_number(expiry, bucket_duration),
    )
    bucketed_candidates = first_per_key(
        candidates.dropna(subset=[key, candidate_time]),
        [key, candidate_time],
        tie_break,
    ).select(
        key,
        F.col(candidate_time).alias("_time"),
        F.struct(*value_cols).alias("_offer"),
        F.explode(buckets).alias("_block"),
    )
    probes = (
        df.select(key, F.col(row_time).alias("_time"))
        .dropna()
        .distinct()
        .withColumn("_block", period_number("_time", bucket_duration))
    )
    is_probe = F.isnull("_offer")
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_time", is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        union_by_name([bucketed_candidates, probes])
        .withColumn("_match", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(
            is_probe
            & (F.col("_time") <= F.col("_match")[candidate_time] + F.lit(tolerance))
        )
        .select(key, F.col("_time").alias(row_time), "_match.*")
    )
    return lookup_join(df, matches, [key, row_time])
