"""Column expressions for the Kp geomagnetic activity index and aurora visibility."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, as_column, nan_to_null

MAX_KP = 9
STORM_KP = 5
STRONG_STORM_KP = 7
KP_PERIOD = timedelta(hours=3)


def is_valid_kp(kp_index: ColumnLike) -> Column:
    """Check whether Kp is between 0 and 9, which excludes NaN and fill values such as -1 or 99."""
    return as_column(kp_index).between(0, MAX_KP)


def aurora_chance(kp_index: ColumnLike) -> Column:
    """Return `high` for Kp >= 7, `moderate` for Kp >= 5, else `low` (including null and NaN)."""
    cleaned_kp = nan_to_null(kp_index)
    return (
        F.when(cleaned_kp >= STRONG_STORM_KP, "high")
        .when(cleaned_kp >= STORM_KP, "moderate")
        .otherwise("low")
    )


def parse_scale_level(storm_scales: ColumnLike, letter: str) -> Column:
    """Extract a scale's level (0-5) from a string like `R1 S0 G2`, or return null if missing."""
    return F.regexp_extract(
        storm_scales, rf"(?:\A| ){letter}([0-5])(?: |\z)", 1
    ).try_cast("int")
