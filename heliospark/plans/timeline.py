"""The event timeline: flares, CMEs and storms in a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.operators.frames import union_by_name
from heliospark.plans.staging import staged_name
from heliospark.schemas import CMES, FLARES, STORMS, RawTable


def flares_to_events(flares: DataFrame) -> DataFrame:
    """Convert flares to events at their peak time. Severity is the numeric part of the class."""
    description = F.concat(F.lit("Class "), "class_type", F.lit(" solar flare"))
    return _to_events(flares, FLARES, description, F.col("flare_magnitude"))


def cmes_to_events(cmes: DataFrame) -> DataFrame:
    """Convert CMEs to events at their start time, with any source location in the description."""
    location_suffix = F.concat(
        F.lit("from "), F.nullif(F.col("source_location"), F.lit(""))
    )
    description = F.concat_ws(" ", F.lit("Coronal mass ejection"), location_suffix)
    return _to_events(cmes, CMES, description, F.lit(None))


def storms_to_events(storms: DataFrame) -> DataFrame:
    """Convert storms to events at their start time."""
    return _to_events(storms, STORMS, F.lit("Geomagnetic storm"), F.lit(None))


def build_timeline(flares: DataFrame, cmes: DataFrame, storms: DataFrame) -> DataFrame:
    """Return one event per staged row, unsorted. IDs are not deduplicated across tables."""
    return union_by_name(
        [flares_to_events(flares), cmes_to_events(cmes), storms_to_events(storms)]
    )


def sort_newest_first(events: DataFrame, *group_columns: str) -> DataFrame:
    """Sort events by `group_columns`, then descending time (nulls last), then ID and type."""
    return events.orderBy(
        *group_columns, F.desc_nulls_last("event_time"), "event_id", "event_type"
    )


def _to_events(
    staged_df: DataFrame, table: RawTable, description: Column, severity: Column
) -> DataFrame:
    return staged_df.select(
        F.col(staged_name(table.key)).alias("event_id"),
        F.lit(table.feed).alias("event_type"),
        F.col(staged_name(table.main_time)).alias("event_time"),
        description.alias("description"),
        severity.cast("double").alias("severity_score"),
    )
