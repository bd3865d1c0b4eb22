"""Queries over the landed feed responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heliospark.jobs.load import validate_for_load, quarantine_rejected
from heliospark.plans import feed_audit, request_ranges
from heliospark.plans.flatten import (
    TRAILING_DAYS,
    extract_delivered_events,
    flatten,
    filter_by_start_window,
)
from heliospark.queries.inputs import (
    get_output_store,
    read_validated_responses,
    read_raw,
)
from heliospark.schemas import (
    ANALYSES,
    CMES,
    FEED_RESPONSES,
    FLARES,
    IMPACTS,
    KP_READINGS,
    MODEL_RUNS,
    STORMS,
    RawTable,
)
from heliospark.sources.tables import read_table
from heliospark.storage.scratch import materialize


def validate_feed_responses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed response and write the rejected ones to a quarantine table."""
    validated = validate_for_load(read_table(spark, data_dir, FEED_RESPONSES))
    results = materialize(
        validated.select(*FEED_RESPONSES.columns, "verdict", "record_count")
    )
    store = get_output_store(spark, output_dir)
    quarantine_rejected(store, results)
    store.commit()
    return results.select("response_id", "feed", "verdict", "record_count")


def flatten_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered flare record."""
    return _read_deliveries(spark, data_dir, FLARES)


def flatten_cmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered CME record, excluding nested analyses."""
    return _read_deliveries(spark, data_dir, CMES)


def flatten_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered analysis, with its parent CME ID."""
    return _read_deliveries(spark, data_dir, ANALYSES)


def flatten_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered model run, with its parent analysis key."""
    return _read_deliveries(spark, data_dir, MODEL_RUNS)


def flatten_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered impact prediction, with its model run key."""
    return _read_deliveries(spark, data_dir, IMPACTS)


def flatten_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered storm record, excluding nested readings."""
    return _read_deliveries(spark, data_dir, STORMS)


def flatten_kp_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per delivered Kp reading, keyed by storm and array index."""
    return _read_deliveries(spark, data_dir, KP_READINGS).drop(KP_READINGS.position)


def trailing_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = date(2024, 3, 5),
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Return the delivered events that start within the trailing request window for `as_of`."""
    events = filter_by_start_window(
        extract_delivered_events(read_validated_responses(spark, data_dir)), as_of, days
    )
    return events.select("response_id", "record_pos", "feed", "event_id", "start_time")


def feed_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates not covered by any accepted response, so that they can be backfilled."""
    return request_ranges.compute_date_coverage(
        read_validated_responses(spark, data_dir)
    )


def revisions_by_event_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts and revisions by event age at load time, to size the trailing window."""
    return request_ranges.count_changes_by_age(
        read_validated_responses(spark, data_dir)
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields that loads ignore and expected fields that are missing."""
    return feed_audit.profile_fields(read_validated_responses(spark, data_dir))


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each event's revision history from the overlapping loads that overwrite the event."""
    return feed_audit.build_revision_history(read_validated_responses(spark, data_dir))


def leftover_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale child rows that are still stored although their parent no longer lists them."""
    child_tables = read_raw(spark, data_dir, ANALYSES, MODEL_RUNS, IMPACTS, KP_READINGS)
    return feed_audit.find_stale_child_rows(
        read_validated_responses(spark, data_dir, ["CME", "GST"]), child_tables
    )


def _read_deliveries(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    return flatten(read_validated_responses(spark, data_dir, [table.feed]), table).drop(
        "load_day"
    )
