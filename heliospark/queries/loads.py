"""Queries that load the landed responses into a warehouse and return the resulting rows.

The data folder's raw tables seed the warehouse and are not modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.jobs.catch_up import catch_up, read_load_log
from heliospark.jobs.load import load_responses
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.plans.feed_audit import diff_impacts
from heliospark.plans.flatten import flatten
from heliospark.plans.loading import BY_LOAD_DAY
from heliospark.queries.inputs import resolve_output_folder, read_validated_responses
from heliospark.schemas import (
    ANALYSES,
    CMES,
    FEED_RESPONSES,
    FEEDS,
    FLARES,
    IMPACTS,
    KP_READINGS,
    STORMS,
    RawTable,
)
from heliospark.sources.feeds import validate_responses
from heliospark.sources.tables import read_table
from heliospark.storage.scratch import materialize
from heliospark.storage.warehouse import Warehouse

# The most descriptive column of each table, used as the row label in listings.
_LABEL_COLUMNS = {CMES: "sourceLocation", ANALYSES: "type", IMPACTS: "location"}


def load_flares(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the flare responses, so that revisions replace rows and reruns are idempotent."""
    return (
        _load_warehouse(spark, data_dir, output_dir, FEEDS["FLR"])
        .raw(FLARES)
        .drop("load_day")
    )


def load_cme_family(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the CME responses into their four tables and return the union of their rows."""
    warehouse = _load_warehouse(spark, data_dir, output_dir, FEEDS["CME"])

    def col_or_null(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None).cast("string")

    return union_by_name(
        warehouse.raw(table).select(
            F.lit(table.name).alias("table_name"),
            col_or_null(table.key if table.keyed else None).alias("row_key"),
            col_or_null(table.parent.key if table.parent else None).alias("parent_key"),
            col_or_null(table.main_time).alias("time_text"),
            col_or_null(_LABEL_COLUMNS.get(table)).alias("label"),
            "response_id",
        )
        for table in FEEDS["CME"]
    )


def load_storm_family(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the storm responses and return the full outer join of storms and their readings."""
    warehouse = _load_warehouse(spark, data_dir, output_dir, FEEDS["GST"])
    storms = warehouse.raw(STORMS).select(
        "gstID",
        "startTime",
        "submissionTime",
        "versionId",
        F.col("response_id").alias("storm_response_id"),
    )
    readings = warehouse.raw(KP_READINGS).select(
        *KP_READINGS.columns, F.col("response_id").alias("reading_response_id")
    )
    # Spark cannot split a skewed key in a full outer join, so union an anti join and a lookup join.
    unmatched_storms = storms.join(
        readings.select("gstID").distinct(), "gstID", "left_anti"
    )
    return union_by_name([unmatched_storms, lookup_join(readings, storms, "gstID")])


def replace_impact_groups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace the impacts of each model run that has incoming impacts, and report the changes."""
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir), seed_dir=data_dir
    )
    existing = warehouse.raw(IMPACTS)
    incoming = materialize(
        flatten(read_validated_responses(spark, data_dir, [IMPACTS.feed]), IMPACTS)
    )
    warehouse.merge(IMPACTS, incoming)
    warehouse.commit()
    return diff_impacts(incoming, existing)


def resume_stopped_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stop_after: date = date(2024, 3, 4),
) -> DataFrame:
    """Simulate an interrupted catch-up and a restart, and return each table's row count per load.

    The first run completes the loads through `stop_after`. It is interrupted during the later
    loads, with their flares written but not committed. The second run resumes from the output
    folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    responses = read_table(spark, data_dir, FEED_RESPONSES)

    interrupted = Warehouse(spark, folder, seed_dir=data_dir)
    catch_up(interrupted, responses, through=stop_after)
    pending = validate_responses(
        responses.filter(F.col("end_date") > stop_after), [FLARES.feed]
    )
    interrupted.merge(FLARES, flatten(pending, FLARES), BY_LOAD_DAY)

    restarted = Warehouse(spark, folder, seed_dir=data_dir)
    catch_up(restarted, responses)
    return read_load_log(restarted).drop("last_response_id")


def _load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Sequence[RawTable],
) -> Warehouse:
    warehouse = Warehouse(
        spark, resolve_output_folder(spark, output_dir), seed_dir=data_dir
    )
    load_responses(warehouse, read_table(spark, data_dir, FEED_RESPONSES), tables)
    return warehouse
