"""Queries that build the marts from the raw tables, or report on those tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from heliospark.jobs import transform
from heliospark.jobs.reconcile import FINDINGS, reconcile
from heliospark.jobs.transform import OUTLOOK, TIMELINE
from heliospark.operators.frames import union_by_name
from heliospark.operators.ordering import with_parquet_slices, with_position
from heliospark.plans import quality
from heliospark.plans.outlook import build_daily_outlooks
from heliospark.plans.staging import describe_model, staged_name, view_name
from heliospark.queries.inputs import RUN_TIME, get_output_store, read_raw, read_staged
from heliospark.schemas import BACKFILL_RESPONSES, EVENT_TABLES, KP_READINGS, RAW_TABLES
from heliospark.sources.tables import read_table

DEFECTS = "defective_rows"


def event_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write flares, CMEs and storms as one table, newest first, and return it with row numbers."""
    staged = transform.create_staging_views(
        read_raw(spark, data_dir, *EVENT_TABLES), strict=strict
    )
    store = get_output_store(spark, output_dir)
    transform.write_timeline(staged, store)
    store.commit()
    return with_position(with_parquet_slices(store.read(TIMELINE)))


def aurora_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the aurora chance derived from the latest storm reading."""
    (readings,) = read_staged(spark, data_dir, KP_READINGS)
    store = get_output_store(spark, output_dir)
    transform.write_outlook({KP_READINGS: readings}, store, run_time)
    store.commit()
    return store.read(OUTLOOK)


def outlook_history(
    spark: SparkSession, data_dir: str, *, through: date = RUN_TIME.date()
) -> DataFrame:
    """Reconstruct every daily run's outlook, with the age of the reading it was based on."""
    return build_daily_outlooks(*read_staged(spark, data_dir, KP_READINGS), through)


def build_warehouse_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Create the seven staging views, rebuild both marts, and return a summary of each."""
    store = get_output_store(spark, output_dir)
    raw_tables = read_raw(spark, data_dir, *RAW_TABLES)
    views = [
        describe_model(view_name(table), "view", df, staged_name(table.main_time))
        for table, df in transform.transform(
            raw_tables, store, run_time, strict=strict
        ).items()
    ]
    marts = [
        describe_model(TIMELINE, "table", store.read(TIMELINE), "event_time"),
        describe_model(OUTLOOK, "table", store.read(OUTLOOK), "last_observed_time"),
    ]
    return union_by_name(views + marts)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table, as reported by a load."""
    return quality.row_counts(read_raw(spark, data_dir, *RAW_TABLES))


def warehouse_quality_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count each raw table's rows and defects, and write the defective rows to a separate table."""
    raw_tables = read_raw(spark, data_dir, *RAW_TABLES)
    store = get_output_store(spark, output_dir)
    store.write(DEFECTS, quality.find_defects(raw_tables))
    store.commit()
    return quality.build_defect_report(
        quality.row_counts(raw_tables), store.read(DEFECTS)
    )


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the raw tables against a backfill to find missing, outdated or withdrawn rows."""
    store = get_output_store(spark, output_dir)
    responses = read_table(spark, data_dir, BACKFILL_RESPONSES)
    reconcile(read_raw(spark, data_dir, *RAW_TABLES), responses, store)
    return store.read(FINDINGS)
