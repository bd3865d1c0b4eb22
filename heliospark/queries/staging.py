"""Queries that expose one staging view each, such as `stg_flr`.

Malformed timestamps are reported and set to null. With `strict` they raise an error instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliospark.jobs.transform import create_staging_views
from heliospark.queries.inputs import read_raw
from heliospark.schemas import (
    ANALYSES,
    CMES,
    FLARES,
    IMPACTS,
    KP_READINGS,
    MODEL_RUNS,
    STORMS,
    RawTable,
)


def stage_flares(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of flares, with the class split into letter and magnitude."""
    return _create_staging_view(spark, data_dir, FLARES, strict)


def stage_cmes(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of CMEs."""
    return _create_staging_view(spark, data_dir, CMES, strict)


def stage_analyses(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of CME analyses."""
    return _create_staging_view(spark, data_dir, ANALYSES, strict)


def stage_model_runs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of solar-wind model runs."""
    return _create_staging_view(spark, data_dir, MODEL_RUNS, strict)


def stage_impacts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of predicted impacts."""
    return _create_staging_view(spark, data_dir, IMPACTS, strict)


def stage_storms(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of storms."""
    return _create_staging_view(spark, data_dir, STORMS, strict)


def stage_kp_readings(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Create the typed staging view of storm Kp readings."""
    return _create_staging_view(spark, data_dir, KP_READINGS, strict)


def _create_staging_view(
    spark: SparkSession, data_dir: str, table: RawTable, strict: bool
) -> DataFrame:
    return create_staging_views(read_raw(spark, data_dir, table), strict=strict)[table]
