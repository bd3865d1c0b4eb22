"""Typed staging views of the raw tables: snake-case names, parsed timestamps and the same rows."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.solar import class_letter, class_magnitude
from heliospark.functions.times import is_malformed_feed_time, parse_feed_time
from heliospark.operators.frames import union_by_name
from heliospark.schemas import FLARES, RawTable

_COLUMN_NAME_OVERRIDES = {"activityID": "cme_id", "time21_5": "time_21_5"}


def view_name(table: RawTable) -> str:
    """Return the name of a raw table's staging view, such as `stg_flr`."""
    return "stg_" + table.name.removeprefix("raw_")


def staged_name(raw_column: str) -> str:
    """Return the name of a raw column in its staging view."""
    snake_case = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", raw_column).lower()
    return _COLUMN_NAME_OVERRIDES.get(raw_column, snake_case)


def stage(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Rename a raw table's columns and parse its timestamps; malformed timestamps become null.

    Flares also get their class split into `flare_class` and `flare_magnitude`.
    """
    column_names = table.columns
    if table is FLARES:
        column_names.remove("instruments")
        column_names.insert(column_names.index("linkedEvents"), "instruments")
    return raw_df.select(
        *(column for name in column_names for column in _staged_columns(table, name))
    )


def count_malformed_times(raw_tables: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Count malformed timestamps in each column that has any, with one `example` value."""
    return (
        union_by_name(
            df.unpivot([], table.time_columns, "column_name", "text").withColumn(
                "table_name", F.lit(table.name)
            )
            for table, df in raw_tables.items()
        )
        .filter(is_malformed_feed_time("text"))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("malformed_values"), F.max("text").alias("example"))
    )


def describe_model(name: str, kind: str, df: DataFrame, time_column: str) -> DataFrame:
    """Return one row with a view's or table's row count and the range of its `time_column`."""
    return df.agg(
        F.lit(name).alias("model"),
        F.lit(kind).alias("kind"),
        F.count("*").alias("row_count"),
        F.count(time_column).alias("timed_rows"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    )


@cache
def _staged_columns(table: RawTable, name: str) -> list[Column]:
    value = parse_feed_time(name) if name in table.time_columns else F.col(name)
    columns = [value.alias(staged_name(name))]
    if name == "classType":
        columns.append(class_letter(name).alias("flare_class"))
        columns.append(class_magnitude(name).alias("flare_magnitude"))
    return columns
