"""Merge delivered rows into the raw tables and project the resulting row counts.

Each stored row records the `response_id` and `load_day` of the response that wrote it; both are
null for seed rows that predate any load. These columns determine precedence between stored and
delivered rows, so loading is idempotent and independent of the order responses are applied in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import last_group_per_key, last_per_key
from heliospark.plans.quality import row_counts
from heliospark.schemas import RawTable

# Sort keys that determine which delivery takes precedence.
BY_RESPONSE = ("response_id",)
BY_LOAD_DAY = ("load_day", "response_id")

_KEY_COLUMNS = ["table_name", "row_key"]


def latest_versions(
    versions: DataFrame, table: RawTable, order: Sequence[str] = BY_RESPONSE
) -> DataFrame:
    """Deduplicate the union of stored and delivered rows to the latest version of each key.

    Keyed tables keep the last row per key; other tables keep all rows of the key's last response.
    Position columns are populated in delivered rows and null in stored rows.
    """
    if table.keyed:
        return last_per_key(versions, [table.key], *order, *table.positions)
    # A replayed response ties with the rows it already wrote; break the tie to avoid duplicates.
    flagged = versions.withColumn("is_stored", F.isnull(table.position))
    return last_group_per_key(flagged, table.key, *order, "is_stored").drop("is_stored")


def project_row_counts(
    stored: Mapping[RawTable, DataFrame],
    delivered: Mapping[RawTable, DataFrame],
    load_days: Column,
) -> DataFrame:
    """Compute each table's row count after each daily load, without applying the loads.

    Args:
        load_days: An array of load dates, including those that deliver no rows.
    """
    base_counts = row_counts(stored).select("*", F.explode(load_days).alias("load_day"))
    cumulative_delta = F.sum("row_change").over(
        Window.partitionBy("table_name").orderBy("load_day")
    )
    return (
        union_by_name(
            [
                base_counts.withColumn("row_change", F.lit(0)),
                _compute_row_count_deltas(stored, delivered),
            ]
        )
        .groupBy("load_day", "table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            F.sum("row_change").alias("row_change"),
        )
        .withColumn("row_count", F.col("row_count") + cumulative_delta)
    )


def _compute_row_count_deltas(
    stored: Mapping[RawTable, DataFrame], delivered: Mapping[RawTable, DataFrame]
) -> DataFrame:
    """Compute the `row_change` for each load and delivered key.

    A load sets a key's row count to one, or to the number of impacts in its last response.
    """
    incoming_keys = _union_table_keys(delivered, is_stored=False)
    affected_keys = lookup_join(
        _union_table_keys(stored, is_stored=True),
        incoming_keys.select(_KEY_COLUMNS).distinct(),
        _KEY_COLUMNS,
        "left_semi",
    )
    is_keyed = F.col("table_name").isin([table.name for table in stored if table.keyed])
    # Seed rows have a null `response_id`, which `max_by` ignores unless it is wrapped in a struct.
    key_row_count = F.when(is_keyed, 1).otherwise(
        F.max_by("count", F.struct("response_id"))
    )
    version_counts = (
        union_by_name([affected_keys, incoming_keys])
        .groupBy(incoming_keys.columns)
        .count()
        .groupBy(*_KEY_COLUMNS, "is_stored", "load_day")
        .agg(
            key_row_count.alias("size"),
            F.struct("load_day", F.max("response_id")).alias("version"),
        )
    )
    # Each key now has at most one row per load, plus one for its stored version.
    key_window = Window.partitionBy(_KEY_COLUMNS)
    stored_version = F.max(F.when(F.col("is_stored"), F.col("version"))).over(
        key_window
    )
    delta = F.col("size") - F.lag("size", default=0).over(key_window.orderBy("version"))
    return (
        version_counts.withColumn(
            "is_newer", F.coalesce(F.col("version") > stored_version, F.lit(True))
        )
        .filter(F.col("is_stored") | F.col("is_newer"))
        .withColumn("row_change", delta)
        .filter(~F.col("is_stored"))
        .select("table_name", "load_day", "row_change")
    )


def _union_table_keys(
    tables: Mapping[RawTable, DataFrame], is_stored: bool
) -> DataFrame:
    return union_by_name(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.lit(is_stored).alias("is_stored"),
            "load_day",
            "response_id",
        )
        for table, df in tables.items()
    )
