"""Row counts and data quality checks for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import any_of
from heliospark.functions.json_text import is_array_or_json_null
from heliospark.functions.times import is_malformed_feed_time
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.schemas import RawTable
from heliospark.storage.scratch import materialize

DEFECT_REASONS = ("repeated", "orphan", "malformed_time", "bad_json")


def row_counts(raw_tables: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Return each table's `table_name` and `row_count`, with zero for an empty table."""
    return union_by_name(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in raw_tables.items()
    )


def find_defects(raw_tables: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Return each defective row as JSON, once per `reason`, with the count of affected `rows`.

    Missing and duplicate keys are computed from the key columns alone and materialised. As long as
    there are few, Spark broadcasts them, so the wide rows are scanned without being shuffled.
    """
    invalid_keys = materialize(_find_duplicate_or_missing_keys(raw_tables))
    return union_by_name(
        _find_table_defects(table, df, invalid_keys) for table, df in raw_tables.items()
    )


def build_defect_report(counts: DataFrame, defects: DataFrame) -> DataFrame:
    """Report each table's row count and its number of defective rows per reason."""

    def count_defects(reason: str) -> Column:
        defect_count = F.when(F.col("reason") == reason, F.col("rows")).otherwise(0)
        return F.sum(defect_count).alias(f"{reason}_rows")

    return (
        union_by_name([counts, defects.select("table_name", "reason", "rows")])
        .groupBy("table_name")
        .agg(F.max("row_count").alias("row_count"), *map(count_defects, DEFECT_REASONS))
    )


def _find_duplicate_or_missing_keys(
    raw_tables: Mapping[RawTable, DataFrame],
) -> DataFrame:
    """Find duplicate primary keys, and foreign keys that are missing from their parent table."""

    def select_keys(df: DataFrame, key_table: RawTable, copies: int) -> DataFrame:
        keys = df.select(F.lit(key_table.name), key_table.key, F.lit(copies))
        return keys.toDF("table_name", "key", "copies")

    primary_keys = [
        select_keys(df, table, 1) for table, df in raw_tables.items() if table.keyed
    ]
    foreign_keys = [
        select_keys(df, table.parent, 0)
        for table, df in raw_tables.items()
        if table.parent
    ]
    key_counts = (
        union_by_name(primary_keys + foreign_keys)
        .groupBy("table_name", "key")
        .agg(F.sum("copies").alias("copies"))
    )
    return key_counts.filter(F.col("copies") != 1)


def _find_table_defects(
    table: RawTable, df: DataFrame, invalid_keys: DataFrame
) -> DataFrame:
    def filter_invalid_keys(key_table: RawTable, condition: Column) -> DataFrame:
        matching_keys = invalid_keys.filter(
            (F.col("table_name") == key_table.name) & condition
        )
        return matching_keys.select(F.col("key").alias(key_table.key))

    def to_defect_records(
        defective_rows: DataFrame, reason: Column, count: Column
    ) -> DataFrame:
        return defective_rows.select(
            F.lit(table.name).alias("table_name"),
            reason.alias("reason"),
            F.col(table.key).alias("row_key"),
            F.to_json(F.struct(table.columns), {"ignoreNullFields": "false"}).alias(
                "row_json"
            ),
            count.cast("bigint").alias("rows"),
        )

    checks = {
        "malformed_time": any_of(map(is_malformed_feed_time, table.time_columns)),
        "bad_json": any_of(~is_array_or_json_null(name) for name in table.json_columns),
    }
    rows_to_check = df
    if table.parent:
        missing_parent_keys = filter_invalid_keys(
            table.parent, F.col("copies") == 0
        ).withColumn("is_orphan", F.lit(True))
        rows_to_check = lookup_join(df, missing_parent_keys, table.parent.key)
        checks["orphan"] = F.col("is_orphan")
    reasons = F.array(*(F.when(failed, reason) for reason, failed in checks.items()))
    invalid_rows = rows_to_check.filter(any_of(checks.values()))
    row_defects = to_defect_records(
        invalid_rows, F.explode(F.array_compact(reasons)), F.lit(1)
    )

    # Only rows with a duplicate key need a full-row comparison.
    if table.keyed:
        df = lookup_join(
            df, filter_invalid_keys(table, F.col("copies") > 1), table.key, "left_semi"
        )
    duplicates = df.groupBy(table.columns).count().filter(F.col("count") > 1)
    return row_defects.unionByName(
        to_defect_records(duplicates, F.lit("repeated"), F.col("count") - 1)
    )
