"""Distributed row numbering and running aggregates over sorted data.

A regular window sends all rows of a group, or of the table, to one task. Here the rows are first
sorted into many files of similar size, called slices, which may begin and end anywhere within
a group. Each slice is processed independently, and one summary row per slice carries counts and
running aggregates across slice boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike
from heliospark.operators.joins import lookup_join
from heliospark.storage.scratch import materialize

_SLICE_COLUMN = "_slice"
_SLICE_ROW_COLUMN = "_slice_row"
_MOST_FILES_TO_BROADCAST = 200_000
_PART_FILE = re.compile(r"part-(\d+)-.+[-.]c(\d+)\.")


def place_in_write(file_name: str) -> tuple[int, int]:
    """Parse `part-00012-<job>-c003.json` into a (task, counter) sort key for one write's files."""
    task, counter = _PART_FILE.match(file_name).groups()
    return int(task), int(counter)


def sort_into_slices(df: DataFrame, *order: ColumnLike) -> DataFrame:
    """Sort rows into scratch files and add each row's slice ID and index within the slice.

    Range partition boundaries are sampled. Materializing the result fixes them, so that every
    later pass and every retried task sees the same boundaries.
    """
    return with_parquet_slices(materialize(df.orderBy(*order)))


def with_parquet_slices(df: DataFrame) -> DataFrame:
    """Add slice ID and row index columns to rows read from a single sorted Parquet write."""
    return df.withColumns(
        {_SLICE_COLUMN: _file_number(), _SLICE_ROW_COLUMN: F.col("_metadata.row_index")}
    )


def with_position(sliced: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number, `position`, and drop the slice columns.

    Args:
        partition_cols: Partition columns of the files; numbering restarts in each partition.
    """
    preceding_slices = (
        Window.partitionBy(*partition_cols)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*partition_cols, _SLICE_COLUMN)
        .count()
        .select(
            *partition_cols,
            _SLICE_COLUMN,
            F.sum("count").over(preceding_slices).alias("_offset"),
        )
    )
    joined = sliced.join(
        _broadcast_if_few_slices(offsets, sliced), [*partition_cols, _SLICE_COLUMN]
    )
    position = F.coalesce("_offset", F.lit(0)) + F.col(_SLICE_ROW_COLUMN) + 1
    return joined.select(*sliced.columns, position.alias("position")).drop(
        _SLICE_COLUMN, _SLICE_ROW_COLUMN
    )


def with_line_position(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Apply `with_position` to rows read from a single sorted write of line-delimited files.

    These files have no row index, so lines are numbered within each input split.
    """
    split = F.struct(_file_number().alias("file"), "_metadata.file_block_start")
    indexed = df.withColumns(
        {_SLICE_COLUMN: split, _SLICE_ROW_COLUMN: F.monotonically_increasing_id()}
    )
    split_window = Window.partitionBy(*partition_cols, _SLICE_COLUMN).orderBy(
        _SLICE_ROW_COLUMN
    )
    sliced = indexed.withColumn(
        _SLICE_ROW_COLUMN, F.row_number().over(split_window) - 1
    )
    return with_position(sliced, partition_cols)


def with_preceding(
    sliced: DataFrame,
    keys: Sequence[str],
    *,
    previous: Sequence[str] = (),
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lagged values and running aggregates over the preceding rows of each group.

    Args:
        sliced: Output of `sort_into_slices`, with `keys` as the leading sort columns.
        previous: Columns to lag by one row, added as a struct named `previous`. It is null
            for a group's first row.
        maxima: Running maximum inputs by output column name; null for a group's first row.
        sums: Running sum inputs by output column name; 0 for a group's first row.
    """
    preceding = (Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    row_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(_SLICE_ROW_COLUMN)
    carry = F.col("_carry")

    # Each new column needs a slice aggregate, a carry from earlier slices, and a per-row result.
    slice_aggs, carry_cols, output_cols = {}, {}, {}
    if previous:
        slice_aggs["previous"] = F.max_by(F.struct(*previous), _SLICE_ROW_COLUMN)
        carry_cols["previous"] = F.lag("previous").over(slice_window)
        output_cols["previous"] = F.coalesce(
            F.lag(F.struct(*previous)).over(row_window), carry["previous"]
        )
    for name, value in (maxima or {}).items():
        slice_aggs[name] = F.max(value)
        carry_cols[name] = F.max(name).over(slice_window.rowsBetween(*preceding))
        output_cols[name] = F.greatest(
            F.max(value).over(row_window.rowsBetween(*preceding)), carry[name]
        )
    for name, value in (sums or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_cols[name] = F.sum(name).over(slice_window.rowsBetween(*preceding))
        local_sum = F.sum(value).over(row_window.rowsBetween(*preceding))
        output_cols[name] = F.coalesce(local_sum, F.lit(0)) + F.coalesce(
            carry[name], F.lit(0)
        )

    carry_df = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(*_alias_columns(slice_aggs))
        .withColumn("_continues", F.row_number().over(slice_window) > 1)
        .withColumn("_carry", F.struct(*_alias_columns(carry_cols)))
        .filter("_continues")
        .select(*keys, _SLICE_COLUMN, "_carry")
    )
    # `carry_df` has at most one row per slice: only its first group can start in an earlier slice.
    joined = lookup_join(
        sliced, _broadcast_if_few_slices(carry_df, sliced), [*keys, _SLICE_COLUMN]
    )
    return joined.withColumns(output_cols).drop("_carry")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _broadcast_if_few_slices(summary_df: DataFrame, sliced: DataFrame) -> DataFrame:
    """Broadcast a small per-slice summary; Spark would overestimate its size and shuffle."""
    # Count the files in the JVM to avoid transferring their names to Python.
    is_small = len(sliced._jdf.inputFiles()) <= _MOST_FILES_TO_BROADCAST
    return F.broadcast(summary_df) if is_small else summary_df


def _file_number() -> Column:
    """Encode `place_in_write` for each row's file as one integer, without using a regex."""
    name = F.col("_metadata.file_name")
    task = F.substring_index(F.substring_index(name, "-", 2), "-", -1)
    counter = F.substring_index(F.substring_index(name, "c", -1), ".", 1)
    return F.shiftleft(task.cast("bigint"), 32) + counter.cast("bigint")
