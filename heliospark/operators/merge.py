"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike
from heliospark.operators.joins import lookup_join


def first_per_key(df: DataFrame, keys: Sequence[str], *order: ColumnLike) -> DataFrame:
    """Return the first row for each key in ascending `order`, with nulls sorted first.

    The keys become the leading columns. This is an aggregation, so every task reduces a hot key to
    one row before the shuffle.
    """
    return _select_row_per_key(df, keys, F.min_by, order)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: ColumnLike) -> DataFrame:
    """Return the last row for each key in ascending `order`; see `first_per_key`."""
    return _select_row_per_key(df, keys, F.max_by, order)


def replace_groups(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace all existing rows for each incoming key with the incoming rows, nulls included.

    With one incoming row per key this is an upsert.
    """
    unchanged = lookup_join(existing, incoming.select(key).distinct(), key, "left_anti")
    return unchanged.unionByName(incoming.select(*existing.columns))


def last_group_per_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Return all rows tied for the maximum `order` within each key, with nulls sorted first."""
    max_per_key = df.groupBy(key).agg(F.max(F.struct(*order)).alias("_highest"))
    joined = lookup_join(df, max_per_key, key, "inner")
    return joined.filter(F.struct(*order) >= F.col("_highest")).drop("_highest")


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[ColumnLike],
) -> DataFrame:
    values = F.struct("*").dropFields(*keys)
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*")
