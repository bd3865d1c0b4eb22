"""Reconcile the stored tables against a fresh fetch of historical dates.

The daily request has a one-week lookback window, so it misses events that are added, revised or
withdrawn after that.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from heliospark.functions.columns import nan_to_null
from heliospark.functions.json_text import parse_array
from heliospark.functions.times import utc_date, parse_feed_time
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.plans.flatten import start_column
from heliospark.schemas import DOUBLE, IMPACTS, RawTable
from heliospark.sources.feeds import is_accepted

Tables = Mapping[RawTable, DataFrame]


def get_covered_days(validated_responses: DataFrame) -> DataFrame:
    """Return each distinct `feed` and `day` in the requested range of an accepted response."""
    accepted = validated_responses.filter(
        is_accepted() & (F.col("start_date") <= F.col("end_date"))
    )
    ranges = accepted.select("feed", "start_date", "end_date").distinct()
    day = F.explode(F.sequence("start_date", "end_date")).alias("day")
    return ranges.select("feed", day).distinct()


def find_discrepancies(
    stored: Tables, fetched: Tables, covered_days: DataFrame
) -> DataFrame:
    """Return one row per mismatched `table_name` and `row_key`, with its `finding`:

    - `missing`: fetched but not stored;
    - `outdated`: present on both sides, but with different values in `changed_columns`;
    - `withdrawn`: stored but not fetched, although its parent was, or its day is in `covered_days`.

    Args:
        fetched: The result of loading the new responses into empty tables, with `response_id`.
    """
    return union_by_name(
        findings.select(F.lit(table.name).alias("table_name"), "*")
        for table in stored
        if table.keyed
        for findings in (
            _find_missing_or_outdated(table, stored, fetched),
            _find_withdrawn(table, stored, fetched, covered_days),
        )
    )


def _find_missing_or_outdated(
    table: RawTable, stored: Tables, fetched: Tables
) -> DataFrame:
    key, value_columns = table.key, table.columns[1:]
    values = F.struct(
        *(_normalise_for_comparison(table, name).alias(name) for name in value_columns)
    )
    # Filter to the fetched keys first to avoid parsing and shuffling the full history.
    stored_values = (
        stored[table]
        .join(fetched[table], key, "left_semi")
        .select(key, values.alias("old"))
    )
    joined = (
        fetched[table]
        .select(key, "response_id", values.alias("new"))
        .join(stored_values, key, "left")
    )
    change_flags = {
        name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
        for name in value_columns
    }
    if table is IMPACTS.parent:
        joined = joined.join(
            _find_runs_with_changed_impacts(stored, fetched), key, "left"
        )
        change_flags[IMPACTS.list_field] = F.isnotnull("other_impacts")

    changed_columns = F.concat_ws(
        ",", *(F.when(change_flags[name], name) for name in sorted(change_flags))
    )
    is_missing = F.isnull("old")
    return joined.filter(is_missing | (changed_columns != "")).select(
        F.col(key).alias("row_key"),
        F.when(is_missing, "missing").otherwise("outdated").alias("finding"),
        F.when(~is_missing, changed_columns).alias("changed_columns"),
        "response_id",
    )


def _normalise_for_comparison(table: RawTable, name: str) -> Column:
    """Normalise a column: sort object fields in JSON arrays, and map other JSON and NaN to null."""
    if name in table.json_columns:
        return F.to_json(parse_array(name, VariantType()))
    return nan_to_null(name) if table.schema[name].dataType == DOUBLE else F.col(name)


def _find_runs_with_changed_impacts(stored: Tables, fetched: Tables) -> DataFrame:
    """Find fetched model runs whose impacts differ from the stored ones, compared as multisets."""
    stored_impacts = stored[IMPACTS].join(
        fetched[IMPACTS.parent], IMPACTS.key, "left_semi"
    )
    impacts_by_sign = {-1: stored_impacts, 1: fetched[IMPACTS]}
    signed_impacts = union_by_name(
        df.withColumn("sign", F.lit(sign)) for sign, df in impacts_by_sign.items()
    )
    count_deltas = signed_impacts.groupBy(IMPACTS.columns).agg(
        F.sum("sign").alias("surplus")
    )
    changed_runs = count_deltas.filter("surplus != 0").select(
        IMPACTS.key, F.lit(True).alias("other_impacts")
    )
    return changed_runs.distinct()


def _find_withdrawn(
    table: RawTable, stored: Tables, fetched: Tables, covered_days: DataFrame
) -> DataFrame:
    if table.parent:
        parent_keys = fetched[table.parent].select(table.parent.key)
        expected = lookup_join(
            stored[table], parent_keys, table.parent.key, "left_semi"
        )
    else:
        feed_days = covered_days.filter(F.col("feed") == table.feed).select("day")
        stored_with_day = stored[table].withColumn(
            "day", utc_date(parse_feed_time(start_column(table)))
        )
        expected = lookup_join(stored_with_day, feed_days, "day", "left_semi")
    withdrawn = expected.join(fetched[table], table.key, "left_anti")
    return withdrawn.select(
        F.col(table.key).alias("row_key"), F.lit("withdrawn").alias("finding")
    )
