"""Audits for issues that feed loads hide: schema drift, overwritten revisions, stale child rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from heliospark.functions.json_text import parse_array
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import last_per_key
from heliospark.operators.ordering import sort_into_slices, with_preceding
from heliospark.plans.flatten import (
    EVENT_STATE_COLUMNS,
    extract_delivered_events,
    flatten,
)
from heliospark.schemas import FEEDS, IMPACTS, RawTable
from heliospark.sources.feeds import is_accepted, record_schema
from heliospark.storage.scratch import cached, materialize


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count populated, null and missing values per feed and top-level field, known or unknown."""
    records = F.when(is_accepted(), parse_array("body", VariantType()))
    entries = F.map_entries(F.col("record").cast("map<string, variant>"))
    # Append a null sentinel entry to each record so the same aggregation also counts records.
    entries_with_sentinel = F.array_append(entries, F.lit(None))
    counts = materialize(
        responses.select("feed", F.explode(records).alias("record"))
        .select("feed", F.inline(entries_with_sentinel).alias("field_name", "value"))
        .groupBy("feed", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(~F.is_variant_null("value")).alias("filled"),
        )
    )
    totals = counts.filter(F.isnull("field_name")).select(
        "feed", F.col("present").alias("records")
    )
    known_names = F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(record_schema(levels).fieldNames()))
            for feed, levels in FEEDS.items()
        )
    )
    known_fields = totals.select("feed", F.explode(known_names).alias("field_name"))
    return (
        counts.dropna(subset="field_name")
        .join(known_fields, ["feed", "field_name"], "full")
        .fillna(0)
        .join(totals, "feed")
        .select(
            "feed",
            "field_name",
            F.array_contains(known_names, F.col("field_name")).alias("is_known"),
            F.col("filled").alias("filled_records"),
            (F.col("present") - F.col("filled")).alias("null_records"),
            (F.col("records") - F.col("present")).alias("absent_records"),
        )
    )


def build_revision_history(responses: DataFrame) -> DataFrame:
    """Collapse each event's consecutive deliveries with the same state into one row per revision.

    Reverting to an earlier state starts a new revision.
    """
    event_keys = ["feed", "event_id"]
    arrival_order = ["response_id", "record_pos"]
    deliveries = extract_delivered_events(responses).withColumn(
        "state", F.struct(*EVENT_STATE_COLUMNS)
    )
    with cached(deliveries.select(*event_keys, *arrival_order, "state")) as states:
        sorted_states = sort_into_slices(states, *event_keys, *arrival_order)

    flagged = with_preceding(sorted_states, event_keys, previous=["state"])
    flagged = flagged.withColumn(
        "is_new", ~F.col("state").eqNullSafe(F.col("previous.state"))
    )
    is_new = F.col("is_new").cast("int")
    numbered = with_preceding(flagged, event_keys, sums={"before": is_new})
    delivery_revision = F.col("before") + is_new

    # A delivery that starts a revision also ends the previous one, so it is exploded into both.
    in_revision = F.col("revision_no") == delivery_revision
    state = F.first(F.when(in_revision, F.col("state")), ignorenulls=True)
    version_decreased = F.col("state.version_id") < F.col("previous.state.version_id")
    return (
        numbered.withColumn(
            "revision_no", F.explode(F.sequence("before", delivery_revision))
        )
        .filter(F.col("revision_no") > 0)
        .groupBy(*event_keys, F.col("revision_no").cast("int").alias("revision_no"))
        .agg(
            *(state[name].alias(name) for name in EVENT_STATE_COLUMNS),
            F.count_if(in_revision).alias("deliveries"),
            F.min("response_id").alias("from_response_id"),
            F.max(F.when(~in_revision, F.col("response_id"))).alias(
                "until_response_id"
            ),
            (F.count_if(in_revision & version_decreased) > 0).alias(
                "version_went_back"
            ),
        )
    )


def find_stale_child_rows(
    responses: DataFrame, stored: Mapping[RawTable, DataFrame]
) -> DataFrame:
    """Find child rows that would remain after a load although their parent no longer lists them.

    Loads never delete keyed rows, and replace a run's impacts only when new impacts are delivered.
    A child is stale if and only if its latest delivery was not part of its parent's latest one.

    Args:
        stored: The child tables to check, in their state before the load.
    """
    tables = dict.fromkeys(level for table in stored for level in (table.parent, table))
    with cached(responses.drop("body"), eager=True) as parsed:
        latest = materialize(_get_latest_deliveries(parsed, tables))
    return union_by_name(
        _find_stale_table_rows(table, df, latest) for table, df in stored.items()
    )


def diff_impacts(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """For each run with delivered impacts, compare its latest delivery with the stored impacts.

    The two sides are compared as multisets, by counting the occurrences of each distinct impact.
    """
    run_key = IMPACTS.key
    latest = delivered.groupBy(run_key).agg(
        F.count_distinct("response_id").alias("deliveries"),
        F.max("response_id").alias("last_id"),
    )
    all_impacts = union_by_name([stored.select(IMPACTS.columns), delivered])
    impact_counts = (
        lookup_join(all_impacts, latest, run_key, "inner")
        .groupBy(*IMPACTS.columns, "deliveries", "last_id")
        .agg(
            F.count_if(F.isnull("response_id")).alias("old"),
            F.count_if(F.col("response_id") == F.col("last_id")).alias("new"),
        )
    )
    return impact_counts.groupBy(
        run_key, "deliveries", F.col("last_id").alias("response_id")
    ).agg(
        F.sum("old").alias("stored_impacts"),
        F.sum("new").alias("new_impacts"),
        F.bool_or(F.col("old") != F.col("new")).alias("changed"),
    )


def _get_latest_deliveries(
    responses: DataFrame, tables: Iterable[RawTable]
) -> DataFrame:
    """Return each key's position (`place`), parent key and row count in its latest response."""
    deliveries = union_by_name(
        flatten(responses, table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.col((table.parent or table).key).alias("parent_key"),
            "response_id",
            F.array("response_id", *table.positions).alias("place"),
        )
        for table in tables
    )
    per_response = deliveries.groupBy("table_name", "row_key", "response_id").agg(
        F.max("place").alias("place"),
        F.max_by("parent_key", "place").alias("parent_key"),
        F.count("*").alias("rows"),
    )
    return last_per_key(per_response, ["table_name", "row_key"], "response_id")


def _find_stale_table_rows(
    table: RawTable, stored: DataFrame, latest: DataFrame
) -> DataFrame:
    delivered = latest.filter(F.col("table_name") == table.name)
    parents = latest.filter(F.col("table_name") == table.parent.name).select(
        F.col("row_key").alias("parent_key"),
        F.col("response_id").alias("parent_response_id"),
        F.col("place").alias("parent_place"),
    )
    children = stored.select(table.key, table.parent.key).toDF("row_key", "parent_key")
    if not table.keyed:
        children = children.groupBy(children.columns).agg(F.count("*").alias("rows"))
    # Join the parents first, because that filters out nearly all stored rows.
    candidates = lookup_join(children, parents, "parent_key", "inner")
    never_delivered = lookup_join(
        candidates, delivered.select("row_key"), "row_key", "left_anti"
    )
    position_prefix = F.slice("place", 1, len(table.positions))
    dropped = lookup_join(delivered, parents, "parent_key", "inner").filter(
        position_prefix != F.col("parent_place")
    )
    return union_by_name([never_delivered, dropped]).select(
        F.lit(table.name).alias("table_name"),
        "row_key",
        "parent_key",
        "parent_response_id",
        (F.lit(1) if table.keyed else F.col("rows"))
        .cast("bigint")
        .alias("leftover_rows"),
    )
