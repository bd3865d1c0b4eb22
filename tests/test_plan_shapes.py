"""Tests for the physical plan properties that queries need to scale to large data."""

import re

import pytest

from heliospark.queries import catalogue
from heliospark.session import temporary_settings
from tests.support import executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: executed_plan(catalogue()[name](spark, awkward_dir))


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(sorted(re.findall(r"(\w+):", schema)) for schema in schemas)


@pytest.mark.parametrize("name", ["flatten_impacts", "trailing_window"])
def test_response_bodies_are_scanned_and_parsed_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("StructField(impactList") == 1
    assert "Python" not in plan


def test_feed_filter_is_pushed_down(plan_of):
    assert "EqualTo(feed,GST)" in plan_of("flatten_kp_readings")


def test_events_in_month_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of("events_in_month")
    assert "StringStartsWith(event_time,2024-02)" in plan
    assert ["entry_no", "event_id"] in columns_read(plan)


def test_events_by_type_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of("events_by_type")
    assert "In(event_type, [CME,GST])" in plan
    assert ["entry_no", "event_id"] in columns_read(plan)


def test_storms_without_flare_are_not_shuffled_on_flare_key(plan_of):
    last_join = re.search(r"Join \[(\w+)#.*LeftOuter", plan_of("storm_source_flares"))
    assert last_join[1] == "gst_id"


def test_merge_counts_scan_only_id_columns(plan_of):
    scanned_columns = columns_read(plan_of("archive_merge_counts"))
    assert scanned_columns == [["activityID"], ["event_id"], ["flrID"], ["gstID"]]


def test_month_calendar_scans_archive_once_without_sort_aggregate(plan_of):
    plan = plan_of("month_calendar")
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    pre_shuffle_plan = plan_of("strongest_flares_per_month").split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "name",
    [
        "aurora_forecast_skill",
        "cme_impact_forecasts",
        "event_links",
        "flare_cme_association",
        "leftover_children",
        "storm_kp_curve",
        "storm_live_comparison",
    ],
)
def test_large_tables_use_equi_joins_without_broadcast(plan_of, name):
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(name))
