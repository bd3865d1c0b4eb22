"""Tests for the operators against brute-force implementations, on data skewed toward one key."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from heliospark.operators import merge, ordering, sessions
from heliospark.operators.asof import asof_join
from heliospark.operators.joins import lookup_join
from heliospark.session import temporary_settings
from tests.support import executed_plan, from_arrow, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

START = datetime(2024, 3, 9, 20)
GAP = timedelta(minutes=30)


def make_events(seed, count=300):
    """Generate sorted (key, time, id) rows with many tied timestamps and gaps of exactly `GAP`."""
    rng = Random(seed)
    return sorted(
        (
            rng.choice(["hot", "hot", f"key{rng.randrange(12)}"]),
            START + rng.choice([0, rng.randrange(250)]) * timedelta(minutes=10),
            event_id,
        )
        for event_id in range(count)
    )


def make_shuffled_df(spark, rows, *columns):
    shuffled_rows = Random(0).sample(rows, len(rows))
    return from_arrow(spark, pa.table(list(zip(*shuffled_rows)), names=columns))


def group_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda row: row[0])]


def brute_force_sessions(rows):
    key_sessions = [[rows[0]]]
    for prev_row, row in pairwise(rows):
        if row[1] - prev_row[1] > GAP:
            key_sessions.append([])
        key_sessions[-1].append(row)
    return key_sessions


def test_first_and_last_per_key_preserve_entire_row(spark):
    versions = [("a", None, "old"), ("a", 1, "mid"), ("a", 2, None)]
    df = make_shuffled_df(spark, versions, "key", "n", "text")
    assert collect_sorted_rows(merge.last_per_key(df, ["key"], "n")) == [("a", 2, None)]
    assert collect_sorted_rows(merge.first_per_key(df, ["key"], "n")) == [
        ("a", None, "old")
    ]


def test_group_replacement_preserves_duplicates(spark):
    existing_df = make_shuffled_df(
        spark, [("a", 1), ("a", 1), ("b", 1), ("b", 1)], "key", "n"
    )
    incoming_df = make_shuffled_df(
        spark, [("a", 2), ("a", 2), ("a", 2), ("c", 2)], "key", "n"
    )
    expected = [("a", 2)] * 3 + [("b", 1)] * 2 + [("c", 2)]
    assert (
        collect_sorted_rows(merge.replace_groups(existing_df, incoming_df, "key"))
        == expected
    )
    assert (
        collect_sorted_rows(
            merge.last_group_per_key(existing_df.union(incoming_df), "key", "n")
        )
        == expected
    )


def test_positions_are_consecutive_across_files_and_splits(spark, tmp_path):
    events = make_events(1)
    df = make_shuffled_df(spark, events, "key", "time", "id")
    small_file_conf = {
        "spark.sql.files.maxRecordsPerFile": "25",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    with temporary_settings(spark, small_file_conf):
        numbered_df = ordering.with_position(ordering.sort_into_slices(df, *df.columns))
        assert collect_sorted_rows(numbered_df) == [
            (*row, position) for position, row in enumerate(events, 1)
        ]

        df.orderBy(df.columns).write.partitionBy("key").json(str(tmp_path / "lines"))
        lines_df = (
            spark.read.schema(df.schema)
            .json(str(tmp_path / "lines"))
            .select(df.columns)
        )
        assert collect_sorted_rows(ordering.with_line_position(lines_df, ["key"])) == [
            (*row, position)
            for group in group_by_key(events)
            for position, row in enumerate(group, 1)
        ]


@pytest.mark.parametrize("most_files", [1000, 0], ids=["broadcast", "shuffled"])
def test_running_aggregates_span_slice_boundaries_for_hot_key(
    spark, monkeypatch, most_files
):
    monkeypatch.setattr(ordering, "_MOST_FILES_TO_BROADCAST", most_files)
    events = make_events(2)
    df = make_shuffled_df(spark, events, "key", "time", "id")
    sliced_df = ordering.sort_into_slices(df, *df.columns)
    max_slice_rows = (
        sliced_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < len(events) / 4

    result_df = ordering.with_preceding(
        sliced_df,
        ["key"],
        previous=["id"],
        maxima={"top": F.col("id")},
        sums={"total": F.col("id")},
    )
    assert ("Broadcast" in executed_plan(result_df)) == (most_files > 0)

    def aggregate_preceding(rows):
        ids = [row[2] for row in rows]
        return (ids[-1], max(ids), sum(ids)) if ids else (None, None, 0)

    assert collect_sorted_rows(
        result_df, "key", "time", "id", "previous.id", "top", "total"
    ) == [
        (*row, *aggregate_preceding(group[:position]))
        for group in group_by_key(events)
        for position, row in enumerate(group)
    ]


def test_part_file_order_is_preserved_when_numbers_exceed_zero_padding():
    suffixes = [
        "99999-7c1-c999.txt",
        "99999-7c1-c1000.txt",
        "100000-7c1.c000.snappy.parquet",
    ]
    sort_keys = [ordering.place_in_write(f"part-{suffix}") for suffix in suffixes]
    assert sort_keys == [(99_999, 999), (99_999, 1000), (100_000, 0)]


def test_sessions_and_gaps_match_brute_force(spark):
    events = make_events(3)
    df = make_shuffled_df(spark, events, "key", "time", "id")
    expected = [brute_force_sessions(group) for group in group_by_key(events)]
    assert collect_sorted_rows(sessions.assign_sessions(df, ["key"], "time", GAP)) == [
        (*row, session_number, len(session))
        for key_sessions in expected
        for session_number, session in enumerate(key_sessions, 1)
        for row in session
    ]
    assert collect_sorted_rows(
        sessions.find_session_gaps(df, ["key"], "time", GAP)
    ) == [
        (*prev_session[-1][:2], next_session[0][1])
        for key_sessions in expected
        for prev_session, next_session in pairwise(key_sessions)
    ]


def test_merge_intervals_merges_nested_intervals(spark):
    def make_interval(start_minute, end_minute, count=1):
        return (
            "a",
            START + timedelta(minutes=start_minute),
            START + timedelta(minutes=end_minute),
            count,
        )

    intervals = [
        make_interval(0, 600, 5),
        make_interval(60, 70),
        make_interval(300, 300),
        make_interval(630, 640),
        make_interval(671, 671),
    ]
    intervals_df = make_shuffled_df(
        spark, intervals, "key", "first_time", "last_time", "n"
    )
    merged_df = sessions.merge_intervals(
        intervals_df, ["key"], GAP, F.sum("n").alias("n")
    )
    assert collect_sorted_rows(merged_df) == [
        make_interval(0, 640, 8),
        make_interval(671, 671, 1),
    ]


@pytest.mark.parametrize(
    "tolerance", [timedelta(0), timedelta(hours=2), timedelta(hours=30)]
)
def test_asof_join(spark, tolerance):
    rows_with_nulls = [(None, START, -1), ("hot", None, -2)]
    events = make_events(4)
    candidates = make_events(5, count=80)

    def find_asof_match(key, time):
        in_window = [
            row
            for row in candidates
            if row[0] == key and time - tolerance <= row[1] <= time
        ]
        return (
            min(in_window, key=lambda row: (time - row[1], row[2]))[2]
            if in_window
            else None
        )

    joined_df = asof_join(
        make_shuffled_df(spark, events + rows_with_nulls, "key", "time", "id"),
        make_shuffled_df(spark, candidates + rows_with_nulls, "key", "seen", "match"),
        key="key",
        row_time="time",
        candidate_time="seen",
        tolerance=tolerance,
        tie_break="match",
    )
    expected = sorted(
        (event_id, find_asof_match(key, time)) for key, time, event_id in events
    )
    assert collect_sorted_rows(joined_df, "id", "match") == [
        (-2, None),
        (-1, None),
        *expected,
    ]


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.md5(F.col("id").cast("string"))
    )
    counts_df = skewed_df.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, low_threshold_conf):
        assert "skew=true" in executed_plan(lookup_join(skewed_df, counts_df, "key"))
