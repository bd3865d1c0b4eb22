"""Streaming tests for late, duplicate and out-of-order data, and for recovery after restarts."""

import json
import os
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from heliospark.plans.staging import stage
from heliospark.plans.timeline import flares_to_events
from heliospark.queries import sql
from heliospark.schemas import CMES, FEED_RESPONSES, FLARES, LIVE_POLLS
from heliospark.session import temporary_settings
from heliospark.sources.tables import read_table
from heliospark.storage.table_store import TableStore
from heliospark.streaming import aurora, feeds, poll_summaries
from heliospark.streaming.batches import ReplaySource, read_file_stream, replay
from heliospark.streaming.links import (
    LINKED_PAIRS,
    SALT_BUCKETS_SETTING,
    STATE_PARTITIONS_SETTING,
    join_linked_pairs,
    maintain_linked_pairs,
)
from tests.scenario import FIRST_LOAD, SECOND_LOAD
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    links,
    make_rows,
    collect_sorted_rows,
    run_sql,
    make_staged_df,
)

MIDNIGHT = datetime(2024, 3, 10)


def make_poll(poll_id, offset_minutes, kp_index):
    observed_time = MIDNIGHT + timedelta(minutes=offset_minutes)
    return {
        "poll_id": poll_id,
        "polled_at": observed_time,
        "observed_time": observed_time,
        "kp_index": kp_index,
        "source": "main",
    }


def write_to_inbox(spark, folder, table, rows):
    """Add a Parquet file to the table's input folder and return a stream reading that folder."""
    inbox = folder / table.name
    inbox.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / "arriving")
    (folder / "arriving").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
    return read_file_stream(spark, str(inbox), table)


@pytest.mark.parametrize(
    ("summary", "statement"),
    [
        (poll_summaries.READINGS, "stream_live_readings"),
        (poll_summaries.KP_PERIODS, "stream_kp_windows"),
        (poll_summaries.STORM_EPISODES, "stream_storm_episodes"),
    ],
)
def test_summaries_handle_out_of_order_and_duplicate_polls(
    spark, tmp_path, awkward_dir, summary, statement
):
    polls = read_table(spark, awkward_dir, LIVE_POLLS)
    out_of_order_df = polls.withColumn("arrival", F.hash("_metadata.row_index"))
    job = partial(
        poll_summaries.maintain_summary, summary=summary, output_dir=str(tmp_path)
    )
    replay(job, ReplaySource(LIVE_POLLS, out_of_order_df, "arrival"), batches=2)

    expected = run_sql(sql.get_statement(statement), awkward_dir)
    result = summary.read(TableStore(spark, str(tmp_path))).select(
        expected.column_names
    )
    assert_same_rows(result.toArrow(), expected)


def test_late_poll_merges_episodes_across_midnight(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    episodes = poll_summaries.STORM_EPISODES

    def merge_polls(*polls):
        poll_summaries.merge_polls_into_summary(
            make_df(spark, LIVE_POLLS, polls), episodes, store
        )
        return collect_sorted_rows(episodes.read(store), "polls", "peak_kp")

    merge_polls(make_poll(1, -9000, 5.0), make_poll(2, -6000, 5.0))
    assert len(merge_polls(make_poll(3, -40, 6.0), make_poll(4, 20, 7.0))) == 4
    oldest_day_folder = store.folders(episodes.table)[0]
    assert merge_polls(make_poll(5, -10, 5.0), make_poll(4, 20, 7.0)) == [
        (1, 5.0),
        (1, 5.0),
        (3, 7.0),
    ]
    assert oldest_day_folder in store.folders(episodes.table)


def test_replaying_committed_batch_does_not_duplicate_notices(
    spark, tmp_path, monkeypatch
):
    original_commit = TableStore.commit

    def commit_then_crash(store):
        original_commit(store)
        raise OSError("power cut")

    polls = write_to_inbox(
        spark, tmp_path, LIVE_POLLS, [make_poll(1, 0, 3.0), make_poll(2, 1, 5.0)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "commit", commit_then_crash)
        aurora.maintain_notices(polls, str(tmp_path)).awaitTermination()

    stale = make_poll(3, 0, 9.0)
    same_chance = make_poll(4, 2, 6.0)
    revised = make_poll(5, 2, 7.0)
    polls = write_to_inbox(spark, tmp_path, LIVE_POLLS, [stale, same_chance, revised])
    aurora.maintain_notices(polls, str(tmp_path)).awaitTermination()
    notices = TableStore(spark, str(tmp_path)).read(aurora.NOTICES)
    assert collect_sorted_rows(
        notices, "poll_id", "previous_chance", "aurora_chance"
    ) == [
        (1, None, "low"),
        (2, "low", "moderate"),
        (5, "moderate", "high"),
    ]


def test_running_stream_publishes_outlook_after_each_batch(spark, tmp_path):
    polls = write_to_inbox(spark, tmp_path, LIVE_POLLS, [make_poll(1, 0, -1.0)])
    query = aurora.maintain_live_outlook(polls, str(tmp_path), every="100 milliseconds")

    def process_and_read_outlook(*rows):
        write_to_inbox(spark, tmp_path, LIVE_POLLS, rows)
        query.processAllAvailable()
        return json.loads((tmp_path / aurora.LIVE_OUTLOOK_FILE).read_text())

    try:
        assert process_and_read_outlook() is None
        assert (
            process_and_read_outlook(make_poll(2, 150, 7.0))["observed_time"]
            == "2024-03-10T02:30:00"
        )
        assert (
            process_and_read_outlook(make_poll(3, 149, 1.0))["aurora_chance"] == "high"
        )
        assert (
            process_and_read_outlook(make_poll(4, 150.01, 1.0))["observed_time"]
            == "2024-03-10T02:30:00.6"
        )
    finally:
        query.stop()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    polls = write_to_inbox(spark, tmp_path, LIVE_POLLS, [make_poll(1, 0, 1.0)])
    aurora.maintain_live_outlook(polls, str(tmp_path)).awaitTermination()

    write_to_inbox(spark, tmp_path, LIVE_POLLS, [make_poll(2, 1, 7.0)])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(tmp_path / LIVE_POLLS.name / "1.parquet", (old_mtime, old_mtime))
    aurora.maintain_live_outlook(polls, str(tmp_path)).awaitTermination()
    assert json.loads((tmp_path / aurora.LIVE_OUTLOOK_FILE).read_text())["poll_id"] == 2


def test_stream_join_matches_late_rows_from_either_side(spark, tmp_path):
    def make_flare(flare_id):
        return {"flrID": flare_id, "beginTime": "2024-03-09T23:00Z"}

    def make_cme(cme_id, time_of_day, *linked_ids):
        start_time = f"2024-03-10T{time_of_day}Z"
        return {
            "activityID": cme_id,
            "startTime": start_time,
            "linkedEvents": links(*linked_ids),
        }

    batches = [
        ([make_flare("early")], [make_cme("waiting", "01:00", "late", "late")]),
        (
            [make_flare("late")],
            [
                make_cme("tardy", "00:00", "early"),
                make_cme("too slow", "01:01", "early"),
            ],
        ),
        ([make_flare("early")], [make_cme("waiting", "01:00", "late")]),
    ]
    for flares, cmes in batches:
        maintain_linked_pairs(
            stage(write_to_inbox(spark, tmp_path, FLARES, flares), FLARES),
            stage(write_to_inbox(spark, tmp_path, CMES, cmes), CMES),
            str(tmp_path),
            state_partitions=2,
        ).awaitTermination()

    pairs = spark.read.parquet(str(tmp_path / LINKED_PAIRS))
    assert collect_sorted_rows(pairs, "cme_id", "flr_id", "delay_minutes") == [
        ("tardy", "early", 60),
        ("waiting", "late", 120),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_salted_with_bucket_count_from_first_run(spark, tmp_path):
    time = "2024-03-09T23:00Z"
    linked_events = links("f")
    cmes = make_rows(
        "activityID startTime linkedEvents",
        *((str(n), time, linked_events) for n in range(60)),
    )
    flares = [{"flrID": "f", "beginTime": time}]
    for salt_buckets, *batches in (("8", flares, []), ("50", [], cmes)):
        streams = (
            stage(write_to_inbox(spark, tmp_path, table, rows), table)
            for table, rows in zip((FLARES, CMES), batches)
        )
        with temporary_settings(
            spark, {SALT_BUCKETS_SETTING: salt_buckets, STATE_PARTITIONS_SETTING: "3"}
        ):
            query = maintain_linked_pairs(*streams, str(tmp_path))
            query.awaitTermination()

    assert spark.read.parquet(str(tmp_path / LINKED_PAIRS)).count() == 60
    assert {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    } == {3}
    pairs = join_linked_pairs(
        make_staged_df(spark, FLARES, flares),
        make_staged_df(spark, CMES, cmes),
        spread=8,
    )
    assert len(set(pairs.select(F.spark_partition_id()).collect())) > 3


def test_daily_counts_update_when_revision_moves_event_to_another_month(
    spark, tmp_path
):
    existing_flares = [
        {"flrID": "f1", "peakTime": "2029-12-24T00:00Z"},
        {"flrID": "s", "peakTime": "2028-01-01T00:00Z"},
    ]
    timeline = flares_to_events(make_staged_df(spark, FLARES, existing_flares))
    for load in (SECOND_LOAD, FIRST_LOAD):
        responses = write_to_inbox(spark, tmp_path, FEED_RESPONSES, load)
        feeds.maintain_daily_counts(
            responses, timeline, str(tmp_path)
        ).awaitTermination()

    counts = (
        TableStore(spark, str(tmp_path))
        .read(feeds.DAILY_COUNTS)
        .filter("event_type = 'FLR'")
    )
    days = [None, date(2028, 1, 1), date(2029, 11, 5), date(2030, 2, 1)]
    assert collect_sorted_rows(counts, "day", "events") == [(day, 1) for day in days]
