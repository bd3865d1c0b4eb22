"""Tests for reports on stored and live Kp readings against hand-computed results."""

from datetime import date, timedelta
from math import nan

from heliospark.schemas import KP_READINGS, LIVE_POLLS, STORMS
from tests.support import make_rows, march_datetime, march_feed_time

READING_COLUMNS = "kp_id gstID observedTime kpIndex"
POLL_COLUMNS = "poll_id source observed_time kp_index"


def test_kp_curve_buckets_readings_into_end_inclusive_periods(answer):
    readings = make_rows(
        READING_COLUMNS,
        ("a", "g", march_feed_time(1), 4.0),
        ("b", "g", march_feed_time(1, 0, 1), 5.0),
        ("c", "g", march_feed_time(1, 3), 7.0),
        ("d", "g", march_feed_time(1, 3, 1), 0.0),
        ("e", "g", march_feed_time(1, 3), 99.0),
        ("f", "unknown", march_feed_time(1, 3), 9.0),
    )
    tables = {
        KP_READINGS: readings,
        STORMS: make_rows("gstID startTime", ("g", march_feed_time(1))),
    }
    assert answer("storm_kp_curve", tables) == [
        (0, 1, 4, 4, 0, 0),
        (3, 2, 6, 7, 1, 0.5),
        (6, 1, 0, 0, 0, 0),
    ]


def test_source_is_stale_only_above_age_threshold(answer):
    polls = make_rows(
        f"{POLL_COLUMNS} polled_at",
        (
            1,
            "edge",
            march_datetime(12, 14, 59) + timedelta(seconds=1),
            1.0,
            march_datetime(12),
        ),
        (2, "Edge", march_datetime(12, 14, 59), 2.0, march_datetime(12)),
        (3, "Edge", march_datetime(12, 14, 59), 3.0, march_datetime(12)),
        (4, "Edge", march_datetime(12, 17), -1.0, march_datetime(12, 17)),
        (5, "future", march_datetime(12, 18, 5), 9.0, march_datetime(12)),
        (6, "mute", march_datetime(12), nan, march_datetime(12)),
        (7, None, march_datetime(12), 1.0, march_datetime(12)),
    )
    assert answer("reading_freshness", {LIVE_POLLS: polls * 2}) == [
        ("Edge", march_datetime(12, 14, 59), 3, 181, True, march_datetime(12, 17)),
        (
            "edge",
            march_datetime(12, 14, 59) + timedelta(seconds=1),
            1,
            180,
            False,
            march_datetime(12),
        ),
        ("future", march_datetime(12, 18, 5), 9, -5, False, march_datetime(12)),
        ("mute", None, None, None, True, march_datetime(12)),
    ]


def test_daily_peak_is_computed_per_storm_scale(answer):
    polls = make_rows(
        f"{POLL_COLUMNS} storm_scales",
        (1, "a", march_datetime(1), 5.0, "R1 S0 G2"),
        (2, None, march_datetime(1, 23, 59), nan, "R3 G1"),
        (3, "a", march_datetime(2), -1.0, "G9 r1"),
        (4, "a", None, 9.0, "G5"),
    )
    assert answer("daily_storm_scales", {LIVE_POLLS: polls}) == [
        (date(2024, 3, 1), 5, "moderate", 3, 0, 2),
        (date(2024, 3, 2), None, "low", None, None, None),
    ]


def test_live_comparison_uses_start_exclusive_three_hour_lookback(answer):
    readings = make_rows(
        READING_COLUMNS,
        ("k", "g", march_feed_time(1, 4), 7.0),
        ("n", "g", march_feed_time(1, 1), nan),
        ("x", "g"),
    )
    polls = make_rows(
        POLL_COLUMNS,
        (1, "a", march_datetime(1, 1), 5.0),
        (2, "a", march_datetime(1, 1, 1), 2.0),
        (3, "a", march_datetime(1, 4), 1.0),
        (4, "a", march_datetime(1, 4), 8.0),
        (5, "a", march_datetime(1, 4, 1), 9.0),
        (6, None, march_datetime(1, 3), 9.0),
    )
    assert answer(
        "storm_live_comparison", {KP_READINGS: readings, LIVE_POLLS: polls}
    ) == [
        ("k", march_datetime(1, 4), 7, 2, 5, 8, True),
        ("n", march_datetime(1, 1), None, 1, 5, 5, False),
    ]


def test_outlook_history_uses_latest_reading_as_of_6am_run(answer):
    readings = make_rows(
        READING_COLUMNS,
        ("b", "second", march_feed_time(10, 6), 9.0),
        ("a", "first", march_feed_time(10, 6), nan),
        ("c", "late", march_feed_time(11, 6, 1), 7.0),
        ("d", "undated", None, 9.0),
    )
    assert answer("outlook_history", {KP_READINGS: readings}) == [
        (date(2024, 3, 10), "first", march_datetime(10, 6), None, "low", 0),
        (date(2024, 3, 11), "first", march_datetime(10, 6), None, "low", 1440),
        (date(2024, 3, 12), "late", march_datetime(11, 6, 1), 7, "high", 1439),
    ]
