"""Tests for flare and observation reports against hand-computed results."""

import json
from datetime import date

from pytest import approx

from heliospark.schemas import CMES, FLARES, STORMS
from tests.support import make_rows, march_datetime, march_feed_time

MARCH = date(2024, 3, 1)


def test_region_summary_breaks_flux_ties_across_classes(answer):
    flares = make_rows(
        "flrID activeRegionNum classType beginTime",
        ("b", 1, "M1.0", march_feed_time(2)),
        ("a", 1, "C10.0", "2024-02-30T00:00Z"),
        ("c", 1, "x9.0", march_feed_time(5)),
        ("d", None, "X9.0", march_feed_time(1)),
    )
    cmes = make_rows(
        "activityID activeRegionNum startTime", ("e", 1, march_feed_time(7)), ("f", 2)
    )
    assert answer("active_region_summary", {FLARES: flares, CMES: cmes}) == [
        (1, 3, 1, march_datetime(2), march_datetime(7), 1, approx(2e-5), "a"),
        (2, 0, 1, None, None, 0, 0, None),
    ]


def test_class_rollup_skips_negative_durations_and_counts_distinct_regions(answer):
    flares = make_rows(
        "flrID classType activeRegionNum peakTime beginTime endTime",
        (
            "a",
            "M",
            1,
            march_feed_time(1),
            march_feed_time(1),
            march_feed_time(1, 0, 30),
        ),
        ("b", "M2.0", 1, "2024-02-29T23:59Z", march_feed_time(1), march_feed_time(1)),
        (
            "c",
            "m1.0",
            None,
            march_feed_time(2),
            march_feed_time(2, 1),
            march_feed_time(2),
        ),
        ("d", "X1.0", 2, None),
    )
    year_totals = [
        ("M", 2, 1, 15, 30),
        ("all", 3, 1, 15, 30),
        ("other", 1, 0, None, None),
    ]
    assert answer("flare_class_rollup", {FLARES: flares}) == [
        *(("2024", *row) for row in year_totals),
        ("2024-02", "M", 1, 1, 0, 0),
        ("2024-02", "all", 1, 1, 0, 0),
        ("2024-03", "M", 1, 1, 30, 30),
        ("2024-03", "all", 2, 1, 30, 30),
        ("2024-03", "other", 1, 0, None, None),
        *(("all", *row) for row in year_totals),
    ]


def test_flares_rank_by_flux_then_peak_time_then_id(answer):
    flares = make_rows(
        "flrID classType peakTime",
        ("a", "C9.9", march_feed_time(1)),
        ("b", "M1.0", march_feed_time(3)),
        ("c", "C10.0", march_feed_time(3)),
        ("d", "C10.0", march_feed_time(2)),
        ("e", "M1.1", march_feed_time(9)),
        ("f", "X17+", march_feed_time(1)),
        ("g", "X1.0", None),
    )
    assert answer("strongest_flares_per_month", {FLARES: flares}, places=4) == [
        (MARCH, 1, "e", "M1.1", march_datetime(9), approx(1.1e-5), None),
        (MARCH, 2, "d", "C10.0", march_datetime(2), approx(1e-5), None),
        (MARCH, 3, "b", "M1.0", march_datetime(3), approx(1e-5), None),
        (MARCH, 4, "c", "C10.0", march_datetime(3), approx(1e-5), None),
    ]


def test_dominant_region_requires_at_least_two_percent_of_flares(answer):
    regions = [*[1] * 195, *[2] * 4, 3, *[None] * 50]
    flares = make_rows(
        "activeRegionNum peakTime",
        *((region, march_feed_time(1)) for region in regions),
        (3,)
    )
    assert answer("dominant_flare_regions", {FLARES: flares}) == [
        (MARCH, 1, 195, 200),
        (MARCH, 2, 4, 200),
    ]


def test_locations_are_floored_to_grid_bins(answer):
    locations = [
        "S05E110",
        "S10E101",
        "N90W180",
        "S00E00",
        "N91W0",
        "n10w20",
        "N10W20 ",
        None,
    ]
    flares = make_rows(
        "sourceLocation peakTime",
        *((location, march_feed_time(1)) for location in locations)
    )
    cmes = make_rows("sourceLocation startTime", ("N9E1", "soon"))
    assert answer("source_location_grid", {FLARES: flares, CMES: cmes}) == [
        ("CME", None, 0, -10, 1),
        ("FLR", 2024, None, None, 4),
        ("FLR", 2024, -10, -110, 2),
        ("FLR", 2024, 0, 0, 1),
        ("FLR", 2024, 90, 180, 1),
    ]


def test_instrument_coverage_deduplicates_instruments_per_event(answer):
    def make_instruments_json(*names):
        return json.dumps([{"displayName": name} for name in names])

    flares = make_rows(
        "instruments beginTime",
        (make_instruments_json("Å", "Å", None), march_feed_time(1)),
        (make_instruments_json("Å", "å"), march_feed_time(2)),
        (make_instruments_json(None, 7), march_feed_time(3)),
        ("null",),
        ("NaN",),
    )
    assert answer("instrument_coverage", {FLARES: flares}) == [
        ("FLR", None, 3, 0, march_datetime(3), march_datetime(3)),
        ("FLR", "Å", 2, 1, march_datetime(1), march_datetime(2)),
        ("FLR", "å", 1, 0, march_datetime(2), march_datetime(2)),
    ]


def test_submission_is_missed_only_after_last_run_covering_event(answer):
    submission_times = [
        march_feed_time(1),
        march_feed_time(1, 2),
        march_feed_time(8, 6),
        march_feed_time(8, 6, 1),
        None,
    ]
    storms = make_rows(
        "startTime submissionTime",
        *((march_feed_time(1, 1), time) for time in submission_times)
    )
    assert answer("submission_delays", {STORMS: storms}) == [
        ("GST", MARCH, 4, 60, 10381, 10381, 1)
    ]


def test_notification_delay_uses_earliest_valid_issue_time(answer):
    def make_notifications_json(*issue_times):
        return json.dumps([{"messageIssueTime": time} for time in issue_times])

    storms = make_rows(
        "startTime sentNotifications",
        (
            march_feed_time(1),
            make_notifications_json(
                march_feed_time(1, 5), "soon", march_feed_time(1, 2)
            ),
        ),
        (march_feed_time(2, 1), make_notifications_json(march_feed_time(2))),
        (march_feed_time(3), "[]"),
        (None, make_notifications_json(march_feed_time(4))),
    )
    assert answer("notification_delays", {STORMS: storms}) == [
        ("GST", MARCH, 3, 2, 3, 30, 120)
    ]
