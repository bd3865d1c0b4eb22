"""Tests for coronal mass ejection (CME) and forecast reports, compared with hand-computed results."""

from math import nan

from heliospark.schemas import ANALYSES, CMES, IMPACTS, KP_READINGS, MODEL_RUNS, STORMS
from tests.support import links, make_rows, march_datetime, march_feed_time

# The latest model run for "missed" predicts no arrival. For "hit", two runs tie for latest.
FORECASTS = {
    ANALYSES: make_rows(
        "analysis_link activityID", ("a1", "hit"), ("a2", "hit"), ("a3", "missed")
    ),
    MODEL_RUNS: make_rows(
        "enlil_link analysis_link modelCompletionTime estimatedShockArrivalTime kp_90 kp_180",
        ("r0", "a1", None, march_feed_time(9), 9.0),
        ("r1", "a2", march_feed_time(2), march_feed_time(5), 5.0, nan),
        ("r2", "a1", march_feed_time(2), march_feed_time(4), 8.0),
        ("r3", "a3", march_feed_time(1), march_feed_time(4), 8.0),
        ("r4", "a3", march_feed_time(2), None),
        ("r5", "unknown", march_feed_time(3), march_feed_time(4)),
    ),
    STORMS: make_rows(
        "gstID startTime linkedEvents",
        ("g0", None, links("hit")),
        ("g2", march_feed_time(4, 12), links("hit")),
        ("g1", march_feed_time(4, 12), links("hit", "hit")),
    ),
    KP_READINGS: make_rows(
        "kp_id gstID observedTime kpIndex",
        ("k1", "g2", march_feed_time(5), 7.0),
        ("k2", "g1", march_feed_time(5), 99.0),
    ),
}


def test_best_analysis_takes_all_fields_from_one_row(answer):
    cmes = make_rows("activityID startTime", ("c", march_feed_time(1)), ("bare",))
    analyses = make_rows(
        "analysis_link activityID isMostAccurate submissionTime speed halfAngle",
        ("a0", "c", True, None, 1.0, 1.0),
        ("a2", "c", True, march_feed_time(2), 2.0, 2.0),
        ("a1", "c", True, march_feed_time(2), -999.0, None),
        ("a3", "c", None, march_feed_time(9), 3.0, 3.0),
        ("a4", "C", True, march_feed_time(9), 4.0, 4.0),
    )
    assert answer("cme_best_analysis", {CMES: cmes, ANALYSES: analyses}) == [
        ("bare", None, 0, None, None, None, None, None, None),
        ("c", march_datetime(1), 4, "a1", True, -999, None, None, None),
    ]


def test_impacts_with_missing_parent_rows_are_retained(answer):
    impacts = make_rows(
        "enlil_link arrivalTime",
        *[("r1", march_feed_time(1, 23))] * 2,
        ("r5", march_feed_time(4)),
        ("r9",),
    )
    cmes = make_rows(
        "activityID startTime sourceLocation", ("hit", march_feed_time(1), "N1W1")
    )
    fully_joined_row = (
        "r1",
        None,
        march_datetime(1, 23),
        None,
        "a2",
        march_datetime(2),
        "hit",
        None,
        None,
        march_datetime(1),
        "N1W1",
    )
    assert answer(
        "cme_impact_forecasts", FORECASTS | {IMPACTS: impacts, CMES: cmes}
    ) == [
        *[(*fully_joined_row, 1380, -60)] * 2,
        (
            "r5",
            None,
            march_datetime(4),
            None,
            "unknown",
            march_datetime(3),
            *[None] * 6,
            1440,
        ),
        ("r9", *[None] * 12),
    ]


def test_latest_run_without_arrival_supersedes_older_prediction(answer):
    assert answer("earth_arrival_outlook", FORECASTS) == [
        (
            "hit",
            "r1",
            march_datetime(5),
            None,
            5,
            "moderate",
            march_datetime(4),
            march_datetime(9),
        )
    ]


def test_forecast_errors_use_earliest_linked_storm(answer):
    assert answer("arrival_forecast_errors", FORECASTS) == [
        ("r0", "hit", "g1", march_datetime(9), march_datetime(4, 12), 6480, None),
        ("r1", "hit", "g1", march_datetime(5), march_datetime(4, 12), 720, 3600),
        ("r2", "hit", "g1", march_datetime(4), march_datetime(4, 12), -720, 3600),
    ]


def test_aurora_forecast_is_compared_with_max_valid_kp(answer):
    assert answer("aurora_forecast_skill", FORECASTS) == [
        ("moderate", "high", 1, -2),
        ("none", "none", 1, None),
    ]


def test_adjacent_alert_intervals_are_merged(answer):
    impacts = make_rows(
        "enlil_link location arrivalTime isGlancingBlow",
        *[("r1", "Mars", march_feed_time(2), False)] * 2,
        ("r2", "Mars", march_feed_time(2, 12), None),
        ("r2", "Mars", march_feed_time(3, 0, 1), True),
        ("r3", "mars", march_feed_time(2), False),
        ("r4", "", march_feed_time(2), False),
        ("r5", "Mars", "", False),
    )
    assert answer("impact_alert_periods", {IMPACTS: impacts}) == [
        ("Mars", march_datetime(1, 18), march_datetime(2, 18), 3, 2, 2),
        ("Mars", march_datetime(2, 18, 1), march_datetime(3, 6, 1), 1, 1, 0),
        ("mars", march_datetime(1, 18), march_datetime(2, 6), 1, 1, 1),
    ]
