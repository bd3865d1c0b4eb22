"""Tests for feed load reports, compared with hand-computed results."""

from datetime import date, datetime

from heliospark.schemas import FEED_RESPONSES, IMPACTS, MODEL_RUNS
from tests.scenario import FIRST_LOAD, SECOND_LOAD
from tests.support import make_rows, march_datetime, make_response, march_feed_time


def test_trailing_window_filters_on_begin_time_with_inclusive_bounds(answer):
    flares = make_rows(
        "flrID beginTime peakTime",
        ("early", "2024-02-26T23:59Z", "2024-02-27T00:05Z"),
        ("first", "2024-02-27T00:00Z"),
        *[("last", march_feed_time(5, 23, 59))] * 2,
        ("late", march_feed_time(6)),
        ("undated", None, march_feed_time(1)),
    )
    responses = [
        make_response(1, "FLR", flares),
        make_response(2, "FLR", flares, status=500),
    ]
    assert answer("trailing_window", {FEED_RESPONSES: responses}) == [
        (1, 1, "FLR", "first", datetime(2024, 2, 27)),
        (1, 2, "FLR", "last", march_datetime(5, 23, 59)),
        (1, 3, "FLR", "last", march_datetime(5, 23, 59)),
    ]


def make_daily_storm_responses(*daily_versions):
    """Build one response per day starting on 1 March, each with the given versions of one storm."""
    columns = "gstID startTime versionId"
    bodies = (
        make_rows(
            columns, *(("g", march_feed_time(1), version) for version in versions)
        )
        for versions in daily_versions
    )
    responses = [
        make_response(n, "GST", body, day=date(2024, 3, n))
        for n, body in enumerate(bodies, 1)
    ]
    return {FEED_RESPONSES: responses}


def test_reverting_to_previous_state_creates_new_revision(answer):
    def make_revision_row(revision_number, version, *remaining_fields):
        return (
            "GST",
            "g",
            revision_number,
            version,
            None,
            march_feed_time(1),
            None,
            None,
            *remaining_fields,
        )

    assert answer(
        "feed_revision_history",
        make_daily_storm_responses([1], [1, 2], [1], [None, None]),
    ) == [
        make_revision_row(1, 1, 2, 1, 2, False),
        make_revision_row(2, 2, 1, 2, 3, False),
        make_revision_row(3, 1, 1, 3, 4, True),
        make_revision_row(4, None, 2, 4, None, False),
    ]


def test_revision_reverted_within_same_load_is_not_counted(answer):
    assert answer(
        "revisions_by_event_age", make_daily_storm_responses([1], [2, 1], [None])
    ) == [
        ("GST", 0, 1, 1, 0),
        ("GST", 1, 1, 0, 0),
        ("GST", 2, 1, 0, 1),
    ]


def test_stale_child_detection_uses_only_direct_parent(answer):
    model_runs = make_rows(
        "enlil_link analysis_link", ("unlisted", "a1"), ("deep", "a2"), ("safe", "a9")
    )
    tables = {FEED_RESPONSES: FIRST_LOAD + SECOND_LOAD, MODEL_RUNS: model_runs}
    assert answer("leftover_children", tables) == [
        ("raw_cme_analyses", "a2", "c1", 5, 1),
        ("raw_cme_enlil", "deep", "a2", 2, 1),
        ("raw_cme_enlil", "unlisted", "a1", 5, 1),
        ("raw_cme_impacts", "r2", "r2", 5, 1),
        ("raw_gst_kp_index", "g1-kp-1", "g1", 6, 1),
    ]


def test_impacts_are_compared_as_multisets(answer):
    stored_impacts = make_rows(
        "enlil_link location", *[("r1", "Io"), ("r2", "Venus")] * 2, ("r3", "Io")
    )
    tables = {FEED_RESPONSES: FIRST_LOAD + SECOND_LOAD, IMPACTS: stored_impacts}
    assert answer("replace_impact_groups", tables) == [
        ("r1", 2, 5, 2, 2, False),
        ("r2", 1, 2, 2, 1, True),
    ]
