"""Tests for archive reports, compared with hand-computed results."""

from datetime import date

from heliospark.schemas import ARCHIVE_EVENTS, CMES, FLARES
from tests.support import make_rows

ARCHIVE = {
    ARCHIVE_EVENTS: make_rows(
        "entry_no event_id event_type event_time",
        (1, "moved", "FLR", "2023-01-01T00:00:00"),
        (2, "moved", "FLR", "2024-01-31T23:59:59"),
        (3, "odd", "flr", "2024-01-31T00:00:00"),
        (4, "storm", "GST", "2024-03-01T00:00:00"),
        (5, "undated", "CME", "2024-05-01"),
        (6, "", "CME", "2024-06-01T00:00:00"),
        (7, None, "CME", "2024-06-01T00:00:00"),
    )
}


def test_calendar_includes_every_day_of_month_without_events(answer):
    rows = answer("month_calendar", ARCHIVE)
    assert len(rows) == 31 + 29 + 31
    assert [rows[index] for index in (0, 30, 59, 60, 90)] == [
        (date(2024, 1, 1), date(2024, 1, 1), 1, 0, 0, 0, 0, 2),
        (date(2024, 1, 31), date(2024, 1, 1), 3, 2, 1, 0, 0, 2),
        (date(2024, 2, 29), date(2024, 2, 1), 4, 0, 0, 0, 0, 0),
        (date(2024, 3, 1), date(2024, 3, 1), 5, 1, 0, 0, 1, 1),
        (date(2024, 3, 31), date(2024, 3, 1), 7, 0, 0, 0, 0, 1),
    ]


def test_rolling_activity_uses_27_day_window(answer):
    rows = answer("rolling_event_activity", ARCHIVE)
    flares = [row[1:] for row in rows if row[0] == "FLR"]
    assert len(rows) == 3 * len(flares) == 3 * 31
    assert [flares[index] for index in (0, 1, 26, 27)] == [
        (date(2024, 1, 31), 1, 1, 1),
        (date(2024, 2, 1), 0, 1, 1 / 2),
        (date(2024, 2, 26), 0, 1, 1 / 27),
        (date(2024, 2, 27), 0, 0, 0),
    ]


def test_merge_counts_empty_id_in_incoming_but_not_archived_events(answer):
    incoming_tables = {
        FLARES: make_rows("flrID", ("moved",), ("",)),
        CMES: make_rows("activityID", ("moved",)),
    }
    assert answer("archive_merge_counts", ARCHIVE | incoming_tables) == [
        (3, 7, 2, 1, 1, 1, 3, 5)
    ]
