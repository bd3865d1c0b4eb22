"""Tests for validating and flattening feed responses. All bodies, valid or corrupted, are synthetic."""

import json
from datetime import date

from heliospark.plans.feed_audit import profile_fields
from heliospark.plans.flatten import flatten
from heliospark.plans.request_ranges import compute_date_coverage
from heliospark.queries.analytics import event_links
from heliospark.queries.archive import import_archive_files
from heliospark.queries.warehouse import warehouse_quality_report
from heliospark.schemas import ARCHIVE_FILES, FEED_RESPONSES, FLARES, KP_READINGS
from heliospark.sources.feeds import validate_responses
from tests.support import (
    make_df,
    links,
    make_response,
    collect_sorted_rows,
    write_tables,
)

# Suffixes after a complete array that would close or extend an enclosing JSON wrapper.
TRAILING_JSON = [
    '],"x":[[]',
    '],"closed":true} junk',
    ',"x":[]',
    "}} junk",
    '},"x":{"y":1',
    '},"marked":{"y":[]',
]


def make_cme_body_with_run(model_run):
    return [
        {"activityID": "c", "cmeAnalyses": [{"link": "a", "enlilList": [model_run]}]}
    ]


VALIDATION_CASES = [
    ("accepted", "FLR", " [ ] "),
    (
        "accepted",
        "FLR",
        [{"flrID": 7, "note": {"any": "value"}, "peakTime": "soon", "new": 1}],
    ),
    ("accepted", "FLR", [{"flrID": "", "VersionId": "unknown to the schema"}]),
    ("accepted", "FLR", '[{"flrID": "f", "instruments": [{"a": 1, "a": 2}]}]'),
    (
        "accepted",
        "CME",
        make_cme_body_with_run({"link": "r", "au": 2, "impactList": [{}]}),
    ),
    ("unknown_feed", "flr", []),
    *(("malformed", "FLR", '[{"flrID":"a"}]' + suffix) for suffix in TRAILING_JSON),
    ("malformed", "FLR", None),
    ("malformed", "FLR", ""),
    ("malformed", "FLR", '{"flrID": "f"}'),
    ("malformed", "FLR", '[{"flrID": "f"}, {"flr'),
    ("malformed", "FLR", '[{"flrID": "f"}] <html>'),
    ("malformed", "FLR", '[{"flrID": "f", "versionId": "one"}, null]'),
    ("malformed", "GST", '[{"gstID": "g", "allKpIndex": [{"kpIndex": NaN}]}]'),
    ("wrong_type", "FLR", [{"flrID": "f", "activeRegionNum": 14000.0}]),
    ("wrong_type", "FLR", [{"flrID": "f", "versionId": 2**31}]),
    ("wrong_type", "FLR", [{"versionId": "1"}]),
    ("wrong_type", "GST", [{"gstID": "g", "allKpIndex": [{"kpIndex": "NaN"}]}]),
    ("wrong_type", "GST", [{"gstID": "g", "allKpIndex": {}}]),
    ("wrong_type", "CME", make_cme_body_with_run({"link": "r", "isEarthGB": 1})),
    ("wrong_type", "CME", make_cme_body_with_run({"impactList": [None]})),
    ("missing_key", "FLR", [{"flrID": "f"}, {"flrid": "g"}]),
    ("missing_key", "CME", make_cme_body_with_run({"link": None})),
]


def make_validated_df(spark, *responses):
    return validate_responses(make_df(spark, FEED_RESPONSES, responses))


def test_validation_assigns_expected_verdicts(spark):
    responses = [
        make_response(response_id, feed, body)
        for response_id, (_, feed, body) in enumerate(VALIDATION_CASES)
    ]
    assert collect_sorted_rows(
        make_validated_df(spark, *responses), "response_id", "verdict"
    ) == [
        (response_id, verdict)
        for response_id, (verdict, _, _) in enumerate(VALIDATION_CASES)
    ]


def test_http_error_rejects_response_with_valid_body(spark):
    body = [{"flrID": "f"}]
    validated_df = make_validated_df(
        spark, make_response(1, "FLR", body, 500), make_response(2, "FLR", body, None)
    )
    assert (
        collect_sorted_rows(validated_df, "verdict", "record_count")
        == [("http_error", None)] * 2
    )
    assert flatten(validated_df, FLARES).isEmpty()


def test_nested_values_are_serialized_as_equivalent_json(spark):
    values = [
        [],
        [{"displayName": "Hα", "extra": None}],
        "text",
        "[]",
        1.5,
        {"a": [True]},
    ]
    body = [
        {"flrID": "f", "instruments": value, "linkedEvents": value}
        for value in [*values, None]
    ]
    flares_df = flatten(
        make_validated_df(spark, make_response(1, "FLR", [*body, {"flrID": "f"}])),
        FLARES,
    )
    *populated_rows, null_row, missing_fields_row = collect_sorted_rows(
        flares_df, "record_pos", "instruments", "linkedEvents"
    )
    assert [json.loads(row[1]) for row in populated_rows] == values
    assert [json.loads(row[2]) for row in populated_rows] == values
    assert null_row[1:] == missing_fields_row[1:] == ("null", None)


def test_readings_are_keyed_by_array_position_not_time(spark):
    readings = [{"observedTime": f"2024-03-01T{23 - hour}:00Z"} for hour in range(11)]
    validated_df = make_validated_df(
        spark, make_response(1, "GST", [{"gstID": "g", "allKpIndex": readings}])
    )
    assert dict(
        collect_sorted_rows(flatten(validated_df, KP_READINGS), "kp_id", "observedTime")
    ) == {
        f"g-kp-{index}": reading["observedTime"]
        for index, reading in enumerate(readings)
    }


def test_field_profile_uses_last_value_of_duplicate_json_key(spark):
    body = '[{"flrID": "a", "note": "x", "Note": "", "note": null}, {"flrID": "b"}]'
    rows = collect_sorted_rows(
        profile_fields(make_validated_df(spark, make_response(1, "FLR", body)))
    )
    profile = {row[1]: row[2:] for row in rows}
    assert profile["note"] == (True, 0, 1, 1)
    assert profile["Note"] == (False, 1, 0, 1)
    assert profile["peakTime"] == (True, 0, 0, 2)


def test_dates_without_accepted_response_need_fetch(spark):
    day_statuses = [(8, 200), (10, 500), (20, 200)]
    responses = [
        make_response(day, "GST", [], status, date(2024, 3, day))
        for day, status in day_statuses
    ]
    missing_dates_df = compute_date_coverage(
        make_validated_df(spark, *responses)
    ).filter("needs_fetch")
    assert [
        (day.day, response_count)
        for day, response_count in collect_sorted_rows(
            missing_dates_df, "day", "responses"
        )
    ] == [
        (9, 1),
        (10, 1),
        (11, 0),
        (12, 0),
    ]


def test_trailing_json_invalidates_archive_files_and_linked_events(spark, tmp_path):
    suffixes = list(enumerate(["", *TRAILING_JSON]))
    files = [
        {"file_id": n, "content": f'[{{"event_id":"e{n}"}}]{suffix}'}
        for n, suffix in suffixes
    ]
    flares = [
        {"flrID": f"f{n}", "linkedEvents": links("c") + suffix}
        for n, suffix in suffixes
    ]
    data_dir = write_tables(tmp_path, {ARCHIVE_FILES: files, FLARES: flares})

    assert collect_sorted_rows(import_archive_files(spark, data_dir), "event_id") == [
        ("e0",)
    ]
    assert collect_sorted_rows(event_links(spark, data_dir), "from_id", "to_id") == [
        ("f0", "c")
    ]
    report = collect_sorted_rows(
        warehouse_quality_report(spark, data_dir), "table_name", "bad_json_rows"
    )
    assert (FLARES.name, len(TRAILING_JSON)) in report
