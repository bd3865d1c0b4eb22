"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import functions as F

from heliospark.functions import json_text, kp, solar, times
from tests.support import from_arrow


def assert_maps(spark, column_fn, cases):
    """Assert that `column_fn` maps each key of `cases` to its value."""
    input_df = from_arrow(spark, pa.table({"value": list(cases)}))
    results = [row[0] for row in input_df.select(column_fn(F.col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_feed_times_are_parsed_strictly(spark):
    malformed = [
        None,
        "",
        "pending",
        "2023-02-29T10:00Z",
        "2024-03-01T24:00Z",
        "2024-03-01T10:60Z",
        "2024-03-01T10:00:00Z",
        "2024-3-1T10:00Z",
        "2024-03-01 10:00Z",
        "2024-03-01T10:00z",
        "2024-03-01T10:00Z\n",
        " 2024-03-01T10:00Z",
        "2024-03-01T10:0 Z",
        "0000-01-01T00:00Z",
        "+024-03-01T10:00Z",
        "02024-3-01T10:00Z",
        "2024-3-1T1:00:00Z",
        "２０２４-03-01T10:00Z",
    ]
    valid = {
        "2024-02-29T23:59Z": datetime(2024, 2, 29, 23, 59),
        "1859-09-01T11:18Z": datetime(1859, 9, 1, 11, 18),
    }
    assert_maps(spark, times.parse_feed_time, valid | dict.fromkeys(malformed))


def test_archive_times_are_parsed_strictly(spark):
    malformed = [
        "2024-03-01",
        "2024-03-01T10:00Z",
        "2024-03-01T10:00:60",
        "2024-03-01T10:00:00.5",
    ]
    valid = {"2024-03-01T10:00:59": datetime(2024, 3, 1, 10, 0, 59)}
    assert_maps(spark, times.parse_archive_time, valid | dict.fromkeys(malformed))


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark):
    assert_maps(
        spark,
        lambda text: times.format_iso_time(times.parse_feed_time(text)),
        {"2024-03-10T02:30Z": "2024-03-10T02:30:00"},
    )
    assert_maps(
        spark,
        lambda time: times.period_start(time, timedelta(hours=3)),
        {
            datetime(2024, 3, 10, 2, 59, 59): datetime(2024, 3, 10),
            datetime(2024, 3, 10, 3): datetime(2024, 3, 10, 3),
            datetime(1960, 1, 1, 5): datetime(1960, 1, 1, 3),
        },
    )


def test_minutes_between_truncates_toward_zero(spark):
    end = datetime(2024, 3, 10, 6, tzinfo=timezone(timedelta(hours=2)))
    assert_maps(
        spark,
        lambda start: times.minutes_between(start, times.timestamp_ntz_literal(end)),
        {
            datetime(2024, 3, 10, 1): 180,
            datetime(2024, 3, 10, 3, 58, 1): 1,
            datetime(2024, 3, 10, 4, 1, 59): -1,
        },
    )


def test_class_magnitude_accepts_only_decimal_numbers(spark):
    valid = {"M2.3": 2.3, "X10": 10.0, "m1.4": 1.4, "M -1e1 ": -10.0, "C.5": 0.5}
    invalid = [
        None,
        "",
        "M",
        "X17+",
        "C3,4",
        "M1f",
        "M1d",
        "MNaN",
        "MInfinity",
        "M0x1p3",
        " C3.4",
    ]
    assert_maps(spark, solar.class_magnitude, valid | dict.fromkeys(invalid))


def test_flux_is_comparable_across_flare_classes(spark):
    valid = {"C10.0": 1e-5, "M1": 1e-5, "C9.9": 9.9e-6, "A0": 0.0, "X28": 2.8e-3}
    assert_maps(
        spark,
        solar.flux,
        valid | dict.fromkeys(["m1.4", "M2.3 ", "M1.", "Z1", "", None]),
    )


def test_disc_positions_are_parsed_strictly(spark):
    valid = {
        "N10W20": [10, 20],
        "S05E110": [-5, -110],
        "N90W180": [90, 180],
        "S0E0": [0, 0],
    }
    invalid = ["N91W10", "N10W181", "n10w20", "N100W20", "N10W20 ", "W limb", "", None]
    assert_maps(
        spark,
        lambda location: F.array(*solar.parse_disc_position(location)),
        valid | dict.fromkeys(invalid, [None, None]),
    )


def test_aurora_chance_thresholds_are_inclusive(spark):
    cases = {4.99: "low", 5.0: "moderate", 6.99: "moderate", 7.0: "high"}
    assert_maps(spark, kp.aurora_chance, cases | {None: "low", math.nan: "low"})


def test_extract_string_values_requires_json_array_of_objects(spark):
    valid = {
        '[{"id": "a"}, {"id": 7}, {"id": null}, {"ID": "b"}, {"id": "a"}]': ["a", "a"],
        ' [{"id": "\\u00c5", "more": {"id": "inner"}}]\n': ["Å"],
        '[{"id": "first", "id": "last"}]': ["last"],
    }
    invalid = [
        None,
        "",
        "null",
        "NaN",
        '{"id": "a"}',
        '[{"id": "a"}',
        '[{"id": "a"}]]',
        '[{"id": "a"},]',
        '[{"id": "a"}] more',
        '[{"id": "a"}], []',
        '[{"id": "a"}, 1]',
        '[{"id": "a"}, null]',
        "[{'id': 'a'}]",
        '[{"id": "a", "n": NaN}]',
        '[{"id": "a"}]]}',
    ]
    assert_maps(
        spark,
        lambda text: json_text.extract_string_values(text, "id"),
        valid | dict.fromkeys(invalid, []),
    )
