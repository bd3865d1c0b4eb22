"""Small edge-case tables with many ties, nulls, shared IDs, orphan rows and malformed values.

All data is synthetic, including the deliberately corrupted text. Timestamps cluster around a
month boundary and a daylight saving time transition.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from heliospark import schemas
from heliospark.schemas import RawTable, Table
from tests.support import links, make_response

BAD_TIMES = [
    None,
    "",
    "pending",
    "2024-02-30T10:00Z",
    "2024-03-01T24:00Z",
    "2024-03-01T10:00:00Z",
    "2024-3-1T10:00Z",
    " 2024-03-01T10:00Z",
    "2024-03-01T10:00Z\n",
    "2024-03-01T10:00",
]
BAD_ARCHIVE_TIMES = [
    None,
    "",
    "2024-02-21",
    "2024-02-21T10:00Z",
    "2024-02-30T10:00:00",
    "soon",
]
FLARE_CLASSES = [
    "C10.0",
    "M1.0",
    "M1",
    "C9.9",
    "X2.5",
    "B3.1",
    "A0",
    "M",
    "",
    None,
    "X17+",
    "m1.4",
    "C3,4",
    " C3.4",
    "M2.3 ",
    "M1f",
    "M-1e1",
    "MNaN",
    "C.5",
]
SOURCE_LOCATIONS = [
    "N10W20",
    "S05E110",
    "S00E00",
    "N90W180",
    "N91W10",
    "N10W181",
    "n10w20",
    "",
    " ",
    None,
]
TEXTS = [
    'say "hi"\t\\',
    "line\nbreak",
    "Hα 131 Å",
    "😀",
    "～",
    "Mars",
    "MARS",
    "",
    None,
]
NUMBERS = [0.0, 4.67, 5.0, 6.67, 7.0, 9.0, -1.0, 99.0, 450.0, None]
SCALES = ["R0 S0 G0", "R1 S0 G2", "G3 R2", "S9 G45", "r4 XG5", "", None]
NON_FINITE = [math.nan, math.inf]
BAD_JSON = [
    "NaN",
    "null",
    "",
    "[]",
    "[1]",
    "[null]",
    '{"activityID": "e1", "displayName": "A"}',
    '[{"activityID": "e1", "displayName": "A"}',
    '[{"activityID": "e1"}] trailing',
    "[{'activityID': 'e1'}]",
    '[{"activityID": 7, "displayName": 7}, {"ActivityID": "e2"}]',
]
BAD_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[",
    "[] []",
    "[1]",
    "[null]",
    '[{"a": NaN}]',
    "<<<<<<< HEAD",
]
EVENT_IDS = ["", " ", "7", "E1", "😀", "～", *(f"e{number}" for number in range(90))]
BASE_TIMES = [datetime(2024, 2, 21), datetime(2024, 3, 1), datetime(2024, 3, 10, 2, 30)]
OFFSET_MINUTES = [
    -721,
    -720,
    -361,
    -360,
    -121,
    -120,
    -1,
    0,
    0,
    0,
    1,
    120,
    360,
    361,
    10440,
    10441,
]


def make_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    return {
        **{table: _random_raw_rows(rng, table) for table in schemas.RAW_TABLES},
        schemas.FEED_RESPONSES: [_random_response(rng, index) for index in range(90)],
        schemas.ARCHIVE_EVENTS: [
            {
                **_random_archive_entry(rng),
                "entry_no": entry_no,
                "severity_score": _random_number(rng),
            }
            for entry_no in rng.sample(range(-50, 1000), 300)
        ],
        schemas.ARCHIVE_FILES: [
            _random_archive_file(rng, index) for index in range(30)
        ],
        schemas.LIVE_POLLS: _random_polls(rng),
    }


def _candidate_keys(table: RawTable) -> list[str]:
    if table is schemas.IMPACTS:
        return _candidate_keys(table.parent)
    if table is schemas.KP_READINGS:
        return [
            f"{storm_id}-kp-{index}"
            for storm_id in EVENT_IDS[:30]
            for index in range(4)
        ]
    return (
        [f"{table.position}/{index}" for index in range(90)]
        if table.parent
        else EVENT_IDS
    )


def _skewed_choice(rng: Random, values: list) -> object:
    return rng.choice(values[: rng.choice([2, 12, len(values)])])


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMES) + timedelta(minutes=rng.choice(OFFSET_MINUTES))


def _random_number(rng: Random) -> float | None:
    return rng.choice(NUMBERS + NON_FINITE)


def _random_field_value(rng: Random, table: RawTable, name: str) -> object:
    """Generate a random field value in the feed's format."""
    if name in table.time_columns:
        is_invalid = rng.random() < 0.15
        return (
            rng.choice(BAD_TIMES)
            if is_invalid
            else f"{_random_timestamp(rng):%Y-%m-%dT%H:%MZ}"
        )
    if name == "linkedEvents":
        items = [
            _skewed_choice(rng, EVENT_IDS) for _ in range(rng.choice([0, 0, 1, 1, 3]))
        ]
        return json.loads(links(*items))
    if name in table.json_columns:
        items = [
            _make_list_item(table, text)
            for text in rng.choices(TEXTS, k=rng.randrange(3))
        ]
        return rng.choice(
            [items, items, items, None, "plain text", {"b": 1.5, "a": None}]
        )
    values_by_name = {"classType": FLARE_CLASSES, "sourceLocation": SOURCE_LOCATIONS}
    values_by_type = {
        schemas.TEXT: TEXTS,
        schemas.DOUBLE: NUMBERS,
        schemas.BOOLEAN: [True, False, None],
        schemas.INT: [1, 2, None],
        schemas.BIGINT: [13500, 13500, 13500, -1, 2**40, None],
    }
    return rng.choice(
        values_by_name.get(name) or values_by_type[table.schema[name].dataType]
    )


def _make_list_item(table: RawTable, name: str | None) -> dict:
    """Build an object that can be used as either an instrument or a notification."""
    issue_time = _random_field_value(
        Random(f"{table.name} {name}"), table, table.main_time
    )
    return {"displayName": name, "messageIssueTime": issue_time}


def _random_raw_rows(rng: Random, table: RawTable) -> list[dict]:
    keys = _candidate_keys(table)
    rows = []
    for key in keys[:3] + rng.sample(keys[3:], 55):
        row = {
            name: _random_field_value(rng, table, name) for name in table.columns
        } | {table.key: key}
        if table.parent:
            row[table.parent.key] = _skewed_choice(rng, _candidate_keys(table.parent))
        for name in table.json_columns:
            is_invalid = rng.random() < 0.25
            row[name] = (
                rng.choice([*BAD_JSON, None]) if is_invalid else json.dumps(row[name])
            )
        for field in table.schema:
            if field.dataType == schemas.DOUBLE:
                row[field.name] = _random_number(rng)
        rows.append(row)
    return rows if table.keyed else rows + rng.choices(rows, k=20)


def _random_record(rng: Random, levels: tuple[RawTable, ...]) -> dict:
    table, *child_levels = levels
    # Reuse a few seeds so that consecutive versions of a record often have identical values.
    field_rng = Random(rng.choice([0, 0, 1, rng.random()]))
    keys = {level.key for level in table.levels}
    value_fields = [name for name in table.columns if name not in keys]
    record = {
        name: _random_field_value(field_rng, table, name)
        for name in value_fields
        if field_rng.random() < 0.9
    }
    if table.key_field and rng.random() < 0.99:
        record[table.key_field] = _skewed_choice(rng, _candidate_keys(table))
    if child_levels and rng.random() < 0.9:
        children = [
            _random_record(rng, tuple(child_levels)) for _ in range(rng.randrange(4))
        ]
        record[child_levels[0].list_field] = rng.choice([children] * 9 + [None])
    if rng.random() < 0.1:
        record[rng.choice(["Note", "reviewState"])] = rng.choice([None, {"open": True}])
    if rng.random() < 0.02:
        wrong_type_value = rng.choice(["n/a", 1.5, True, [None]])
        record[rng.choice(sorted(record) or ["note"])] = wrong_type_value
    return dict(rng.sample(list(record.items()), len(record)))


def _random_response(rng: Random, index: int) -> dict:
    feed = rng.choice(list(schemas.FEEDS))
    body = [_random_record(rng, schemas.FEEDS[feed]) for _ in range(rng.randrange(6))]
    return make_response(
        response_id=(index * 37) % 101,
        feed=rng.choice([feed] * 30 + ["flr"]),
        body=BAD_BODIES[index] if index < len(BAD_BODIES) else body,
        status=rng.choice([200] * 20 + [500, None]),
        day=date(2024, 3, rng.randint(2, 7)),
    )


def _random_archive_entry(rng: Random) -> dict:
    is_invalid = rng.random() < 0.2
    return {
        "event_id": rng.choice(
            [None, rng.choice(EVENT_IDS), f"old{rng.randrange(80)}"]
        ),
        "event_type": rng.choice(["FLR", "FLR", "CME", "GST", "flr", "SEP", None]),
        "event_time": (
            rng.choice(BAD_ARCHIVE_TIMES)
            if is_invalid
            else _random_timestamp(rng).isoformat()
        ),
        "description": rng.choice(TEXTS),
    }


def _random_archive_file(rng: Random, index: int) -> dict:
    overrides = [
        {},
        {},
        {"event_id": 7},
        {"description": {"a": [1]}},
        {"Event_Time": "x"},
    ]
    entries = [
        _random_archive_entry(rng)
        | {"severity_score": rng.choice([2.3, 4, None, "5.5", True, [1]])}
        | rng.choice(overrides)
        for _ in range(rng.randrange(12))
    ]
    content = (
        BAD_BODIES[index] if index < len(BAD_BODIES) else json.dumps(entries, indent=2)
    )
    return {
        "file_id": (index * 7) % 31,
        "file_name": f"{index}.json",
        "content": content,
    }


def _random_polls(rng: Random) -> list[dict]:
    offset_seconds = [
        -10800,
        -1801,
        -1800,
        -301,
        -300,
        -0.5,
        0,
        0,
        0.5,
        59,
        300,
        1800,
        3600,
        10800,
    ]
    polls = []
    for poll_id in rng.sample(range(5000), 400):
        base_time = rng.choice([*BASE_TIMES, datetime(2024, 3, 12, 15)])
        observed_time = base_time + timedelta(seconds=rng.choice(offset_seconds))
        polls.append(
            {
                "poll_id": poll_id,
                "polled_at": BASE_TIMES[0] + timedelta(minutes=poll_id),
                "observed_time": rng.choice([observed_time] * 15 + [None]),
                "kp_index": _random_number(rng),
                "source": rng.choice(
                    ["main"] * 4 + ["Main", "", None, f"s{poll_id % 40}"]
                ),
                "storm_scales": rng.choice(SCALES),
            }
        )
    return polls + rng.choices(polls, k=60)
