"""End-to-end CLI tests, from landing zone files to a published site."""

import json
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from heliospark.cli import main
from heliospark.queries.analytics import storm_profiles
from heliospark.queries.archive import archive_summary
from heliospark.schemas import FEED_RESPONSES, LIVE_POLLS
from heliospark.storage.table_store import TableStore
from heliospark.streaming.aurora import LIVE_OUTLOOK_FILE
from heliospark.streaming.feeds import DAILY_COUNTS
from tests.scenario import FIRST_LOAD, RUN_TIME, SECOND_LOAD
from tests.support import make_arrow_table, published_events, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_two_daily_runs_end_to_end(spark, tmp_path, capsys):
    landing_arg, warehouse_arg, site_arg = (
        f"--{name}={tmp_path / name}" for name in ("landing", "warehouse", "site")
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "old.json").write_text(
        '[{"event_id": "old", "event_time": "2001-04-02T21:51:00"}]'
    )

    pq.write_table(
        make_arrow_table(FEED_RESPONSES, FIRST_LOAD), tmp_path / "landing" / "1.parquet"
    )
    main(["load", landing_arg, warehouse_arg, "--feeds", "FLR", "GST"])
    main(["transform", warehouse_arg, "--strict"])
    main(["publish", warehouse_arg, site_arg, f"--archive={tmp_path / 'old.json'}"])
    first_ids = [event["event_id"] for event in published_events(tmp_path / "site")]
    assert first_ids == ["f1", "g1", "f0", "old", "f2"]

    pq.write_table(
        make_arrow_table(FEED_RESPONSES, SECOND_LOAD),
        tmp_path / "landing" / "2.parquet",
    )
    main(["refresh", landing_arg, warehouse_arg, site_arg, f"--run-time={RUN_TIME}"])
    assert [list(event.values()) for event in published_events(tmp_path / "site")] == [
        ["f1", "FLR", "2030-02-01T00:05:00", "Class X1.0 solar flare", 1.0],
        ["g1", "GST", "2030-01-31T15:00:00", "Geomagnetic storm", None],
        ["c1", "CME", "2030-01-29T10:00:00", "Coronal mass ejection from N10W20", None],
        ["f0", "FLR", "2029-11-05T08:00:00", "Class C1 solar flare", 1.0],
        ["old", None, "2001-04-02T21:51:00", None, None],
        ["f2", "FLR", None, None, None],
    ]
    assert list(
        json.loads((tmp_path / "site" / "outlook.json").read_text()).items()
    ) == [
        ("gst_id", "g1"),
        ("last_observed_time", "2030-01-31T21:00:00"),
        ("last_kp_index", 5.0),
        ("source", "ground"),
        ("aurora_chance", "moderate"),
        ("calculated_at", "2030-02-02T06:00:00.000000+00:00"),
    ]

    # The built-in queries can read the jobs' output.
    assert collect_sorted_rows(
        storm_profiles(spark, f"{tmp_path}/warehouse"), "peak_kp"
    ) == [(8.0,)]
    assert collect_sorted_rows(
        archive_summary(spark, f"{tmp_path}/warehouse"), "events"
    ) == [(5,)]
    assert collect_sorted_rows(
        archive_summary(spark, f"{tmp_path}/site"), "events", "active_days"
    ) == [(6, 5)]

    main(["unused", f"--folder={tmp_path / 'site'}"])
    (stale_january_path,) = capsys.readouterr().out.splitlines()
    assert collect_sorted_rows(spark.read.json(stale_january_path), "event_id") == [
        ("f1",),
        ("g1",),
    ]


def test_saved_responses_are_ingested_and_streamed_to_site_and_calendar(
    spark, tmp_path
):
    def make_dir_args(*names):
        return [f"--{name}={tmp_path / name}" for name in names]

    (tmp_path / "answers" / "GST").mkdir(parents=True)
    (tmp_path / "answers" / "GST" / "2030-01-25_2030-02-01.json").write_text(
        FIRST_LOAD[2]["body"]
    )
    main(["land", *make_dir_args("answers", "landing")])
    main(["stream-site", *make_dir_args("landing", "warehouse", "site")])
    main(
        [
            "stream-calendar",
            *make_dir_args("landing", "output"),
            f"--data={tmp_path / 'warehouse'}",
        ]
    )

    assert [event["event_id"] for event in published_events(tmp_path / "site")] == [
        "g1"
    ]
    counts_df = TableStore(spark, f"{tmp_path}/output").read(DAILY_COUNTS)
    assert collect_sorted_rows(counts_df) == [(date(2030, 1, 31), "GST", 1)]


def test_poll_backlog_is_processed_one_file_per_micro_batch(tmp_path):
    (tmp_path / "polls").mkdir()
    for poll_id in range(3):
        poll = {
            "poll_id": poll_id,
            "observed_time": RUN_TIME,
            "kp_index": 5.0 + poll_id,
        }
        pq.write_table(
            make_arrow_table(LIVE_POLLS, [poll]),
            tmp_path / "polls" / f"{poll_id}.parquet",
        )

    dir_args = [f"--polls={tmp_path / 'polls'}", f"--output={tmp_path}"]
    main(["stream-live", "outlook", *dir_args, "--batch-files=1"])
    assert (
        json.loads((tmp_path / LIVE_OUTLOOK_FILE).read_text())["aurora_chance"]
        == "high"
    )
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    ("command", "options", "job"),
    [
        ("fetch", ["url", "landing"], "fetch_feeds"),
        ("catch-up", ["landing", "warehouse"], "catch_up"),
        ("stream-loads", ["landing", "warehouse"], "feeds.maintain_raw_tables"),
        ("stream-links", ["flares", "cmes", "output"], "links.maintain_linked_pairs"),
    ],
)
def test_command_calls_job_with_arguments_matching_its_signature(
    tmp_path, command, options, job
):
    with patch(f"heliospark.cli.{job}", autospec=True) as mock_job:
        main([command, *(f"--{option}={tmp_path}" for option in options)])
    mock_job.assert_called_once()


def test_query_accepts_parameters_and_saves_result(tmp_path, awkward_dir):
    parameter_args = ["--set", "month=2024-03-01", "types=CME,SEP"]
    dir_args = [f"--data={awkward_dir}", f"--save={tmp_path}/out"]
    main(["query", "events_in_month", *dir_args, *parameter_args])
    events = pq.read_table(tmp_path / "out").to_pylist()
    assert {(event["event_type"], event["event_time"].month) for event in events} == {
        ("CME", 3),
        ("SEP", 3),
    }


def test_query_rejects_unknown_parameter(awkward_dir):
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["query", "events_on_day", f"--data={awkward_dir}", "--set", "colour=red"])


def test_list_prints_available_queries(capsys):
    main(["list"])
    assert "event_chains" in capsys.readouterr().out
