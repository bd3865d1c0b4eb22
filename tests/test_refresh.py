"""Tests for incremental refreshes and reconciliation against refetched source data."""

import json
from datetime import date

import pytest

from heliospark import schemas
from heliospark.jobs.refresh import CHANGE_LOG, refresh
from heliospark.jobs.transform import TIMELINE
from heliospark.queries.warehouse import reconcile_warehouse
from heliospark.storage import landing
from heliospark.storage.landing import land_new_responses, read_unprocessed_responses
from heliospark.storage.site import INDEX_FILE, Site, month_of
from heliospark.storage.warehouse import Warehouse
from tests.scenario import FIRST_LOAD, RUN_TIME, SECOND_DAY, SECOND_LOAD
from tests.support import (
    make_df,
    indexed_files,
    published_events,
    make_response,
    collect_sorted_rows,
    collect_shuffle_stats,
    write_tables,
)

TABLES = (*schemas.EVENT_TABLES, schemas.KP_READINGS)

# All flares resent unchanged, then an update moving one to February, and a rejected response.
REVISION = [
    make_response(10, "FLR", FIRST_LOAD[0]["body"], day=SECOND_DAY),
    SECOND_LOAD[0] | {"response_id": 11},
    SECOND_LOAD[-1],
]


def run(spark, folder, responses):
    """Land responses, refresh as a new process would, and return processed counts by status."""
    land_new_responses(
        make_df(spark, schemas.FEED_RESPONSES, responses), f"{folder}/landing"
    )
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    site = Site(spark, f"{folder}/site")
    unprocessed_df = read_unprocessed_responses(warehouse, f"{folder}/landing")
    return refresh(
        warehouse, unprocessed_df, site, RUN_TIME, tables=TABLES
    ).loaded.verdicts


def current_folders(spark, folder):
    documents = indexed_files(folder / "site" / INDEX_FILE)
    mart_folders = Warehouse(spark, f"{folder}/warehouse").folders(TIMELINE)
    return {*mart_folders, *(str(file.parent) for file in documents)}


def later_changes(spark, folder):
    changes_df = (
        Warehouse(spark, f"{folder}/warehouse").read(CHANGE_LOG).filter("run_no > 1")
    )
    return collect_sorted_rows(
        changes_df, "run_no", "event_id", "change", "previous_time"
    )


def test_revision_rewrites_only_affected_partitions_and_matches_full_rebuild(
    spark, tmp_path
):
    run(spark, tmp_path, FIRST_LOAD)
    before = current_folders(spark, tmp_path)
    assert run(spark, tmp_path, FIRST_LOAD + REVISION) == {
        "accepted": 2,
        "missing_key": 1,
    }
    after = current_folders(spark, tmp_path)
    assert (
        sorted(folder[-7:] for folder in after - before)
        == ["2030-01"] * 2 + ["2030-02"] * 2
    )

    assert run(spark, tmp_path, REVISION) == {}
    assert current_folders(spark, tmp_path) == after
    assert later_changes(spark, tmp_path) == [
        (2, "f1", "revised", "2030-01-31T23:55:00")
    ]

    run(spark, tmp_path / "anew", FIRST_LOAD + REVISION)
    assert published_events(tmp_path / "site") == published_events(
        tmp_path / "anew" / "site"
    )
    warehouses = [
        Warehouse(spark, f"{root}/warehouse") for root in (tmp_path, tmp_path / "anew")
    ]
    assert collect_sorted_rows(warehouses[0].read(TIMELINE)) == collect_sorted_rows(
        warehouses[1].read(TIMELINE)
    )


def test_revision_parses_only_affected_documents(spark, tmp_path, monkeypatch):
    run(spark, tmp_path, FIRST_LOAD)
    original_entries = Site.entries
    parsed_months = set()

    def spy_entries(site, numbered_files):
        parsed_months.update(map(month_of, numbered_files))
        return original_entries(site, numbered_files)

    monkeypatch.setattr(Site, "entries", spy_entries)
    run(spark, tmp_path, REVISION)
    assert parsed_months == {"2030-01"}
    assert later_changes(spark, tmp_path) == [
        (2, "f1", "revised", "2030-01-31T23:55:00")
    ]


def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    run(spark, tmp_path, FIRST_LOAD)
    initial_events = published_events(tmp_path / "site")
    for cls, method_name, unprocessed_count in (
        (Warehouse, "commit", 3),
        (Site, "publish", 0),
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(cls, method_name, simulate_crash)
            run(spark, tmp_path, REVISION)
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
        assert (
            read_unprocessed_responses(warehouse, f"{tmp_path}/landing").count()
            == unprocessed_count
        )
        assert published_events(tmp_path / "site") == initial_events

    assert run(spark, tmp_path, []) == {}
    assert published_events(tmp_path / "site")[0]["event_time"] == "2030-02-01T00:05:00"
    assert later_changes(spark, tmp_path) == [
        (2, "f1", "revised", "2030-01-31T23:55:00")
    ]


@pytest.mark.usefixtures("as_if_large")
def test_new_responses_are_detected_without_shuffling_body_column(
    spark, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/landing"
    initial_df = make_df(spark, schemas.FEED_RESPONSES, FIRST_LOAD)
    land_new_responses(initial_df, folder)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    landing.record_handled(warehouse, initial_df)
    original_land, landed_dfs = landing._land, []
    monkeypatch.setattr(
        landing,
        "_land",
        lambda df, *args: (landed_dfs.append(df), original_land(df, *args)),
    )
    land_new_responses(
        make_df(spark, schemas.FEED_RESPONSES, FIRST_LOAD + REVISION), folder
    )

    for new_df in (landed_dfs[0], read_unprocessed_responses(warehouse, folder)):
        assert collect_sorted_rows(new_df, "response_id") == sorted(
            (response["response_id"],) for response in REVISION
        )
        assert all(
            "body" not in columns for columns, _ in collect_shuffle_stats(new_df)
        )


def test_reconciliation_reports_missing_outdated_and_withdrawn_rows(spark, tmp_path):
    def make_model_run(link, *locations):
        return {
            "link": link,
            "impactList": [{"location": location} for location in locations],
        }

    model_runs = [
        make_model_run("same", "Io", "Mars"),
        make_model_run("fewer", "Io"),
        make_model_run("none"),
    ]
    cme = {"activityID": "c", "cmeAnalyses": [{"link": "a", "enlilList": model_runs}]}
    flares = [
        {"flrID": "same", "instruments": [{"b": 2, "a": 1}]},
        {"flrID": "revised", "note": "x", "classType": "", "linkedEvents": []},
        {"flrID": "new"},
    ]
    impacts = {"same": ["Mars", "Io"], "fewer": ["Io", "Io"], "none": ["Io"]}
    tables = {
        schemas.BACKFILL_RESPONSES: [
            make_response(1, "FLR", [{"flrID": "same", "note": "superseded"}]),
            make_response(2, "FLR", flares),
            make_response(3, "CME", [cme]),
            make_response(4, "FLR", json.dumps(flares)[:-1], day=date(2024, 2, 22)),
        ],
        schemas.FLARES: [
            {
                "flrID": "same",
                "instruments": '[ {"a": 1, "b": 2} ]',
                "linkedEvents": "NaN",
            },
            {"flrID": "revised"},
            {"flrID": "covered", "beginTime": "2024-02-23T00:00Z"},
            {"flrID": "only in a rejected range", "beginTime": "2024-02-22T23:59Z"},
            {"flrID": "undated", "beginTime": "2024-02-25"},
        ],
        schemas.CMES: [{"activityID": "c"}],
        schemas.ANALYSES: [
            {"analysis_link": "a", "activityID": "c", "speed": float("nan")},
            {"analysis_link": "dropped", "activityID": "c"},
            {"analysis_link": "elsewhere", "activityID": "other"},
        ],
        schemas.MODEL_RUNS: [
            {"enlil_link": link, "analysis_link": "a"} for link in impacts
        ],
        schemas.IMPACTS: [
            {"enlil_link": link, "location": location}
            for link in impacts
            for location in impacts[link]
        ],
    }
    assert collect_sorted_rows(
        reconcile_warehouse(spark, write_tables(tmp_path, tables))
    ) == [
        ("raw_cme_analyses", "dropped", "withdrawn", None, None),
        ("raw_cme_enlil", "fewer", "outdated", "impactList", 3),
        ("raw_cme_enlil", "none", "outdated", "impactList", 3),
        ("raw_flr", "covered", "withdrawn", None, None),
        ("raw_flr", "new", "missing", None, 2),
        ("raw_flr", "revised", "outdated", "classType,linkedEvents,note", 2),
    ]
