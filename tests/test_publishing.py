"""Tests for views, marts and published files. The corrupt archive files are synthetic."""

import json
import shutil
from collections import Counter
from itertools import product

import pytest

from heliospark.jobs import archive as archive_jobs
from heliospark.jobs import export
from heliospark.jobs.publish import PublishReport, publish_archive
from heliospark.jobs.transform import OUTLOOK, TIMELINE, MalformedTimesError
from heliospark.plans.archive import published_order, with_sorting_month
from heliospark.plans.timeline import flares_to_events
from heliospark.queries.live import current_conditions
from heliospark.queries.staging import stage_storms
from heliospark.queries.warehouse import (
    DEFECTS,
    build_warehouse_models,
    warehouse_quality_report,
)
from heliospark.schemas import ARCHIVE_EVENTS, FLARES, IMPACTS, KP_READINGS, STORMS
from heliospark.sources.archive import document_entries
from heliospark.sources.documents import read_documents
from heliospark.storage import scratch
from heliospark.storage import site as site_module
from heliospark.storage.site import INDEX_FILE, Site
from heliospark.storage.table_store import TableStore
from tests.support import (
    executed_plan,
    make_df,
    indexed_files,
    published_events,
    collect_sorted_rows,
    collect_shuffle_stats,
    make_staged_df,
    write_tables,
)


def make_timeline(spark, **peaks):
    flares = [
        {"flrID": key, "peakTime": peak, "classType": "M1"}
        for key, peak in peaks.items()
    ]
    return flares_to_events(make_staged_df(spark, FLARES, flares))


def make_events_df(spark, **times):
    entries = [{"event_id": key, "event_time": time} for key, time in times.items()]
    return make_df(spark, ARCHIVE_EVENTS, entries).drop("entry_no")


def test_malformed_timestamps_are_logged_or_raise_in_strict_mode(
    spark, tmp_path, caplog
):
    storms = [{"gstID": "g", "startTime": "soon"}, {"gstID": "h"}]
    data_dir = write_tables(tmp_path, {STORMS: storms})
    stage_storms(spark, data_dir)
    assert "raw_gst.startTime has 1 malformed times, such as 'soon'" in caplog.text
    assert collect_sorted_rows(spark.table("stg_gst"), "gst_id", "start_time") == [
        ("g", None),
        ("h", None),
    ]

    with pytest.raises(MalformedTimesError, match="raw_gst.startTime"):
        build_warehouse_models(
            spark, data_dir, output_dir=str(tmp_path / "marts"), strict=True
        )
    assert not (tmp_path / "marts").exists()


def test_missing_raw_tables_produce_empty_marts(spark, tmp_path):
    models = build_warehouse_models(
        spark, str(tmp_path / "nothing"), output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(models, "row_count") == [(0,)] * 9
    assert {TIMELINE, OUTLOOK} <= {folder.name for folder in tmp_path.iterdir()}


def test_invalid_rows_are_written_with_failure_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {IMPACTS: [{"enlil_link": "r", "arrivalTime": ""}] * 2}
    )
    warehouse_quality_report(spark, data_dir, output_dir=str(tmp_path))
    defects = TableStore(spark, str(tmp_path)).read(DEFECTS).collect()
    reasons = Counter(row.reason for row in defects)
    assert reasons == {"malformed_time": 2, "orphan": 2, "repeated": 1}
    assert all(json.loads(row.row_json)["arrivalTime"] == "" for row in defects)


def test_only_identical_rows_count_as_duplicates_in_keyed_table(spark, tmp_path):
    storms = [{"gstID": "g"}] * 3 + [{"gstID": "g", "versionId": 2}]
    report = warehouse_quality_report(spark, write_tables(tmp_path, {STORMS: storms}))
    assert (STORMS.name, 4, 2, 0, 0, 0) in collect_sorted_rows(report)


def test_unreadable_live_feed_falls_back_to_stored_outlook(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {KP_READINGS: [{"kp_id": "k", "gstID": "g", "kpIndex": 7.0}]}
    )
    (tmp_path / "live_kp.parquet").write_text("not a table")
    assert collect_sorted_rows(
        current_conditions(spark, data_dir), "scenario", "origin", "aurora_chance"
    ) == [
        ("offline", "snapshot", "high"),
        ("online", "snapshot", "high"),
    ]


def test_scratch_folder_failure_is_not_treated_as_live_feed_outage(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: "nowhere://scratch")
    conditions = current_conditions(spark, awkward_dir)
    assert ("online", "live") in collect_sorted_rows(conditions, "scenario", "origin")


def test_archive_files_are_merged_and_corrupt_files_are_logged(spark, tmp_path, caplog):
    old_event = {"event_id": "old", "event_time": "2020-01-01T00:00:00"}
    documents = {
        "1.json": json.dumps(
            [old_event | {"description": "superseded"}, {"event_id": "f"}], indent=2
        ),
        "2 later.json": json.dumps(
            [old_event | {"description": "kept"}, {"event_id": ""}]
        ),
        "3 cut.json": '[{"event_id": "lost"}, {"ev',
        "4.json": "",
    }
    (tmp_path / "earlier").mkdir()
    for name, content in documents.items():
        (tmp_path / "earlier" / name).write_text(content)

    site = Site(spark, str(tmp_path / "site"))
    with document_entries(
        read_documents(spark, str(tmp_path / "earlier"))
    ) as archived_df:
        report = publish_archive(
            make_timeline(spark, f="2024-03-10T02:30Z"), site, archived_df
        )

    assert report == PublishReport(merged_rows=2, fresh_rows=1)
    assert [list(event.values()) for event in published_events(tmp_path / "site")] == [
        ["f", "FLR", "2024-03-10T02:30:00", "Class M1 solar flare", 1.0],
        ["old", None, "2020-01-01T00:00:00", "kept", None],
    ]
    assert caplog.text.count("counts as empty") == 2
    assert (
        "cut.json is malformed" in caplog.text and "4.json is unreadable" in caplog.text
    )
    assert {
        file.name: file.read_text() for file in (tmp_path / "earlier").iterdir()
    } == documents


def test_published_history_is_retained_after_warehouse_loss(spark, tmp_path):
    with document_entries(
        read_documents(spark, str(tmp_path / "missing"))
    ) as archived_df:
        initial_df = make_timeline(spark, a="2024-01-01T00:00Z", b=None)
        publish_archive(initial_df, Site(spark, str(tmp_path)), archived_df)
    publish_archive(
        make_timeline(spark, c="2024-02-01T00:00Z"), Site(spark, str(tmp_path))
    )
    assert [event["event_id"] for event in published_events(tmp_path)] == [
        "c",
        "a",
        "b",
    ]


PEAKS = {"a": "2024-03-01T00:00Z", "b": "2024-02-03T00:00Z", "c": "2024-02-02T00:00Z"}
PEAKS |= {"d": "2024-02-01T00:00Z", "e": "2024-01-01T00:00Z", "f": None}


@pytest.fixture
def site_copy(spark, tmp_path, monkeypatch):
    """Publish a site with up to two events per document and copy only its JSON files."""
    monkeypatch.setattr(site_module, "DOCUMENT_EVENTS", 2)
    publish_archive(make_timeline(spark, **PEAKS), Site(spark, str(tmp_path / "site")))
    ignore_hidden = shutil.ignore_patterns(".*")
    return shutil.copytree(tmp_path / "site", tmp_path / "copy", ignore=ignore_hidden)


def ids_after_publishing(spark, folder, **peaks):
    publish_archive(make_timeline(spark, **peaks), Site(spark, str(folder)))
    return "".join(event["event_id"] for event in published_events(folder))


def test_full_history_is_restored_from_published_files_only(spark, site_copy):
    assert {file.suffix for file in site_copy.rglob("*") if file.is_file()} == {".json"}
    with document_entries(
        read_documents(spark, str(site_copy / "timeline"))
    ) as imported_df:
        assert collect_sorted_rows(imported_df, "event_id") == [
            (event_id,) for event_id in PEAKS
        ]
    assert ids_after_publishing(spark, site_copy, e="2024-04-01T00:00Z") == "eabcdf"
    positions = collect_sorted_rows(
        Site(spark, str(site_copy)).events(), "position", "event_id"
    )
    assert positions == list(enumerate("eabcdf", 1))
    assert "Shuffle" not in executed_plan(Site(spark, str(site_copy)).events())

    (site_copy / INDEX_FILE).write_text("{")
    assert ids_after_publishing(spark, site_copy, g=None) == "eabcdfg"


@pytest.mark.usefixtures("as_if_large")
def test_documents_are_shuffled_once_on_write_and_not_on_restore(
    spark, tmp_path, monkeypatch
):
    original_write = site_module.write_documents
    shuffles = []

    def spy_write_documents(df, *args):
        shuffles.extend(collect_shuffle_stats(df))
        original_write(df, *args)

    monkeypatch.setattr(site_module, "write_documents", spy_write_documents)
    monkeypatch.setattr(site_module, "DOCUMENT_EVENTS", 3)
    peaks = {
        f'é"\n{n}': f"2024-0{1 + n // 30}-01T00:{n:02d}Z" for n in range(59, 0, -1)
    }
    site = Site(spark, str(tmp_path))
    publish_archive(make_timeline(spark, **peaks), site)

    assert len(shuffles) == 1
    assert collect_sorted_rows(site.events(), "position", "event_id") == list(
        enumerate(peaks, 1)
    )
    event_counts = [
        len(json.loads(file.read_bytes()))
        for file in indexed_files(tmp_path / INDEX_FILE)
    ]
    assert event_counts == list(site.edition.files.values()) and max(event_counts) == 3
    restored_df = read_documents(spark, str(tmp_path / "timeline"))
    assert all(
        "content" not in columns for columns, _ in collect_shuffle_stats(restored_df)
    )


def test_corrupt_document_is_logged_and_preserved_until_repaired(
    spark, site_copy, caplog
):
    _, _, file_with_d, file_with_e, _ = indexed_files(site_copy / INDEX_FILE)
    valid_json = file_with_d.read_text()
    file_with_d.write_text(f"<<<<<<< ours\n{valid_json}")
    file_with_e.write_text("")

    assert ids_after_publishing(spark, site_copy, g=None) == "abcfg"
    assert f"{file_with_d} is malformed" in caplog.text
    assert f"{file_with_e} is unreadable" in caplog.text
    assert file_with_d.read_text() == f"<<<<<<< ours\n{valid_json}"
    assert str(file_with_d.parent) not in Site(spark, str(site_copy)).unused_folders()

    file_with_d.write_text(valid_json)
    assert ids_after_publishing(spark, site_copy) == "abcdfg"


def test_search_returns_corrupt_documents_and_documents_with_matching_ids(
    spark, site_copy, caplog
):
    site = Site(spark, str(site_copy))
    file_with_a, file_with_c, file_with_d, file_with_e, _ = site.edition.files
    (site_copy / file_with_a).write_text("[]")
    (site_copy / file_with_d).write_text('[{"event_id": "d"}, {"ev')
    (site_copy / file_with_e).write_text("")

    ids = make_events_df(spark, c=None, d=None, z=None).select("event_id")
    assert site.search(ids) == ([file_with_d, file_with_e], [file_with_c])
    assert f"{file_with_d} is malformed" in caplog.text
    assert f"{file_with_e} is unreadable" in caplog.text


def test_second_concurrent_publish_fails(spark, tmp_path):
    first_site = Site(spark, str(tmp_path))
    second_site = Site(spark, str(tmp_path))
    publish_archive(make_timeline(spark, a=None), first_site)
    with pytest.raises(FileExistsError):
        publish_archive(make_timeline(spark, b=None), second_site)


def test_sorting_month_preserves_order_of_arbitrary_timestamp_strings(spark):
    prefixes = ["2024-03-01"[:length] for length in range(10)]
    times = [None, *map("".join, product(prefixes, ["", *"\n -/09:zé"], ["", *"-0z"]))]
    events = with_sorting_month(
        make_events_df(spark, **{str(n): time for n, time in enumerate(times)})
    )
    months = [row.event_month for row in events.orderBy(published_order()).collect()]
    assert months == sorted(months, reverse=True)
    assert {"2024-03", "0000-00", "9999-99"} <= set(months)


def test_revision_moves_event_without_rewriting_other_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table_name = archive_jobs.MONTHLY_ARCHIVE
    events = make_events_df(
        spark, old="2020-05-01T00:00:00", moved="2024-01-31T23:55:00"
    )
    archive_jobs.init_monthly_archive(events, store)
    snapshot_df = store.read(table_name)
    unchanged_folder = store.folders(table_name)[0]

    updates_df = make_timeline(spark, moved="2024-02-01T00:05Z")
    changes_df = archive_jobs.merge_by_month(updates_df, store)
    assert collect_sorted_rows(changes_df, "previous_month", "change") == [
        ("2024-01", "revised")
    ]
    assert store.partitions(table_name) == ["2020-05", "2024-02"]
    assert unchanged_folder in store.folders(table_name)
    assert collect_sorted_rows(snapshot_df, "event_month") == [
        ("2020-05",),
        ("2024-01",),
    ]

    merged_folders = store.folders(table_name)
    assert collect_sorted_rows(
        archive_jobs.merge_by_month(updates_df, store), "change"
    ) == [("unchanged",)]
    assert store.folders(table_name) == merged_folders


def read_json_lines(index_path):
    return [
        json.loads(line) for file in indexed_files(index_path) for line in file.open()
    ]


def test_monthly_export_leaves_no_stale_partitions(spark, tmp_path):
    export.export_by_month(
        make_events_df(spark, a="2024-01-05T00:00:00"), str(tmp_path)
    )
    events = make_events_df(
        spark, a="2024-02-05T00:00:00", b="2024-02-06T00:00:00", c="soon"
    )
    export.export_by_month(events, str(tmp_path))

    folder = tmp_path / export.MONTHLY_EXPORT
    partitions = sorted(path.name for path in folder.iterdir() if path.is_dir())
    assert partitions == ["event_month=2024-02", "event_month=unknown"]
    assert collect_sorted_rows(spark.read.json(str(folder)), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert [event["event_id"] for event in read_json_lines(folder / "_index.json")] == [
        "b",
        "a",
        "c",
    ]
    (previous_export,) = export.list_superseded_exports(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.json(previous_export), "event_time") == [
        ("2024-01-05T00:00:00",)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_paged_export_writes_sharded_json_arrays_that_round_trip(spark, tmp_path):
    times = {
        f"e{minute}": f"2024-01-01T00:{minute:02d}:00" for minute in range(49, 0, -1)
    }
    events = make_events_df(spark, **times)
    folder = tmp_path / export.PAGED_EXPORT
    export.export_pages(events, str(tmp_path), page_events=2, shard_pages=2)

    index = read_json_lines(folder / "_index.json")
    pages = [json.loads((folder / entry["file"]).read_text()) for entry in index]
    assert [entry["page"] for entry in index] == list(range(1, 26))
    assert [len(page) for page in pages] == [2] * 24 + [1]
    assert [event["event_id"] for page in pages for event in page] == list(times)
    assert list(pages[0][0]) == events.columns
    assert (
        max(Counter(file.parent for file in folder.glob("documents/*/part-*")).values())
        == 2
    )

    store = TableStore(spark, str(tmp_path / "imported"))
    archive_jobs.import_documents(
        read_documents(spark, str(folder / "documents")), store
    )
    assert collect_sorted_rows(
        store.read(archive_jobs.IMPORTED_ENTRIES), *events.columns
    ) == collect_sorted_rows(events)
