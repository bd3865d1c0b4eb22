"""Tests for warehouse loads: upserts, idempotency, partition rewrites and failure recovery."""

from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from heliospark import schemas
from heliospark.jobs import load as load_job
from heliospark.jobs.catch_up import LOAD_LOG, catch_up
from heliospark.jobs.load import QUARANTINE, load_responses
from heliospark.schemas import FEED_RESPONSES, FLARES, IMPACTS
from heliospark.sources.tables import read_table
from heliospark.storage.table_store import TableStore
from heliospark.storage.warehouse import Warehouse
from tests.scenario import FIRST_DAY, FIRST_LOAD, SECOND_DAY, SECOND_LOAD
from tests.support import (
    executed_plan,
    make_df,
    make_response,
    collect_sorted_rows,
    write_tables,
)

# Expected table contents after both loads.
FINAL_ROWS = {
    (FLARES, "flrID", "classType", "versionId", "note", "response_id"): [
        ("f0", "C1", None, None, 1),
        ("f1", "X1.0", 1, None, 4),
        ("f2", None, None, None, 1),
    ],
    (schemas.ANALYSES, "analysis_link", "speed"): [("a1", 950.0), ("a2", None)],
    (IMPACTS, "enlil_link", "location"): [("r1", "Io"), ("r1", "Io"), ("r2", "Venus")],
    (schemas.KP_READINGS, "kp_id", "kpIndex"): [("g1-kp-0", 8.0), ("g1-kp-1", 5.0)],
}


def load(spark, folder, responses, tables=schemas.RAW_TABLES, seed_dir=None):
    warehouse = Warehouse(spark, str(folder), seed_dir)
    return load_responses(warehouse, make_df(spark, FEED_RESPONSES, responses), tables)


def assert_final_rows(spark, folder, tables=schemas.RAW_TABLES):
    warehouse = Warehouse(spark, str(folder))
    for (table, *columns), expected in FINAL_ROWS.items():
        if table in tables:
            assert collect_sorted_rows(warehouse.raw(table), *columns) == expected


def test_load_keeps_latest_records_and_quarantines_invalid_responses(
    spark, tmp_path, caplog
):
    report = load(spark, tmp_path, FIRST_LOAD + SECOND_LOAD)

    assert_final_rows(spark, tmp_path)
    assert list(report.row_counts.values()) == [3, 1, 2, 2, 3, 1, 2]
    assert report.verdicts == {"accepted": 6, "missing_key": 1}
    assert "missing_key: 1" in caplog.text
    quarantine_df = Warehouse(spark, str(tmp_path)).read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "verdict", "body") == [
        ("missing_key", SECOND_LOAD[-1]["body"])
    ]


def test_loads_are_idempotent_and_order_independent(spark, tmp_path):
    for responses in (SECOND_LOAD, FIRST_LOAD, SECOND_LOAD):
        load(spark, tmp_path, responses, [FLARES, IMPACTS])
    assert_final_rows(spark, tmp_path, [FLARES, IMPACTS])
    assert Warehouse(spark, str(tmp_path)).read(QUARANTINE).count() == 1


def test_load_rewrites_only_affected_month_partitions(spark, tmp_path):
    seed_flare = {"flrID": "s", "peakTime": "2028-01-01T00:00Z"}
    seed_dir = write_tables(tmp_path / "seed", {FLARES: [seed_flare]})
    load(spark, tmp_path, FIRST_LOAD, [FLARES], seed_dir)
    before = Warehouse(spark, str(tmp_path))
    load(spark, tmp_path, SECOND_LOAD, [FLARES], seed_dir)
    after = Warehouse(spark, str(tmp_path))

    assert before.partitions(FLARES.name) == [
        "2028-01",
        "2029-11",
        "2030-01",
        "unknown",
    ]
    assert after.partitions(FLARES.name) == ["2028-01", "2029-11", "2030-02", "unknown"]
    assert len(set(after.folders(FLARES.name)) - set(before.folders(FLARES.name))) == 1
    assert dict(collect_sorted_rows(after.raw(FLARES), "flrID", "response_id")) == {
        "s": None,
        "f0": 1,
        "f1": 4,
        "f2": 1,
    }


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("table", [FLARES, IMPACTS], ids=["keyed", "groups"])
def test_small_batch_does_not_shuffle_unchanged_rows(
    spark, tmp_path, monkeypatch, table
):
    original_write, plans = TableStore._write, []

    def capture_plan_and_write(store, name, df, *args):
        if name == table.name:
            plans.append(executed_plan(df))
        return original_write(store, name, df, *args)

    monkeypatch.setattr(TableStore, "_write", capture_plan_and_write)
    seed_rows = [
        {table.key: f"k{n}", table.main_time: "2030-02-01T00:00Z"} for n in range(500)
    ]
    seed_dir = write_tables(tmp_path / "seed", {table: seed_rows})
    for responses in (FIRST_LOAD, SECOND_LOAD):
        load(spark, tmp_path, responses, [table], seed_dir)
        above_union, below_union = plans.pop().split("Union")[:2]
        unchanged_branch = "\n".join(
            takewhile(lambda line: ":" in line[:8], below_union.splitlines()[1:])
        )
        assert "FileScan" in unchanged_branch and "LeftAnti" in unchanged_branch
        assert "Shuffle" not in above_union + unchanged_branch
    assert Warehouse(spark, str(tmp_path)).raw(table).count() == 503


def test_highly_compressible_bodies_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    original_report_verdicts = load_job.report_verdicts
    rows_per_partition = []

    def capture_counts_and_report(validated_df):
        partition_counts_df = validated_df.groupBy(F.spark_partition_id()).count()
        rows_per_partition.extend(count for _, count in partition_counts_df.collect())
        return original_report_verdicts(validated_df)

    monkeypatch.setattr(load_job, "report_verdicts", capture_counts_and_report)
    monkeypatch.setattr(load_job, "TASK_BODY_BYTES", 50_000, raising=False)
    responses = [
        make_response(n, "FLR", [{"flrID": f"f{n}", "note": "x" * 1000}])
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path / "data", {FEED_RESPONSES: responses})
    warehouse = Warehouse(spark, str(tmp_path))
    load_responses(warehouse, read_table(spark, data_dir, FEED_RESPONSES), [FLARES])

    assert max(rows_per_partition) < 50
    assert collect_sorted_rows(warehouse.raw(FLARES), "response_id") == [
        (n,) for n in range(200)
    ]


def test_catch_up_recovers_from_failure_between_table_merges(
    spark, tmp_path, monkeypatch
):
    responses_df = make_df(spark, FEED_RESPONSES, FIRST_LOAD + SECOND_LOAD)
    original_merge = Warehouse.merge

    def fail_on_second_impacts_merge(warehouse, table, *args):
        if table is IMPACTS and table.name in warehouse:
            raise OSError("disk full")
        original_merge(warehouse, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "merge", fail_on_second_impacts_merge)
        catch_up(Warehouse(spark, str(tmp_path)), responses_df, loads_per_commit=1)

    reopened_warehouse = Warehouse(spark, str(tmp_path))
    assert ("f1", "M2.3") in collect_sorted_rows(
        reopened_warehouse.raw(FLARES), "flrID", "classType"
    )
    assert catch_up(reopened_warehouse, responses_df) == [SECOND_DAY]
    assert catch_up(reopened_warehouse, responses_df) == []
    assert_final_rows(spark, tmp_path)
    assert collect_sorted_rows(
        reopened_warehouse.read(LOAD_LOG).filter("table_name = 'raw_flr'")
    ) == [
        (FIRST_DAY, "raw_flr", 3, 3, FIRST_LOAD[-1]["response_id"]),
        (SECOND_DAY, "raw_flr", 3, 0, SECOND_LOAD[-1]["response_id"]),
    ]


def test_catch_up_reprocesses_completed_load_on_late_response(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", {IMPACTS: [{"enlil_link": "r1"}] * 5})
    warehouse = Warehouse(spark, str(tmp_path), seed_dir)
    catch_up(warehouse, make_df(spark, FEED_RESPONSES, FIRST_LOAD))
    late_response = make_response(9, "FLR", [{"flrID": "late"}], day=FIRST_DAY)
    assert catch_up(
        warehouse, make_df(spark, FEED_RESPONSES, [*FIRST_LOAD, late_response])
    ) == [FIRST_DAY]

    load_log_df = warehouse.read(LOAD_LOG).filter(
        "table_name IN ('raw_flr', 'raw_cme_impacts')"
    )
    assert collect_sorted_rows(
        load_log_df, "table_name", "last_response_id", "row_count", "row_change"
    ) == [
        ("raw_cme_impacts", 3, 3, -2),
        ("raw_cme_impacts", 9, 3, 0),
        ("raw_flr", 3, 3, 3),
        ("raw_flr", 9, 4, 1),
    ]
