"""Tests for commits, partitions and scratch folders."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from heliospark.storage import files, table_store
from heliospark.storage.scratch import (
    SHARED_FOLDER_SETTING,
    latest_materialized,
    materialize,
    materialized,
    create_scratch_folder,
)
from heliospark.storage.table_store import TableStore
from tests.support import collect_sorted_rows


def make_numbers_df(spark, start, end):
    """Return a range of ids with `tens` (id // 10) as the partition column."""
    tens = F.floor(F.col("id") / 10).cast("string")
    return spark.range(start, end, 1, 1).withColumn("tens", tens)


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("left", make_numbers_df(spark, 0, 1))
    store.commit()
    store.write("left", store.read("left").union(make_numbers_df(spark, 1, 2)))
    store.append("right", make_numbers_df(spark, 5, 6))

    concurrent_reader = TableStore(spark, str(tmp_path))
    assert "right" not in concurrent_reader
    store.commit()
    assert collect_sorted_rows(concurrent_reader.read("left"), "id") == [(0,)]
    reopened = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read("left"), "id") == [(0,), (1,)]
    assert collect_sorted_rows(reopened.read("right"), "id") == [(5,)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.write("table", make_numbers_df(spark, 0, 1))
    second_writer.write("table", make_numbers_df(spark, 1, 2))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert collect_sorted_rows(
        TableStore(spark, str(tmp_path)).read("table"), "id"
    ) == [(0,)]


def test_partitions_are_overwritten_dropped_or_preserved(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "odd name=1"))
    store.write_partitions("table", make_numbers_df(spark, 9, 21), "tens")
    unchanged_folder = store.folders("table")[0]
    store.write_partitions(
        "table", make_numbers_df(spark, 15, 16), "tens", replacing=["2"]
    )

    assert store.partitions("table") == ["0", "1"]
    assert unchanged_folder in store.folders("table")
    assert collect_sorted_rows(store.read("table")) == [(9, "0"), (15, "1")]
    assert collect_sorted_rows(store.read("table", ["1"])) == [(15, "1")]
    assert collect_sorted_rows(store.read("table", ["2"])) == []


def test_small_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "_GATHER_EVERY", 2)
    for number in range(3):
        store = TableStore(spark, str(tmp_path))
        store.append("table", make_numbers_df(spark, number, number + 1))
        store.commit()
    assert len(store.folders("table")) == 1
    assert collect_sorted_rows(store.read("table"), "id") == [(0,), (1,), (2,)]


def test_superseded_and_uncommitted_folders_are_listed_but_not_deleted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write_partitions("table", make_numbers_df(spark, 9, 11), "tens")
    _, superseded = store.folders("table")
    store.write_partitions("table", make_numbers_df(spark, 15, 16), "tens")
    store.commit()
    store.write("table", make_numbers_df(spark, 0, 1))
    (uncommitted,) = store.folders("table")
    (tmp_path / "table" / "someone's notes").mkdir()

    unused = TableStore(spark, str(tmp_path)).unused_folders()
    assert sorted(unused) == sorted([superseded, uncommitted])
    assert all(Path(folder).is_dir() for folder in unused)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path)).read("timeline")


def test_overwriting_text_file_leaves_no_temp_files(spark, tmp_path):
    path = str(tmp_path / "site" / "note.json")
    files.write_text(spark, path, "a longer first text")
    files.write_text(spark, path, "Å", replace=True)
    assert files.read_text(spark, path) == Path(path).read_text(encoding="utf-8") == "Å"
    assert not list(tmp_path.rglob("*.draft"))


def test_find_last_match_orders_by_name_not_modification_time(spark, tmp_path):
    assert files.find_last_match(spark, f"{tmp_path}/absent/*.json") is None
    for number in Random(0).sample(range(50), 50):
        (tmp_path / f"{number:03d}.json").touch()
    (tmp_path / "999.draft").touch()
    assert files.find_last_match(spark, f"{tmp_path}/*.json") == "049.json"


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file
        for file in materialize(make_numbers_df(spark, 0, 1)).inputFiles()
    )


def test_materialized_deletes_scratch_table_on_exception(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    before = set(shared_folder.iterdir())
    with pytest.raises(OSError, match="power cut"), materialized(
        make_numbers_df(spark, 0, 1)
    ) as df:
        assert df.count() == 1
        raise OSError("power cut")
    assert set(shared_folder.iterdir()) == before


def test_latest_materialized_retains_only_latest_scratch_table(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    before = set(shared_folder.iterdir())
    df = make_numbers_df(spark, 0, 1)
    with latest_materialized() as materialize_next:
        for _ in range(3):
            df = materialize_next(df.union(df))
            assert len(set(shared_folder.iterdir()) - before) == 1
        assert df.count() == 8
    assert set(shared_folder.iterdir()) == before


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(cluster_session, "table")
