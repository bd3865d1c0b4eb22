"""A folder of Parquet tables with atomic multi-table commits.

Spark cannot overwrite files it is reading, and an interrupted overwrite leaves a partial table.
Every write therefore goes to a new folder, and a small commit file lists the current folders:

    commits/000000000007.json
    raw_flr/write=4be1.../month=2024-01/part-....parquet    unchanged since an earlier commit
    raw_flr/write=90ac.../month=2024-02/part-....parquet    rewritten for commit 7

Folders not referenced by the latest commit, such as an interrupted job's output, are never read.
This module deletes nothing; `unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heliospark.storage import files

# Spark's partition discovery treats the write folder's name as an extra partition column.
_WRITE = "write"

_GATHER_EVERY = 32
_SMALL_BYTES = 128 * 2**20


@dataclass(frozen=True)
class _TableManifest:
    """A table's metadata and current data folders, relative to the table's folder."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    built_from: list[str] | None = None


class TableStore:
    """A snapshot of the last committed tables under a folder, plus this instance's writes.

    Different tables may be written from different threads. Commits use optimistic concurrency:
    if two jobs start from the same version, the second to commit fails with no visible effect.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._version = 0
        self._tables: dict[str, _TableManifest] = {}
        if latest_commit := files.find_last_match(spark, f"{self.root}/commits/*.json"):
            self._version = int(latest_commit.removesuffix(".json"))
            manifests = json.loads(
                files.read_text(spark, self._commit_path(self._version))
            )
            self._tables = {
                name: _TableManifest(**manifest) for name, manifest in manifests.items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's current data folders."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._relative_folders(name)
        ]

    def is_partitioned(self, name: str) -> bool:
        """Return whether a table exists and is partitioned."""
        return name in self and self._tables[name].partition_by is not None

    def partitions(self, name: str) -> list[str]:
        """Return a partitioned table's sorted partition values, or [] if it doesn't exist."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._relative_folders(name)}
        )

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. The partition column, if any, comes last."""
        if name not in self:
            raise FileNotFoundError(f"{self.root} has no finished table {name}")
        folders = self._relative_folders(name)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read(name, folders)

    def built_from(self, name: str) -> list[str] | None:
        """Return the `version` of the sources that a table was derived from, if recorded."""
        return self._tables[name].built_from if name in self else None

    def version(self, *names: str) -> list[str]:
        """Return an identifier for the tables' current snapshot; see `changed_partitions`."""
        return [
            f"{name}/{folder}"
            for name in names
            for folder in self._relative_folders(name)
        ]

    def write(
        self, name: str, df: DataFrame, *, partition_by: str | None = None
    ) -> None:
        """Overwrite a table, preserving row order within and across the output files."""
        self._tables[name] = self._write(name, df, partition_by)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed.

        Streaming appends produce many small files, so small folders are compacted periodically.
        """
        retained = self._relative_folders(name)
        if len(retained) % _GATHER_EVERY == 0:
            if small_folders := [
                folder for folder in retained if self._is_small(name, folder)
            ]:
                df = df.unionByName(self._read(name, small_folders)).hint("rebalance")
                retained = [
                    folder for folder in retained if folder not in small_folders
                ]
        self._extend(name, retained, self._write(name, df))

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        replacing: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `replacing`.

        The DataFrame is written with its existing partitioning, without a shuffle.
        """
        manifest = self._write(name, df, partition_by)
        replaced = {*replacing, *map(_parse_partition_value, manifest.folders)}
        existing = self._relative_folders(name)
        self._extend(
            name,
            [path for path in existing if _parse_partition_value(path) not in replaced],
            manifest,
        )

    def record_sources(self, name: str, version: list[str]) -> None:
        """Record that a table is up to date with the given version of its sources."""
        self._tables[name] = replace(self._tables[name], built_from=version)

    def commit(self) -> None:
        """Atomically publish all writes since the last commit."""
        manifests = {
            name: asdict(manifest) for name, manifest in sorted(self._tables.items())
        }
        files.write_text(
            self.spark, self._commit_path(self._version + 1), json.dumps(manifests)
        )
        self._version += 1

    def unused_folders(self) -> list[str]:
        """Return the table folders that were superseded or never committed.

        This includes a running job's uncommitted writes, so only clean up while no job is running.
        """
        unused = []
        for name in sorted(self._tables):
            current = set(self._relative_folders(name))
            partly_current = {folder.partition("/")[0] for folder in current} - current
            for write_folder in files.list_names(self.spark, f"{self.root}/{name}"):
                candidates = [write_folder]
                if write_folder in partly_current:
                    partitions = files.list_names(
                        self.spark, f"{self.root}/{name}/{write_folder}"
                    )
                    candidates = [
                        f"{write_folder}/{partition}" for partition in partitions
                    ]
                if write_folder.startswith(f"{_WRITE}="):
                    unused += [
                        f"{name}/{folder}"
                        for folder in candidates
                        if folder not in current
                    ]
        return [f"{self.root}/{folder}" for folder in unused]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:012d}.json"

    def _relative_folders(self, name: str) -> list[str]:
        return self._tables[name].folders if name in self else []

    def _is_small(self, name: str, folder: str) -> bool:
        return (
            files.size_in_bytes(self.spark, f"{self.root}/{name}/{folder}")
            < _SMALL_BYTES
        )

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._tables[name].schema))
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        return (
            reader.option("basePath", f"{self.root}/{name}")
            .parquet(*paths)
            .drop(_WRITE)
        )

    def _extend(self, name: str, kept: list[str], manifest: _TableManifest) -> None:
        self._tables[name] = replace(manifest, folders=kept + manifest.folders)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> _TableManifest:
        folder = f"{_WRITE}={uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{folder}"
        df.write.options(**files.NO_SUCCESS_MARKER).parquet(
            path, partitionBy=partition_by
        )
        folders = [folder]
        if partition_by:
            folders = [
                f"{folder}/{partition}"
                for partition in files.list_names(self.spark, path)
            ]
        return _TableManifest(df.schema.jsonValue(), partition_by, folders)


def changed_partitions(earlier: Collection[str], later: Collection[str]) -> set[str]:
    """Return the partitions written or dropped between two versions of partitioned tables."""
    return {_parse_partition_value(folder) for folder in {*earlier} ^ {*later}}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
