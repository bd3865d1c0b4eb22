"""The published archive: JSON arrays of events, and a manifest that lists them newest first.

    timeline.index.json
    timeline/000000007-4be1.../event_month=2024-01/000001.json    from an earlier version
    timeline/000000009-90ac.../event_month=2024-02/000001.json    rewritten in the latest version

These files are the only state, so a backup of them restores the full history. Each version writes
only the changed month partitions to a new folder, then replaces the manifest. This module never
deletes published files; `unused_folders` lists the folders a retention job may remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from posixpath import dirname

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.functions.json_text import parse_objects
from heliospark.operators.joins import broadcast_if_small
from heliospark.plans.archive import to_monthly_documents
from heliospark.schemas import TEXT, make_schema
from heliospark.session import apply_defaults
from heliospark.sources.archive import parse_document, warn_skipped_document
from heliospark.sources.documents import write_documents
from heliospark.storage import files

log = logging.getLogger(__name__)

INDEX_FILE = "timeline.index.json"
DOCUMENT_EVENTS = 50_000

_FOLDER = "timeline"
_MONTH_COLUMN = "event_month"


@dataclass(frozen=True)
class SiteManifest:
    """The manifest for one version of the archive, stored in the index file.

    Attributes:
        number: Version number, incremented on each publish; 0 before the first.
        files: Current documents, newest first, mapped to their event counts.
        set_aside: Quarantined documents, oldest first: corrupt ones, or all if the manifest
            was lost. Each publish retries them and merges in events whose IDs are missing.
        built_from: The timeline version merged into the archive, if known.
    """

    number: int = 0
    files: dict[str, int] = field(default_factory=dict)
    set_aside: list[str] = field(default_factory=list)
    built_from: list[str] | None = None

    def to_json(self) -> str:
        """Serialize the manifest, with document paths and event counts as parallel lists."""
        file_fields = {"files": list(self.files), "events": list(self.files.values())}
        return json.dumps(asdict(self) | file_fields, indent=2)

    @classmethod
    def from_json(cls, text: str) -> SiteManifest:
        """Deserialize a manifest produced by `to_json`."""
        payload = json.loads(text)
        event_counts = dict(zip(payload["files"], payload["events"], strict=True))
        return cls(
            payload["number"], event_counts, payload["set_aside"], payload["built_from"]
        )


def month_of(document: str) -> str:
    """Extract the month partition value from a document's path."""
    return dirname(document).rpartition("=")[2]


class Site:
    """The latest published archive in a site folder. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self.edition = self._read_index()

    def events(self) -> DataFrame:
        """Return all published events with their one-based `position`."""
        event_counts = self.edition.files
        entries = self.entries(
            dict(zip(event_counts, accumulate(event_counts.values(), initial=1)))
        )
        position = F.col("file_id") + F.col("entry_pos")
        return entries.withColumn("position", position).drop("file_id", "entry_pos")

    def entries(self, file_ids: Mapping[str, int]) -> DataFrame:
        """Read the entries of the given documents, with `entry_pos` and `file_id`."""
        entry = F.posexplode(parse_document("content")).alias("entry_pos", "entry")
        exploded = self.documents(file_ids).select("file_id", entry)
        entries = exploded.select("file_id", "entry_pos", "entry.*")
        # Non-finite severities are serialized as JSON strings and must round-trip unchanged.
        return entries.withColumn(
            "severity_score", F.col("severity_score").try_cast("double")
        )

    def documents(self, file_ids: Mapping[str, int]) -> DataFrame:
        """Read documents as `file_name`, `content` and `file_id`, skipping unreadable files."""
        folders = sorted({f"{self.root}/{dirname(name)}" for name in file_ids})
        raw_files = self.spark.read.option("ignoreCorruptFiles", True).text(
            [folder for folder in folders if files.exists(self.spark, folder)],
            wholetext=True,
            recursiveFileLookup=True,
        )
        name = F.substring_index("_metadata.file_path", "/", -4).alias("file_name")
        names = pa.array(file_ids.keys(), pa.string())
        ids = pa.array(file_ids.values(), pa.int64())
        listing = pa.table({"file_name": names, "file_id": ids})
        file_lookup = broadcast_if_small(
            self.spark.createDataFrame(listing), listing.nbytes
        )
        return raw_files.select(name, F.col("value").alias("content")).join(
            file_lookup, "file_name"
        )

    def find_damaged(self) -> list[str]:
        """Log and return the current or quarantined documents that are unreadable or malformed."""
        if not (file_ids := self._all_documents()):
            return []
        is_valid = parse_objects("content", make_schema()).isNotNull()
        return self._damaged(
            dict(self.documents(file_ids).select("file_id", is_valid).collect())
        )

    def search(self, ids: DataFrame) -> tuple[list[str], list[str]]:
        """Return the `find_damaged` result and the current documents containing any of `ids`.

        Both are computed in a single pass that parses only each event's ID.
        """
        if not (file_ids := self._all_documents()):
            return [], []
        entries = parse_objects("content", make_schema(event_id=TEXT)).alias("entries")
        file_results = (
            self.documents(file_ids)
            .select("file_id", entries)
            .withColumn("is_sound", F.isnotnull("entries"))
            .select("file_id", "is_sound", F.inline_outer("entries"))
            .join(ids.withColumn("is_sought", F.lit(True)), "event_id", "left")
            .groupBy("file_id")
            .agg(F.max("is_sound"), F.max("is_sought"))
            .collect()
        )
        corrupt_files = self._damaged(
            {file_id: is_valid for file_id, is_valid, _ in file_results}
        )
        matched_file_ids = {
            file_id for file_id, _, has_match in file_results if has_match
        }
        return corrupt_files, [
            name for name in self.edition.files if file_ids[name] in matched_file_ids
        ]

    def write_months(
        self, events: DataFrame, months: Collection[str]
    ) -> dict[str, int]:
        """Rewrite the given month partitions and return `files` for the next manifest."""
        latest_folder = (
            files.find_last_match(self.spark, f"{self.root}/{_FOLDER}/[0-9]*-*") or "0"
        )
        folder = f"{_FOLDER}/{int(latest_folder.partition('-')[0]) + 1:09d}-{uuid.uuid4().hex[:12]}"
        label = F.concat_ws("_", _MONTH_COLUMN, "place", "events")
        documents = to_monthly_documents(events, DOCUMENT_EVENTS).withColumn(
            "label", label
        )
        manifest_files = [
            item
            for item in self.edition.files.items()
            if month_of(item[0]) not in months
        ]
        with files.short_lived_folder(self.spark, self.root, ".draft") as staging_dir:
            write_documents(documents, f"{staging_dir}/documents", "label")
            manifest_files += self._name_documents(f"{staging_dir}/documents", folder)
        return dict(
            sorted(manifest_files, key=lambda item: month_of(item[0]), reverse=True)
        )

    def is_next(self, manifest: SiteManifest) -> bool:
        """Return whether a manifest is the next version and all its new files exist in this site."""
        new_files = (name for name in manifest.files if name not in self.edition.files)
        return manifest.number == self.edition.number + 1 and all(
            files.exists(self.spark, f"{self.root}/{name}") for name in new_files
        )

    def publish(self, manifest: SiteManifest) -> None:
        """Publish a manifest unless already current. Fails if a concurrent job published first."""
        if manifest != self.edition:
            path = f"{self.root}/{INDEX_FILE}"
            if self._index_or_none() not in (None, self.edition):
                raise FileExistsError(f"another job has replaced {path}")
            files.write_text(self.spark, path, manifest.to_json(), replace=True)
            self.edition = manifest

    def unused_folders(self) -> list[str]:
        """List month folders not in the manifest. May include a running job's unpublished output."""
        in_use = {
            dirname(name) for name in (*self.edition.files, *self.edition.set_aside)
        }
        return [
            f"{self.root}/{folder}" for folder in self._below(2) if folder not in in_use
        ]

    def _all_documents(self) -> dict[str, int]:
        names = (*self.edition.set_aside, *self.edition.files)
        return {name: file_id for file_id, name in enumerate(names)}

    def _damaged(self, validity_by_id: Mapping[int, bool]) -> list[str]:
        """Log and return the documents that failed validation or have no validation result."""
        file_ids = self._all_documents()
        corrupt_files = [
            name
            for name, file_id in file_ids.items()
            if not validity_by_id.get(file_id)
        ]
        for name in corrupt_files:
            warn_skipped_document(
                f"{self.root}/{name}",
                is_unreadable=file_ids[name] not in validity_by_id,
            )
        return corrupt_files

    def _name_documents(self, staging_dir: str, folder: str) -> list[tuple[str, int]]:
        """Move staged files to numbered `.json` paths by month, since Spark can't set file names."""
        moved_files, files_per_month = [], Counter()
        for partition_dir in files.list_names(self.spark, staging_dir):
            month, _, event_count = partition_dir.partition("=")[2].split("_")
            files_per_month[month] += 1
            name = f"{folder}/{_MONTH_COLUMN}={month}/{files_per_month[month]:06d}.json"
            (part_file,) = files.list_names(
                self.spark, f"{staging_dir}/{partition_dir}"
            )
            files.move(
                self.spark,
                f"{staging_dir}/{partition_dir}/{part_file}",
                f"{self.root}/{name}",
            )
            moved_files.append((name, int(event_count)))
        return moved_files

    def _read_index(self) -> SiteManifest:
        if manifest := self._index_or_none():
            return manifest
        discovered_files = [name for name in self._below(3) if name.endswith(".json")]
        if discovered_files:
            log.warning(
                "%s has no usable index; all its documents will be taken in", self.root
            )
        return SiteManifest(set_aside=discovered_files)

    def _index_or_none(self) -> SiteManifest | None:
        path = f"{self.root}/{INDEX_FILE}"
        if not files.exists(self.spark, path):
            return None
        try:
            return SiteManifest.from_json(files.read_text(self.spark, path))
        except (KeyError, TypeError, ValueError, Py4JJavaError):
            return None

    def _below(self, depth: int) -> list[str]:
        """Return the sorted paths at the given depth under the archive folder."""
        paths = [_FOLDER]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in files.list_names(self.spark, f"{self.root}/{path}")
            ]
        return paths
