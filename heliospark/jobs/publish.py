"""Publish the marts as JSON in a site directory that a static page can fetch from.

    outlook.json           the aurora outlook: one object, or `null`
    timeline.index.json    the list of archive files, newest first; see `storage.site`

The published archive is the durable history. It remains complete even if the warehouse is lost.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.jobs.transform import OUTLOOK, TIMELINE
from heliospark.operators.frames import empty_frame, union_by_name
from heliospark.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    estimate_key_bytes,
)
from heliospark.operators.merge import last_per_key
from heliospark.plans import archive
from heliospark.plans.outlook import to_json_documents
from heliospark.schemas import EVENT, EVENT_COLUMNS
from heliospark.storage import files
from heliospark.storage.scratch import materialized
from heliospark.storage.site import SiteManifest, Site, month_of
from heliospark.storage.table_store import TableStore, changed_partitions

log = logging.getLogger(__name__)

OUTLOOK_FILE = "outlook.json"

# Callback that receives inserted and updated events, with `change` and `previous_time` columns.
ChangeSink = Callable[[DataFrame], None]


@dataclass(frozen=True)
class PublishReport:
    """Row counts of the published archive and of the timeline merged into it."""

    merged_rows: int
    fresh_rows: int


def publish(
    marts: TableStore, site: Site, earlier: DataFrame | None = None
) -> PublishReport:
    """Publish the merged archive and then the outlook, without modifying the marts."""
    return publish_snapshot(marts, site, prepare_snapshot(marts, site, earlier))


def publish_archive(
    timeline: DataFrame, site: Site, earlier: DataFrame | None = None
) -> PublishReport:
    """Upsert a timeline into the site's archive, preserving historical events.

    Corrupt archive files are reported and left untouched, and all other files are retained.

    Args:
        earlier: Entries to import from another archive. The site's own events take precedence.
    """
    site.publish(_build_merged_snapshot(timeline, site, site.find_damaged(), earlier))
    return _build_report(timeline, site)


def prepare_snapshot(
    marts: TableStore,
    site: Site,
    earlier: DataFrame | None = None,
    on_changes: ChangeSink | None = None,
) -> SiteManifest:
    """Write the archive's next snapshot without publishing it; see `publish_archive`.

    If the timeline is partitioned by month, the merge is incremental: only ids in months changed
    since the last snapshot are merged, and they are compared only with the files containing them.
    """
    timeline = marts.read(TIMELINE)
    matching_files = None
    version = marts.version(TIMELINE) if marts.is_partitioned(TIMELINE) else None
    if version and site.edition.built_from:
        ids = _select_event_ids(
            marts.read(TIMELINE, changed_partitions(site.edition.built_from, version))
        )
        corrupt_files, matches = site.search(ids)
        if site.edition.files.keys().isdisjoint(corrupt_files):
            timeline = timeline.join(ids, "event_id", "left_semi")
            matching_files = matches
    else:
        corrupt_files = site.find_damaged()
    return _build_merged_snapshot(
        timeline, site, corrupt_files, earlier, on_changes, version, matching_files
    )


def publish_snapshot(
    marts: TableStore, site: Site, manifest: SiteManifest
) -> PublishReport:
    """Make a prepared snapshot current and publish the outlook."""
    site.publish(manifest)
    publish_document(marts.read(OUTLOOK), f"{site.root}/{OUTLOOK_FILE}")
    return _build_report(marts.read(TIMELINE), site)


def publish_document(row: DataFrame, path: str) -> None:
    """Overwrite a JSON file with a DataFrame's single row, or with `null` if it is empty."""
    documents = to_json_documents(row).collect()
    text = documents[0]["document"] if documents else "null"
    files.write_text(row.sparkSession, path, text, replace=True)


def _build_merged_snapshot(
    timeline: DataFrame,
    site: Site,
    corrupt_files: list[str],
    earlier: DataFrame | None,
    on_changes: ChangeSink | None = None,
    source_version: list[str] | None = None,
    matching_files: list[str] | None = None,
) -> SiteManifest:
    """Rewrite the months with an added, removed or updated event, or with a corrupt file.

    The other months are scanned for the incoming ids, but neither sorted nor written.

    Args:
        matching_files: The archive files that contain any of the timeline's ids, if known.
    """
    current_manifest, manifest_files = site.edition, site.edition.files
    valid_files = [name for name in manifest_files if name not in corrupt_files]
    imported = _get_entries_to_import(site, corrupt_files, earlier)
    incoming = archive.with_sorting_month(archive.merge_archive(timeline, imported))
    files_to_scan = (
        matching_files
        if matching_files is not None and imported is None
        else valid_files
    )
    published = _read_published_events(site, files_to_scan)
    if files_to_scan:
        published = _prefilter_published(
            published, timeline if imported is None else incoming
        )

    classified = archive.classify_merge_changes(published, incoming)
    with materialized(classified.filter(F.col("change") != "unchanged")) as changes:
        target_months, previous_months, key_bytes = changes.agg(
            F.collect_set("event_month"),
            F.collect_set("previous_month"),
            estimate_key_bytes("event_id"),
        ).first()
        if months := {
            *target_months,
            *previous_months,
            *(month_of(name) for name in corrupt_files if name in manifest_files),
        }:
            existing = _read_published_events(
                site, [name for name in valid_files if month_of(name) in months]
            )
            changed_ids = broadcast_if_small(changes.select("event_id"), key_bytes)
            unchanged = existing.join(changed_ids, "event_id", "left_anti")
            manifest_files = site.write_months(
                unchanged.union(changes.select(unchanged.columns)), months
            )
        if on_changes:
            on_changes(changes.select(*EVENT_COLUMNS, "change", "previous_time"))

    manifest = SiteManifest(
        current_manifest.number, manifest_files, corrupt_files, source_version
    )
    is_unchanged = manifest == current_manifest and current_manifest.number
    return (
        manifest
        if is_unchanged
        else replace(manifest, number=current_manifest.number + 1)
    )


def _get_entries_to_import(
    site: Site, corrupt_files: list[str], earlier: DataFrame | None
) -> DataFrame | None:
    """Combine `earlier` with entries from now-valid quarantined files, which take precedence."""
    recoverable_files = [
        name for name in site.edition.set_aside if name not in corrupt_files
    ]
    if not recoverable_files:
        return earlier
    entries = site.entries(
        {name: file_id for file_id, name in enumerate(recoverable_files)}
    )
    recovered = last_per_key(entries, ["event_id"], "file_id").select(*EVENT_COLUMNS)
    return recovered if earlier is None else union_by_name([recovered, earlier])


def _read_published_events(site: Site, file_names: list[str]) -> DataFrame:
    events = empty_frame(site.spark, EVENT)
    if file_names:
        events = site.entries(dict.fromkeys(file_names, 0)).select(*EVENT_COLUMNS)
    return archive.with_sorting_month(events)


def _select_event_ids(events: DataFrame) -> DataFrame:
    ids = events.select("event_id")
    return broadcast_if_small(ids, ids.agg(estimate_key_bytes("event_id")).first()[0])


def _prefilter_published(published: DataFrame, events: DataFrame) -> DataFrame:
    """Filter published events to the ids in `events`, if those are small enough to broadcast."""
    ids = events.select("event_id")
    if ids.agg(estimate_key_bytes("event_id")).first()[0] > BROADCAST_THRESHOLD_BYTES:
        return published
    return published.join(F.broadcast(ids), "event_id", "left_semi")


def _build_report(timeline: DataFrame, site: Site) -> PublishReport:
    report = PublishReport(sum(site.edition.files.values()), timeline.count())
    log.info(
        "published %d events, from %d fresh rows", report.merged_rows, report.fresh_rows
    )
    return report
