"""Import a large archive into a table and merge updates into its monthly partitions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.operators.frames import distinct_values
from heliospark.operators.merge import replace_groups
from heliospark.plans import archive
from heliospark.sources.archive import document_entries
from heliospark.storage.scratch import materialize
from heliospark.storage.table_store import TableStore

log = logging.getLogger(__name__)

IMPORTED_ENTRIES = "archive_entries"
MONTHLY_ARCHIVE = "archive_by_month"

_MONTH = "event_month"


def import_documents(documents: DataFrame, store: TableStore) -> None:
    """Import entries that have an ID from JSON documents, warning about each corrupt document."""
    with document_entries(documents) as entries:
        store.write(IMPORTED_ENTRIES, archive.filter_valid_ids(entries))
    store.commit()


def init_monthly_archive(events: DataFrame, store: TableStore) -> None:
    """Create the monthly archive if it doesn't exist. Events must have unique IDs."""
    if MONTHLY_ARCHIVE not in store:
        by_month = archive.with_event_month(events).hint("rebalance", _MONTH)
        store.write(MONTHLY_ARCHIVE, by_month, partition_by=_MONTH)
        store.commit()


def merge_by_month(timeline: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the timeline into the monthly archive and return the change type per incoming ID.

    Only partitions with added, removed or updated events are rewritten. An event that changes
    month is removed from its old partition and added to the new one in the same commit.
    """
    incoming = archive.with_event_month(archive.merge_archive(timeline))
    classified = materialize(
        archive.classify_merge_changes(store.read(MONTHLY_ARCHIVE), incoming)
    )
    changed = classified.filter(F.col("change") != "unchanged")
    affected_month = F.explode(F.array(_MONTH, "previous_month")).alias(_MONTH)
    months = distinct_values(changed.select(affected_month), _MONTH)
    if months:
        by_month = changed.hint("rebalance", _MONTH)
        merged = replace_groups(
            store.read(MONTHLY_ARCHIVE, months), by_month, "event_id"
        )
        store.write_partitions(MONTHLY_ARCHIVE, merged, _MONTH, replacing=months)
        store.commit()
    log.info("rewrote %d months of the archive", len(months))
    return classified
