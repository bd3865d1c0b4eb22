"""Upserts into partitioned tables that minimize shuffling and partition rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.operators.frames import distinct_values, union_by_name
from heliospark.operators.joins import (
    broadcast_if_small,
    estimate_key_bytes,
    lookup_join,
)
from heliospark.storage.scratch import materialized
from heliospark.storage.table_store import TableStore

ConflictResolver = Callable[[DataFrame], DataFrame]


def merge_into(
    store: TableStore,
    name: str,
    updates: DataFrame,
    *,
    key: str,
    partition_by: str,
    settle: ConflictResolver,
    seed: DataFrame | None = None,
) -> set[str]:
    """Upsert rows into a table without committing, and return the rewritten partitions.

    Rewrites the updates' target partitions and those that currently hold their keys. An update
    can move a row between partitions, so keys are looked up across the whole table. That scan
    reads one column and skips row groups outside the incoming key range.

    Args:
        settle: Resolves conflicts by returning the rows to keep. It is applied first to the
            updates, then to that result combined with the existing rows for the same keys.
        seed: The initial rows to use if the table doesn't exist yet.
    """
    with materialized(settle(updates)) as batch:
        target_partitions, min_key, max_key, key_bytes = batch.agg(
            F.collect_set(partition_by), F.min(key), F.max(key), estimate_key_bytes(key)
        ).first()
        keys = broadcast_if_small(batch.select(key), key_bytes)
        if name not in store:
            merged = merge_rows(seed, batch, keys, partition_by, settle)
            store.write(name, merged, partition_by=partition_by)
            return set(store.partitions(name))
        if not target_partitions:
            return set()

        candidates = store.read(name).filter(
            ~F.col(partition_by).isin(target_partitions)
            & F.col(key).between(min_key, max_key)
        )
        old_partitions = distinct_values(
            lookup_join(candidates, keys, key, "left_semi"), partition_by
        )
        affected_partitions = {*target_partitions, *old_partitions}
        merged = merge_rows(
            store.read(name, affected_partitions), batch, keys, partition_by, settle
        )
        store.write_partitions(
            name, merged, partition_by, replacing=affected_partitions
        )
        return affected_partitions


def merge_rows(
    existing: DataFrame,
    batch: DataFrame,
    keys: DataFrame,
    partition_by: str,
    settle: ConflictResolver,
) -> DataFrame:
    """Merge a batch with existing rows by key, passing unmatched rows through unchanged."""
    unmatched = lookup_join(existing, keys, keys.columns, "left_anti")
    matched = lookup_join(existing, keys, keys.columns, "left_semi")
    resolved = settle(union_by_name([matched, batch])).select(existing.columns)
    return unmatched.union(resolved.hint("rebalance", partition_by))
