"""Load landed responses into the raw tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.concurrency import run_concurrently
from heliospark.plans.flatten import flatten
from heliospark.plans.loading import BY_RESPONSE
from heliospark.plans.quality import row_counts
from heliospark.schemas import FEED_RESPONSES, FEEDS, RAW_TABLES, RawTable
from heliospark.session import temporary_settings
from heliospark.sources.feeds import (
    ACCEPTED,
    RESPONSE_SPLIT_BYTES,
    is_accepted,
    validate_responses,
    filter_by_feeds,
)
from heliospark.storage.landing import record_handled
from heliospark.storage.scratch import cached
from heliospark.storage.table_store import TableStore
from heliospark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "rejected_responses"
TASK_BODY_BYTES = 256 * 2**20


@dataclass(frozen=True)
class LoadReport:
    """Response counts per validation verdict, and each table's row count after the load."""

    verdicts: dict[str, int]
    row_counts: dict[str, int]


def load_responses(
    warehouse: Warehouse, responses: DataFrame, tables: Sequence[RawTable] = RAW_TABLES
) -> LoadReport:
    """Upsert accepted responses into the raw tables and quarantine the rest, in one commit.

    The last record received for a key overwrites the whole row, regardless of its version or
    submission time. Keyed rows are never deleted. A run's impacts are replaced by the last
    response that lists any.
    """
    report = write_load(warehouse, responses, tables)
    warehouse.commit()
    return report


def write_load(
    warehouse: Warehouse, responses: DataFrame, tables: Sequence[RawTable] = RAW_TABLES
) -> LoadReport:
    """Like `load_responses`, but leaves the commit to the caller."""
    with judged_once(responses, {table.feed for table in tables}) as validated:
        verdict_counts = apply_judged(warehouse, validated, tables)
    counts = dict(
        row_counts({table: warehouse.raw(table) for table in tables}).collect()
    )
    for name, count in counts.items():
        log.info("%s has %d rows", name, count)
    return LoadReport(verdict_counts, counts)


def validate_for_load(
    responses: DataFrame, feeds: Iterable[str] = tuple(FEEDS)
) -> DataFrame:
    """Validate responses and null out the body of accepted ones to make caching cheaper."""
    validated = validate_responses(responses, feeds)
    return validated.withColumn("body", F.when(~is_accepted(), F.col("body")))


@contextmanager
def judged_once(
    responses: DataFrame, feeds: Collection[str] = tuple(FEEDS)
) -> Iterator[DataFrame]:
    """Cache the result of `validate_for_load` within the context, in size-bounded partitions.

    Spark sizes tasks by compressed bytes, so the files are read in small splits. The responses
    are shuffled only if a task would still get more than `TASK_BODY_BYTES` of response bodies.
    """
    split_conf = {"spark.sql.files.maxPartitionBytes": str(RESPONSE_SPLIT_BYTES)}
    with ExitStack() as stack:
        with temporary_settings(responses.sparkSession, split_conf):
            validated = validate_for_load(
                _repartition_by_size(filter_by_feeds(responses, feeds)), feeds
            )
            stack.enter_context(cached(validated, eager=True))
        yield validated


def apply_judged(
    warehouse: Warehouse,
    judged: DataFrame,
    tables: Sequence[RawTable] = RAW_TABLES,
    order: Sequence[str] = BY_RESPONSE,
) -> dict[str, int]:
    """Log verdict counts, then write the raw tables, the quarantine and the processed ids."""
    verdict_counts = report_verdicts(judged)

    def merge_table(table: RawTable) -> None:
        warehouse.merge(table, flatten(judged, table), order)

    writes = [partial(merge_table, table) for table in tables]
    if verdict_counts:
        writes.append(partial(record_handled, warehouse, judged))
    if verdict_counts.keys() - {ACCEPTED}:
        writes.append(partial(quarantine_rejected, warehouse, judged))
    run_concurrently(warehouse.spark, *writes)
    return verdict_counts


def report_verdicts(judged: DataFrame) -> dict[str, int]:
    """Log and return response counts per verdict, with a warning for each rejection reason."""
    verdict_counts = dict(sorted(judged.groupBy("verdict").count().collect()))
    for verdict, count in verdict_counts.items():
        level = logging.INFO if verdict == ACCEPTED else logging.WARNING
        log.log(level, "responses judged %s: %d", verdict, count)
    return verdict_counts


def quarantine_rejected(store: TableStore, judged: DataFrame) -> None:
    """Quarantine rejected responses with their body and verdict, skipping ids already stored."""
    rejected = judged.filter(~is_accepted()).select(*FEED_RESPONSES.columns, "verdict")
    if QUARANTINE in store:
        rejected = rejected.join(store.read(QUARANTINE), "response_id", "left_anti")
    store.append(QUARANTINE, rejected)


def _repartition_by_size(responses: DataFrame) -> DataFrame:
    sizes = responses.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("body")).alias("n")
    )
    max_bytes, total_bytes = sizes.agg(F.max("n"), F.sum("n")).first()
    if (max_bytes or 0) <= TASK_BODY_BYTES:
        return responses
    # Target a quarter of the limit to leave headroom for skew from hash partitioning.
    return responses.repartition(
        math.ceil(4 * total_bytes / TASK_BODY_BYTES), "response_id"
    )
