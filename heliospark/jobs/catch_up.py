"""Resumable backfill of pending daily loads.

A load consists of all responses with the same `end_date`. The load log is committed atomically with
the tables, so a restart cannot skip a load or apply it twice. A completed load becomes pending
again if more responses arrive for it, for example after a second fetch on the same day.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.concurrency import run_concurrently
from heliospark.jobs.load import apply_judged, judged_once
from heliospark.operators.frames import empty_frame, union_by_name
from heliospark.plans.flatten import flatten
from heliospark.plans.loading import BY_LOAD_DAY, project_row_counts
from heliospark.schemas import BIGINT, DATE, RAW_TABLES, TEXT, make_schema
from heliospark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"

_LOG_SCHEMA = make_schema(
    load_day=DATE,
    table_name=TEXT,
    row_count=BIGINT,
    row_change=BIGINT,
    last_response_id=BIGINT,
)


class Load(NamedTuple):
    """A daily load and the highest response ID landed for it so far."""

    day: date
    last_response_id: int


def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    *,
    through: date = date.max,
    loads_per_commit: int = 10,
) -> list[date]:
    """Apply pending loads up to and including `through`, oldest first, and return their dates.

    Args:
        loads_per_commit: Number of loads batched into one merge. Consecutive loads resend the same
            events, so batching avoids most writes. An interruption loses at most one batch.
    """
    loads = [
        load for load in get_pending_loads(warehouse, responses) if load.day <= through
    ]
    for start in range(0, len(loads), loads_per_commit):
        batch = loads[start : start + loads_per_commit]
        write_loads(warehouse, responses, batch)
        warehouse.commit()
        log.info("finished the loads from %s through %s", batch[0].day, batch[-1].day)
    return [load.day for load in loads]


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Read the table row counts after each completed load; empty if no load has completed."""
    if LOAD_LOG in warehouse:
        return warehouse.read(LOAD_LOG)
    return empty_frame(warehouse.spark, _LOG_SCHEMA)


def get_pending_loads(warehouse: Warehouse, responses: DataFrame) -> list[Load]:
    """Return loads with responses newer than those recorded in the load log, oldest first."""
    landed_ids = responses.select(F.col("end_date").alias("load_day"), "response_id")
    pending_days = (
        union_by_name([landed_ids, read_load_log(warehouse)])
        .groupBy("load_day")
        .agg(
            F.max("response_id").alias("landed"),
            F.max("last_response_id").alias("logged"),
        )
        .filter(F.isnull("logged") | (F.col("landed") > F.col("logged")))
    )
    return sorted(Load(row.load_day, row.landed) for row in pending_days.collect())


def write_loads(
    warehouse: Warehouse, responses: DataFrame, loads: Sequence[Load]
) -> None:
    """Write a batch of loads and log the table row counts after each one, without committing."""
    days = [load.day for load in loads]
    load_days = F.lit(days).cast("array<date>")
    last_ids = F.lit([load.last_response_id for load in loads]).cast("array<bigint>")
    existing = {table: warehouse.raw(table) for table in RAW_TABLES}

    def write_log(validated: DataFrame) -> None:
        incoming = {table: flatten(validated, table) for table in RAW_TABLES}
        row_counts = project_row_counts(existing, incoming, load_days)
        last_id = F.map_from_arrays(load_days, last_ids)[F.col("load_day")]
        warehouse.append(LOAD_LOG, row_counts.withColumn("last_response_id", last_id))

    with judged_once(responses.filter(F.col("end_date").isin(days))) as validated:
        write_tables = partial(apply_judged, warehouse, validated, order=BY_LOAD_DAY)
        run_concurrently(warehouse.spark, write_tables, partial(write_log, validated))
