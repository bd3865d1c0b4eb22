"""Landing zone that stores raw responses before they are loaded.

    fetched=2024-03-11/run-20240311T060000000000/part-....parquet

Each run is written to a hidden staging folder and then renamed, so landing is atomic and
idempotent. Each warehouse tracks the response IDs it has processed to detect new responses.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.functions.times import to_utc
from heliospark.operators.frames import distinct_values, empty_frame
from heliospark.operators.joins import broadcast_if_small, lookup_join
from heliospark.schemas import FEED_RESPONSES
from heliospark.sources.feeds import RESPONSE_FILE_OPTIONS
from heliospark.sources.tables import read_files
from heliospark.storage import files
from heliospark.storage.table_store import TableStore

log = logging.getLogger(__name__)

PROCESSED_RESPONSES = "handled_responses"

# Approximate size of one ID in a join's hash table.
_ID_BYTES = 32


def land_run(responses: DataFrame, landing_dir: str, run_time: datetime) -> None:
    """Land one run's responses. If the run has already landed, the DataFrame isn't evaluated."""
    utc_time = to_utc(run_time)
    _land(
        responses,
        landing_dir,
        f"fetched={utc_time:%Y-%m-%d}/run-{utc_time:%Y%m%dT%H%M%S%f}",
    )


def land_new_responses(responses: DataFrame, landing_dir: str) -> None:
    """Land only responses with new IDs, in the partition for their latest fetch date."""
    spark = responses.sparkSession
    if files.exists(spark, landing_dir):
        responses = _exclude_known_responses(
            responses, read_files(spark, landing_dir, FEED_RESPONSES)
        )
    fetch_date, first_id = responses.agg(
        F.max("fetched_at").cast("date"), F.min("response_id")
    ).first()
    if first_id is not None:
        _land(responses, landing_dir, f"fetched={fetch_date}/from-{first_id}")


def read_unprocessed_responses(store: TableStore, landing_dir: str) -> DataFrame:
    """Read a warehouse's unprocessed responses. Only IDs are read from fully processed files."""
    if not files.exists(store.spark, landing_dir):
        log.warning("%s is absent and holds no responses", landing_dir)
        return empty_frame(store.spark, FEED_RESPONSES.schema)
    landed = read_files(store.spark, landing_dir, FEED_RESPONSES)
    if PROCESSED_RESPONSES not in store:
        return landed
    processed_ids = store.read(PROCESSED_RESPONSES)
    file_path = F.col("_metadata.file_path")
    new_ids = landed.select("response_id", file_path).join(
        processed_ids, "response_id", "left_anti"
    )
    candidates = landed.filter(file_path.isin(distinct_values(new_ids, "file_path")))
    return _exclude_known_responses(candidates, processed_ids)


def record_handled(store: TableStore, responses: DataFrame) -> None:
    """Mark responses as processed, whether accepted or rejected, without committing."""
    store.append(PROCESSED_RESPONSES, responses.select("response_id").hint("rebalance"))


def _exclude_known_responses(responses: DataFrame, known: DataFrame) -> DataFrame:
    """Filter out responses with known IDs. Avoids shuffling bodies when few IDs are new."""
    new_ids = responses.select("response_id").join(known, "response_id", "left_anti")
    id_lookup = broadcast_if_small(new_ids, new_ids.count() * _ID_BYTES)
    return lookup_join(responses, id_lookup, "response_id", "left_semi")


def _land(responses: DataFrame, landing_dir: str, name: str) -> None:
    spark = responses.sparkSession
    target = f"{landing_dir}/{name}"
    if files.exists(spark, target):
        log.warning("%s has landed before and stays as it is", target)
        return
    with files.short_lived_folder(spark, landing_dir, ".incoming") as staging_dir:
        responses.write.options(**RESPONSE_FILE_OPTIONS).parquet(f"{staging_dir}/rows")
        files.move(spark, f"{staging_dir}/rows", target)
    log.info("landed %s", target)
