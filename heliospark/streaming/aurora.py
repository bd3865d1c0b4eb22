"""Streaming jobs for the live aurora outlook and per-source aurora level change notices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heliospark.concurrency import run_concurrently
from heliospark.functions.kp import aurora_chance
from heliospark.jobs.publish import publish_document
from heliospark.operators.merge import last_per_key
from heliospark.operators.ordering import with_parquet_slices, with_preceding
from heliospark.plans.live import get_latest_poll, filter_usable_polls
from heliospark.storage.scratch import materialized
from heliospark.storage.table_store import TableStore
from heliospark.streaming.batches import for_each_batch, start

LIVE_OUTLOOK_FILE = "live_outlook.json"
NOTICES = "aurora_notices"

_LATEST_POLLS = "latest_polls"
_POLL_COLUMNS = ("source", "poll_id", "observed_time", "kp_index")


def maintain_live_outlook(
    polls: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish the latest reading seen so far as a JSON document after each micro-batch."""
    publish = partial(publish_document, path=f"{output_dir}/{LIVE_OUTLOOK_FILE}")
    writer = for_each_batch(get_latest_poll(polls), publish).outputMode("complete")
    return start(writer, output_dir, "live_outlook", every)


def maintain_notices(
    polls: DataFrame, output_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append a notice for each source's first poll and for every change of its aurora level.

    Batches must arrive in ascending `poll_id` order, but duplicate polls may arrive at any time.
    """

    def process_batch(batch: DataFrame) -> None:
        append_notices(batch, TableStore(batch.sparkSession, output_dir))

    return start(for_each_batch(polls, process_batch), output_dir, NOTICES, every)


def append_notices(polls: DataFrame, store: TableStore) -> None:
    """Append the notices for a batch of polls and commit them with each source's latest poll."""
    all_polls = filter_usable_polls(polls).select(
        *_POLL_COLUMNS, F.lit(True).alias("is_new")
    )
    if _LATEST_POLLS in store:
        all_polls = all_polls.unionByName(
            store.read(_LATEST_POLLS).withColumn("is_new", F.lit(False))
        )
    with materialized(
        all_polls.distinct().orderBy("source", "is_new", "poll_id")
    ) as sorted_polls:
        latest = last_per_key(
            sorted_polls.select(*_POLL_COLUMNS), ["source"], "observed_time", "poll_id"
        )
        run_concurrently(
            store.spark,
            partial(
                store.append, NOTICES, _build_notices(with_parquet_slices(sorted_polls))
            ),
            partial(store.write, _LATEST_POLLS, latest),
        )
    store.commit()


def _build_notices(sliced_polls: DataFrame) -> DataFrame:
    """Build a notice for each new, in-order poll that changes its source's aurora level.

    A poll is in order if no preceding poll has a later observed time. The previous in-order poll
    is therefore the running maximum by observed time and ID, which can be computed in parallel
    even for one source. A duplicate never exceeds that maximum, so it never repeats a notice.
    """
    reading = F.struct(
        "observed_time", "poll_id", aurora_chance("kp_index").alias("level")
    )
    is_new_latest = F.col("is_new") & (F.isnull("latest") | (reading > F.col("latest")))
    return (
        with_preceding(sliced_polls, ["source"], maxima={"latest": reading})
        .filter(is_new_latest & ~reading["level"].eqNullSafe(F.col("latest.level")))
        .select(
            *_POLL_COLUMNS,
            F.col("latest.level").alias("previous_chance"),
            reading["level"].alias("aurora_chance"),
        )
    )
