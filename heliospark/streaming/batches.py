"""Helpers for starting file-source streams and replaying recorded tables through them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heliospark.concurrency import run_concurrently
from heliospark.functions.columns import ColumnLike, as_column
from heliospark.schemas import Table
from heliospark.session import apply_defaults
from heliospark.storage import files
from heliospark.storage.scratch import create_scratch_folder

# By default Spark ignores files a week older than the newest one, which could skip restored files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class ReplaySource:
    """A table's rows to replay, with a numeric column giving their ascending arrival order."""

    table: Table
    rows: DataFrame
    arrival: ColumnLike


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the table's declared schema.

    Args:
        max_files_per_trigger: Limits the micro-batch size so a backlog is processed incrementally.
    """
    reader = apply_defaults(spark).readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).parquet(
        input_dir
    )


def start(
    writer: DataStreamWriter, output_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing under `output_dir` so it can resume after a restart.

    Args:
        trigger_interval: The processing-time interval, such as `60 seconds`. If None, the query
            processes all available data and then stops, which suits scheduled runs.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    checkpoint = f"{output_dir}/checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `handler`, which must be idempotent."""
    return stream.writeStream.foreachBatch(lambda batch, _: handler(batch))


def replay(
    start_job: Callable[..., StreamingQuery],
    *recordings: ReplaySource,
    batches: int = 3,
) -> None:
    """Replay recorded tables through a streaming job, such as for a backfill or a test run.

    Each table is split by arrival order into batches of similar size. These are moved into an
    input folder one at a time, and the job is restarted from its checkpoint after each move.

    Args:
        start_job: Takes one stream per recording and starts a query that stops once caught up.
    """
    spark = recordings[0].rows.sparkSession
    folders = [create_scratch_folder(spark, source.table.name) for source in recordings]
    tasks = (
        partial(_write_replay_batches, source, folder, batches)
        for source, folder in zip(recordings, folders)
    )
    for batch_index, batch_paths in enumerate(
        zip_longest(*run_concurrently(spark, *tasks))
    ):
        streams = []
        for recording, folder, batch_path in zip(recordings, folders, batch_paths):
            if batch_path:
                files.move(spark, batch_path, f"{folder}/inbox/delivery-{batch_index}")
            streams.append(read_file_stream(spark, f"{folder}/inbox", recording.table))
        start_job(*streams).awaitTermination()


def _write_replay_batches(
    recording: ReplaySource, folder: str, batches: int
) -> list[str]:
    """Write one folder per batch and return the paths. Empty input produces one empty batch."""
    spark = recording.rows.sparkSession
    staging_dir = f"{folder}/pending"
    arrival = as_column(recording.arrival)
    percentiles = [(i + 1) / batches for i in range(batches)]
    bounds = (
        recording.rows.agg(F.percentile_approx(arrival, percentiles)).first()[0] or []
    )
    batch_index = sum(
        (F.when(arrival > bound, 1).otherwise(0) for bound in bounds[:-1]), F.lit(0)
    )
    recording.rows.withColumn("step", batch_index).write.partitionBy("step").parquet(
        staging_dir
    )
    if names := files.list_names(spark, staging_dir):
        return [f"{staging_dir}/{name}" for name in sorted(names, key=len)]
    recording.rows.write.parquet(f"{staging_dir}/nothing")
    return [f"{staging_dir}/nothing"]
