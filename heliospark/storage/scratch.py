"""Materialize and cache intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from heliospark.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder on shared storage that is deleted when the application ends."""
    return files.make_temporary_folder(spark, _shared_folder(spark), label)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream joins using the actual data size.
    """
    return _materialize_to_parquet(
        frame, create_scratch_folder(frame.sparkSession, "table")
    )


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit so micro-batches don't accumulate files."""
    spark = frame.sparkSession
    with files.short_lived_folder(spark, _shared_folder(spark), "table") as folder:
        yield _materialize_to_parquet(frame, folder)


@contextmanager
def latest_materialized() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop state, then deletes the previous iteration's table."""
    with ExitStack() as stack:

        def materialize_next(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialized(frame))

        yield materialize_next


@contextmanager
def cached(frame: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed.

    Args:
        eager: Populate the cache up front so concurrent scans don't each compute the DataFrame.
    """
    frame.persist()
    try:
        if eager:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _materialize_to_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.options(**files.NO_SUCCESS_MARKER).parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
