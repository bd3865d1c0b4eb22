"""Intermediate tables for multi-step operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from heliospark.session import temporary_settings
from heliospark.storage.scratch import materialized

Store = Callable[[DataFrame], DataFrame]

_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Use smaller batches because rows contain full texts.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 * 2**20),
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to the shared checkpoint folder and reads it back.

    If an executor is lost, only the current step's tasks are rerun. The tables are deleted on exit,
    so any result needed outside the context must be written with `materialize`.
    """
    with temporary_settings(spark, _SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))
