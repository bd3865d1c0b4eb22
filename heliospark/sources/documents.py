"""Read and write folders of text documents, with one row per file."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.operators.frames import empty_frame, union_by_name
from heliospark.operators.joins import broadcast_if_small
from heliospark.schemas import ARCHIVE_FILES
from heliospark.session import apply_defaults
from heliospark.storage import files

log = logging.getLogger(__name__)


def read_documents(
    spark: SparkSession, path: str, pattern: str = "*.{json,txt}"
) -> DataFrame:
    """Recursively read matching files as `file_id`, `file_name` and `content`.

    IDs are assigned in file name order. Unreadable or empty files have null content, and a
    missing path returns an empty DataFrame.
    """
    if not files.exists(spark, path):
        log.warning("%s is absent and holds no documents", path)
        return empty_frame(spark, ARCHIVE_FILES.schema)
    reader = apply_defaults(spark).read.option("ignoreCorruptFiles", True)
    raw_files = reader.text(
        path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    contents = raw_files.select(
        F.input_file_name().alias("file_name"), F.col("value").alias("content")
    )

    # Unreadable and empty files produce no rows, so build the rows from Spark's file listing.
    names = pa.array(sorted(raw_files.inputFiles()), pa.string())
    ids = pa.array(range(len(names)), pa.int64())
    listing = spark.createDataFrame(pa.table({"file_id": ids, "file_name": names}))
    # A single outer join could not broadcast the listing and would shuffle all file contents.
    readable = contents.join(broadcast_if_small(listing, names.nbytes), "file_name")
    unreadable = listing.join(contents.select("file_name"), "file_name", "left_anti")
    return union_by_name([readable, unreadable]).select(*ARCHIVE_FILES.columns)


def write_documents(rows: DataFrame, path: str, *folders: str) -> None:
    """Write one file per `document` value to a new path, partitioned by the `folders` columns."""
    writer = rows.select(*folders, "document").write.partitionBy(*folders)
    writer.options(maxRecordsPerFile=1, **files.NO_SUCCESS_MARKER).text(path)
