"""Export the full archive for browser clients, either partitioned by month or paginated.

Each export has a fixed path in the site directory. It is written to a hidden staging directory and
then replaces the previous export, which is kept under `superseded/` for rollback.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliospark.operators.ordering import (
    place_in_write,
    sort_into_slices,
    with_line_position,
    with_position,
)
from heliospark.plans import archive
from heliospark.schemas import BIGINT, EVENT, EVENT_COLUMNS, TEXT, make_schema
from heliospark.sources.documents import write_documents
from heliospark.storage import files

MONTHLY_EXPORT = "calendar"
PAGED_EXPORT = "pages"
PAGE_EVENTS = 1000
SHARD_PAGES = 1000

_SUPERSEDED = "superseded"
_MONTH = "event_month"


def export_by_month(events: DataFrame, site_dir: str) -> None:
    """Export events as JSON Lines in `calendar/event_month=...`, newest first within each month.

    The sort splits large months across multiple files. `calendar/_index.json` lists them in order.
    """
    spark = events.sparkSession
    by_month = archive.with_event_month(_prepare_for_export(events))
    ordered = by_month.orderBy(_MONTH, *archive.published_order())
    with _staged_export_dir(spark, site_dir, MONTHLY_EXPORT) as folder:
        writer = ordered.write.options(
            ignoreNullFields=False, **files.NO_SUCCESS_MARKER
        )
        writer.partitionBy(_MONTH).json(folder)
        paths = [
            f"{month_dir}/{name}"
            for month_dir in files.list_names(spark, folder)
            for name in sorted(
                files.list_names(spark, f"{folder}/{month_dir}"), key=place_in_write
            )
        ]
        files.write_text(
            spark, f"{folder}/_index.json", json.dumps({"files": paths}, indent=2)
        )


def read_monthly_export(spark: SparkSession, site_dir: str) -> DataFrame:
    """Read the exported events with their `event_month` and `position` within that month."""
    reader = spark.read.schema(StructType([*EVENT, *make_schema(event_month=TEXT)]))
    events = reader.json(f"{site_dir}/{MONTHLY_EXPORT}", mode="FAILFAST")
    return with_line_position(events, [_MONTH])


def export_pages(
    events: DataFrame,
    site_dir: str,
    page_events: int = PAGE_EVENTS,
    shard_pages: int = SHARD_PAGES,
) -> None:
    """Export events newest first, as one JSON array per file so a browser can parse it in one call.

        pages/_index.json             ordered list of shard index files
        pages/index/shard=0/...       JSON Lines mapping each `page` number to its `file`
        pages/documents/shard=0/...   page files, which `import_documents` can re-import

    Spark writes the shard indexes, so the driver handles only one file name per shard.
    """
    spark = events.sparkSession
    numbered = with_position(
        sort_into_slices(_prepare_for_export(events), *archive.published_order())
    )
    shard = F.floor((F.col("position") - 1) / (page_events * shard_pages))
    pages = archive.to_json_pages(
        numbered.withColumn("shard", shard), page_events, "shard"
    )
    with _staged_export_dir(spark, site_dir, PAGED_EXPORT) as folder:
        write_documents(pages, f"{folder}/documents", "shard")
        page_files = with_line_position(_read_documents(spark, folder), ["shard"])
        page_number = (F.col("shard") * shard_pages + F.col("position")).alias("page")
        index = page_files.select("shard", page_number, "file").repartition("shard")
        writer = index.sortWithinPartitions("shard", "page").write.partitionBy("shard")
        writer.options(**files.NO_SUCCESS_MARKER).json(f"{folder}/index")
        paths = [
            f"index/{shard_dir}/{name}"
            for shard_dir in sorted(files.list_names(spark, f"{folder}/index"), key=len)
            for name in files.list_names(spark, f"{folder}/index/{shard_dir}")
        ]
        files.write_text(
            spark, f"{folder}/_index.json", json.dumps({"files": paths}, indent=2)
        )


def read_pages(spark: SparkSession, site_dir: str) -> DataFrame:
    """Read the `page` number and `content` of each exported page."""
    folder = f"{site_dir}/{PAGED_EXPORT}"
    index = spark.read.schema(make_schema(page=BIGINT, file=TEXT)).json(
        f"{folder}/index"
    )
    return _read_documents(spark, folder).join(index, "file").select("page", "content")


def list_superseded_exports(spark: SparkSession, site_dir: str) -> list[str]:
    """List the directories of previous exports, which are no longer referenced by any index."""
    folder = f"{site_dir}/{_SUPERSEDED}"
    return [f"{folder}/{name}" for name in files.list_names(spark, folder)]


def _prepare_for_export(events: DataFrame) -> DataFrame:
    return archive.with_finite_severity(events.select(*EVENT_COLUMNS))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(f"{folder}/documents", recursiveFileLookup=True)
    relative_path = F.substring_index("_metadata.file_path", "/", -3)
    shard = F.regexp_extract(relative_path, r"shard=(\d+)", 1).cast("bigint")
    return lines.withColumns(
        {"content": F.col("value"), "file": relative_path, "shard": shard}
    )


@contextmanager
def _staged_export_dir(spark: SparkSession, site_dir: str, name: str) -> Iterator[str]:
    """Yield a staging directory for an export and move it to the target path on success."""
    with files.short_lived_folder(spark, site_dir, ".draft") as staging_dir:
        yield f"{staging_dir}/{name}"
        target = f"{site_dir}/{name}"
        if files.exists(spark, target):
            files.move(
                spark, target, f"{site_dir}/{_SUPERSEDED}/{name}-{uuid.uuid4().hex}"
            )
        files.move(spark, f"{staging_dir}/{name}", target)
