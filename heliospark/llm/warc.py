"""Write pages as WARC archives, index existing crawler archives, and read records by URL.

    <folder>/records/*.warc.gz    standard archives readable by any WARC tool
    <folder>/index/               see `capture_index`

Tasks read and write the files directly, so the folder must be shared by all executors. Only files
referenced by the index belong to the archive; a retried task may leave an orphan file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from heliospark.functions.times import to_utc
from heliospark.llm.arrays import Batches, split_batches_by_bytes, find_runs
from heliospark.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE,
    SHARDS_FILE,
    find_captures,
    write_index,
)
from heliospark.llm.columns import null_to_empty, integer_divide
from heliospark.llm.task_files import TaskFile, open_file
from heliospark.llm.warc_records import (
    REVISIT,
    build_page_record,
    parse_record,
    scan_captures,
)
from heliospark.llm.working_tables import working_tables
from heliospark.operators.joins import lookup_join
from heliospark.schemas import BIGINT, TEXT, make_schema
from heliospark.storage import files
from heliospark.storage.scratch import materialize

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 2**30

RECORD_SCHEMA = make_schema(
    page_id=BIGINT,
    url=TEXT,
    record_type=TEXT,
    payload_bytes=BIGINT,
    payload_digest=TEXT,
    refers_to=BIGINT,
    refers_to_url=TEXT,
    payload=BinaryType(),
)

_TIMED_CAPTURE_SCHEMA = StructType([*CAPTURE, *make_schema(time=TEXT)])
_RECORDS_PER_FILE = 100_000
_BATCH_CAPTURES = 10_000
_BATCH_BYTES = 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record for each row of `page_id`, `url` and `html`, and index them by URL.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the one with the largest `page_id` is stored and the rest become revisit records.
    Null IDs rank lowest. Rows tied for the largest ID, such as duplicate rows, are all stored. A
    null URL is treated as empty, and other columns are ignored.

    Raises `FileExistsError` if the folder already contains a committed archive.
    """
    spark = pages.sparkSession
    index_path = _new_index_path(spark, folder)
    time = to_utc(captured_at)
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    digest_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    write_partition = partial(
        _write_records,
        folder=files.qualify_path(spark, f"{folder}/records"),
        date=f"{time:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    with working_tables(spark) as store:
        # Materialize the duplicates so their size is known: if small, no pages are shuffled.
        originals = store(digest_groups.where("copies > 1").drop("copies"))
        captures = store(
            lookup_join(hashed_pages, originals, "digest")
            .withColumn("original", F.when(is_revisit, F.col("original")))
            .mapInArrow(write_partition, CAPTURE)
        )
        write_index(
            captures.withColumn("time", F.lit(f"{time:%Y%m%d%H%M%S}")),
            index_path,
            block_lines,
        )


def index_archives(
    spark: SparkSession,
    archives_path: str,
    folder: str,
    *,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Index all `*.warc.gz` files under `archives_path` into `folder` for use by `read_archive`.

    Files are indexed in place, and each is streamed once by a single task. Responses and revisits
    are indexed, with a null `page_id` unless written by `write_archive`; other record types are
    skipped. Payloads are read as stored, without decoding any HTTP encoding. If a file is corrupt
    or not compressed per record, the job fails with the file's name and no index is committed.

    Raises `FileExistsError` if the folder already contains a committed index.
    """
    index_path = _new_index_path(spark, folder)
    archive_files = spark.read.load(
        archives_path,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    captures = archive_files.select("_metadata.file_path").mapInArrow(
        _scan_files, _TIMED_CAPTURE_SCHEMA
    )
    with working_tables(spark) as store:
        write_index(store(captures), index_path, block_lines)


def read_archive(urls: DataFrame, folder: str, *, as_prefix: bool = False) -> DataFrame:
    """Read the records captured for each input `url`, as rows of `RECORD_SCHEMA`.

    URLs are matched on `url_key`, and each record is returned once even if its key is repeated.
    A revisit has the full payload's length and digest but no `payload`, which is stored in the
    record for `refers_to_url` (see `resolve_revisits`). Payloads are checked against their digests.

    Args:
        as_prefix: Treat each URL as a prefix, e.g. to read an entire host.
    """
    records_path = files.qualify_path(urls.sparkSession, f"{folder}/records")
    return (
        find_captures(urls, f"{folder}/index", as_prefix=as_prefix)
        .select("file", "offset", "length")
        .repartition("file", integer_divide(F.col("offset"), _BATCH_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(partial(_read_records, folder=records_path), RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, folder: str) -> DataFrame:
    """Fill in the referenced `payload` for each revisit returned by `read_archive`.

    Each response is looked up and read once, however many revisits refer to it, and need not be in
    `records`. All rows and columns are preserved.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = materialize(records.where(is_revisit).drop("payload"))
    payloads = (
        read_archive(revisits.select(F.col("refers_to_url").alias("url")), folder)
        .where(~is_revisit)
        .select("payload_digest", "payload")
        .dropDuplicates(["payload_digest"])
    )
    return records.where(~is_revisit).unionByName(
        lookup_join(revisits, payloads, "payload_digest")
    )


def _new_index_path(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, f"{folder}/index/{SHARDS_FILE}"):
        raise FileExistsError(folder)
    return f"{folder}/index"


def _scan_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_TIMED_CAPTURE_SCHEMA)
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        with open_file(uri) as stream:
            captures = (capture | {"file": uri} for capture in scan_captures(stream))
            try:
                while rows := list(islice(captures, _BATCH_CAPTURES)):
                    yield pa.RecordBatch.from_pylist(rows, schema)
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(f"{uri} is no sound archive: {error!r}") from error


def _write_records(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    small_batches = split_batches_by_bytes(batches, "payload", _BATCH_BYTES)
    pages = (page for batch in small_batches for page in batch.to_pylist())
    for first_page in pages:
        archive, captures = TaskFile(folder), []
        for page in chain([first_page], pages):
            offset, length = archive.append(build_page_record(page, date))
            captures.append(
                (page["page_id"], page["url"], page["digest"], offset, length)
            )
            if archive.size >= file_bytes or len(captures) == _RECORDS_PER_FILE:
                break
        page_ids, urls, digests, offsets, lengths = zip(*captures)
        file_names = [archive.finish("warc.gz")] * len(captures)
        columns = [page_ids, urls, digests, file_names, offsets, lengths]
        yield pa.record_batch(columns, schema=to_arrow_schema(CAPTURE))


def _read_records(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Read sorted captures, coalescing contiguous records into a single range read.

    A capture's `file` is either a file name in the folder or the URI of an external archive.
    """
    schema = to_arrow_schema(RECORD_SCHEMA)
    for batch in batches:
        starts = batch["offset"].to_numpy()
        ends = starts + batch["length"].to_numpy()
        file_ids = batch["file"].dictionary_encode().indices.to_numpy().astype(np.int64)
        for first_row, count in zip(
            *find_runs((file_ids << 32) + starts // _BATCH_BYTES)
        ):
            run = slice(first_row, first_row + count)
            file_name = batch["file"][first_row].as_py()
            with open_file(
                file_name if "/" in file_name else f"{folder}/{file_name}"
            ) as stream:
                members = _read_ranges(stream, starts[run], ends[run])
                yield pa.RecordBatch.from_pylist(
                    [parse_record(member) for member in members], schema
                )


def _read_ranges(
    stream: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
    for run_starts, run_ends in zip(np.split(starts, gaps), np.split(ends, gaps)):
        base = run_starts[0]
        data = stream.read_at(run_ends[-1] - base, base)
        yield from (
            data[start:end] for start, end in zip(run_starts - base, run_ends - base)
        )
