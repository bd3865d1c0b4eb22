"""A two-level index from URLs to record locations in an archive.

Each capture is a line `key time {json}`. Spark sorts the lines into shards, and each task writes
its shard as gzip blocks along with a sparse index that has one entry per block:

    shards.json          each shard's first and last key; written last to commit the index
    000003-....cdxj.gz   the blocks
    000003-....idx       each block's first and last key, offset and length

A lookup binary-searches those keys and then reads only the byte ranges of the matching blocks.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, evaluate_once
from heliospark.llm.arrays import Batches
from heliospark.llm.columns import url_part
from heliospark.llm.task_files import TaskFile, open_file
from heliospark.llm.warc_records import NO_URL, compress, decompress
from heliospark.schemas import BIGINT, TEXT, make_schema
from heliospark.storage import files

BLOCK_LINES = 1000
SHARDS_FILE = "shards.json"
CAPTURE = make_schema(
    page_id=BIGINT, url=TEXT, digest=TEXT, file=TEXT, offset=BIGINT, length=BIGINT
)

_LAST_CHARACTER = "\U0010ffff"
_ESCAPED_IN_HEADERS = r"[\x00-\x20\x7f]|%[01][0-9a-f]|%7f|^<|^%3c"


def url_key(url: ColumnLike) -> Column:
    """The sort key of a URL: `https://www.Example.org/A/?y&x#top` gives `org,example)/a?x&y`.

    Reversing the host keeps a domain and its subdomains together. Null counts as empty, and a URL
    has the same key as the escaped form in which a record's header names it.
    """
    url = F.regexp_replace(F.lower(url), _ESCAPED_IN_HEADERS, "%20")
    return evaluate_once(F.regexp_replace(url, f"^(?:%20)++|^{NO_URL}$", ""), _to_surt)


def _to_surt(url: Column) -> Column:
    host = F.regexp_replace(url_part(url, "host"), r"^www\d*\.|\.$", "")
    port = F.regexp_replace(
        F.concat(F.lit(":"), url_part(url, "port")), r"^:(80|443)?$", ""
    )
    path = F.regexp_replace(url_part(url, "path"), r"^/|/$", "")
    query = F.array_join(F.sort_array(F.split(url_part(url, "query"), "&")), "&")
    base_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )
    return F.concat_ws("?", base_key, F.nullif(query, F.lit("")))


def write_index(captures: DataFrame, folder: str, block_lines: int) -> None:
    """Index rows with the `CAPTURE` columns and `time`. A hot URL can span several shards."""
    line = F.concat_ws(" ", "key", "time", F.to_json(F.struct(*CAPTURE.names)))
    sort_keys = ("key", "time", "file", "offset")
    spark = captures.sparkSession
    write = partial(
        _write_shard, folder=files.qualify_path(spark, folder), block_lines=block_lines
    )
    shards = (
        captures.withColumn("key", url_key("url"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(line.alias("line"))
        .mapInArrow(write, "shard array<string>")
    )
    # Safe to collect: each task returns at most one row.
    shard_entries = sorted(row.shard for row in shards.collect())
    files.write_text(spark, f"{folder}/{SHARDS_FILE}", json.dumps(shard_entries))


def find_captures(
    urls: DataFrame, folder: str, *, as_prefix: bool = False
) -> DataFrame:
    """Look up `CAPTURE` rows for each distinct `url` key, matching by prefix if `as_prefix`.

    Finding blocks and reading them are separate stages, so that the blocks of a single hot key
    are read by many tasks.
    """
    spark = urls.sparkSession
    shard_entries = json.loads(files.read_text(spark, f"{folder}/{SHARDS_FILE}"))
    uri = files.qualify_path(spark, folder)
    search = partial(
        _find_blocks, folder=uri, shards=spark.sparkContext.broadcast(shard_entries)
    )
    return (
        urls.select(url_key("url").alias("low"))
        .distinct()
        .repartitionByRange("low")
        .sortWithinPartitions("low")
        .withColumn(
            "high", F.concat("low", F.lit(_LAST_CHARACTER if as_prefix else ""))
        )
        .mapInArrow(
            search, "file string, offset long, length long, low string, high string"
        )
        .repartition("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(partial(_read_blocks, folder=uri), "capture string")
        .select(F.inline(F.array(F.from_json("capture", CAPTURE))))
    )


def _parse_line_key(line: str) -> str:
    return line[: line.index(" ")]


def _write_shard(
    batches: Batches, folder: str, block_lines: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    data_file, entries = None, []
    while block := list(islice(lines, block_lines)):
        data_file = data_file or TaskFile(folder)
        byte_range = data_file.append(compress("\n".join([*block, ""]).encode()))
        entries.append(
            [_parse_line_key(block[0]), _parse_line_key(block[-1]), *byte_range]
        )
    if data_file:
        index_file = TaskFile(folder)
        index_file.append(json.dumps(entries).encode())
        file_names = [data_file.finish("cdxj.gz"), index_file.finish("idx")]
        yield pa.record_batch({"shard": [[entries[0][0], entries[-1][1], *file_names]]})


def _find_overlapping_entries(
    entries: Sequence[list], low: str, high: str
) -> Sequence[list]:
    """Binary-search sorted `[first_key, last_key, ...]` entries for overlaps with `[low, high]`."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, key=itemgetter(0))]


def _find_blocks(
    batches: Batches, folder: str, shards: Broadcast
) -> Iterator[pa.RecordBatch]:
    cached_index_file, entries = None, []
    for batch in batches:
        requests = []
        for key_range in batch.to_pylist():
            for _, _, file, index_file in _find_overlapping_entries(
                shards.value, **key_range
            ):
                if index_file != cached_index_file:
                    with open_file(f"{folder}/{index_file}") as stream:
                        cached_index_file, entries = index_file, json.loads(
                            stream.read()
                        )
                for _, _, offset, length in _find_overlapping_entries(
                    entries, **key_range
                ):
                    requests.append(
                        {"file": file, "offset": offset, "length": length, **key_range}
                    )
        if requests:
            yield pa.RecordBatch.from_pylist(requests)


def _read_blocks(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    for (file, offset, length), block_requests in groupby(
        requests, itemgetter("file", "offset", "length")
    ):
        with open_file(f"{folder}/{file}") as stream:
            lines = decompress(stream.read_at(length, offset)).decode().split("\n")[:-1]
        keys, _, captures = zip(*(line.split(" ", 2) for line in lines))
        matches = []
        for request in block_requests:
            start = bisect_left(keys, request["low"])
            end = bisect_right(keys, request["high"])
            matches += captures[start:end]
        yield pa.record_batch({"capture": pa.array(matches, pa.string())})
