"""Tests for WARC archives: lossless round trips, file format and index lookups."""

import gzip
import hashlib
import random
from datetime import datetime

import pytest

from heliospark.llm.capture_index import url_key
from heliospark.llm.warc import read_archive, resolve_revisits, write_archive
from heliospark.llm.warc_records import (
    compress,
    decompress,
    build_page_record,
    parse_record,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TIME = datetime(2024, 3, 1, 6)
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *((n, f"https://www.big.example/{n}", LARGE) for n in range(20)),
    *((n, "http://hot.example/same", f"<p>{n}") for n in range(20, 60)),
    (None, "https://big.example/without-id", LARGE),
    *[(60, "https://sub.big.example/", SMALL), (61, "https://bigger.example/", SMALL)],
    *[(62, "https://twice.example/", "y" * 1000)] * 2,
    (63, None, None),
    (64, "not a url\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0"),
    (65, "https://ünï.example/😀 ?b&a#top", generate_text(random.Random(2), 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, ROWS), "digest payload original file key"
    )
    write_archive(pages_df, str(archive_dir), TIME, file_bytes=3000, block_lines=4)
    return archive_dir


def lookup_page_ids(spark, archive, *urls, as_prefix=False):
    lookup_df = table(spark, PAGES_SCHEMA, [(None, url) for url in urls])
    records_df = read_archive(lookup_df, str(archive), as_prefix=as_prefix)
    return [page_id for (page_id,) in collect_sorted_rows(records_df, "page_id")]


def test_round_trip_returns_all_pages_with_large_duplicates_as_revisits(
    spark, archive, as_if_large
):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        is_duplicate = html == LARGE and page_id != 19
        record_fields = (
            ("revisit", 19, None) if is_duplicate else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    records_df = read_archive(table(spark, PAGES_SCHEMA, ROWS), str(archive))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(records_df, *columns) == sort_rows(expected)


def test_lookups_match_exact_key_or_prefix(spark, archive):
    urls = (
        "HTTP://big.example:80/1/",
        "https://big.example/1#x",
        "https://none.example/",
    )
    assert lookup_page_ids(spark, archive, *urls, "hot.example/same") == [
        1,
        *range(20, 60),
    ]
    assert lookup_page_ids(spark, archive, "https://big.example", as_prefix=True) == [
        None,
        *range(20),
    ]


def test_revisit_resolves_to_payload_regardless_of_response_url(spark, tmp_path):
    urls = [
        None,
        " https://a.example/",
        "https://b.example/x\ty?z\n&z!",
        "https://c.example/\x7f",
    ]
    payloads = [str(index) * 1000 for index in range(len(urls))]
    lookup_rows = [
        (n, f"https://copy.example/{n}", html)
        for n, html in enumerate([*payloads, "own"])
    ]
    original_rows = [(10 + n, *page) for n, page in enumerate(zip(urls, payloads))]
    write_archive(
        table(spark, PAGES_SCHEMA, lookup_rows + original_rows), str(tmp_path), TIME
    )
    records_df = read_archive(table(spark, PAGES_SCHEMA, lookup_rows), str(tmp_path))
    resolved_rows = collect_sorted_rows(
        resolve_revisits(records_df, str(tmp_path)), "page_id", "payload"
    )
    assert resolved_rows == [
        (page_id, html.encode()) for page_id, _, html in lookup_rows
    ]


def test_files_are_standard_gzip_and_index_is_sorted(archive):
    records = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive.glob("records/*.gz")
    )
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS)
    assert records.count(LARGE.encode()) == 1
    shards = [
        gzip.decompress(path.read_bytes())
        for path in sorted(archive.glob("index/*.gz"))
    ]
    keys = [line.split(b" ")[0] for line in b"".join(shards).splitlines()]
    assert keys == sorted(keys) and len(keys) == len(ROWS)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://www.Example.org/A/?y&x#top": "org,example)/a?x&y",
        "http://me@a.b.example:8080": "example,b,a:8080)/",
        "https://example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = table(spark, PAGES_SCHEMA, [(None, url) for url in expected_keys])
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_empty_archive_returns_no_rows_and_is_not_overwritten(spark, tmp_path):
    write_archive(table(spark, PAGES_SCHEMA, []), str(tmp_path), TIME)
    assert lookup_page_ids(spark, tmp_path, "https://big.example/1") == []
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGES_SCHEMA, ROWS), str(tmp_path), TIME)


def test_corrupted_payload_fails_digest_check():
    page = {"page_id": 1, "url": "u", "payload": b"<b>", "original": None}
    record = decompress(
        build_page_record(page | {"digest": hashlib.sha1(b"<b>").hexdigest()}, "now")
    )
    # Simulate corruption by modifying the payload.
    with pytest.raises(ValueError, match="digest"):
        parse_record(compress(record.replace(b"<b>", b"<i>")))
