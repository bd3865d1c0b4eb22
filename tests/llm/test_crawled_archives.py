"""Tests for indexing WARC archives written by external tools. All records are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from heliospark.llm.warc import (
    index_archives,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.llm.support import PAGES_SCHEMA, table
from tests.support import collect_sorted_rows

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nserver:caf\xe9\r\n\r\n"
LARGE_PAYLOAD = random.Random(2).randbytes(3 * 2**20)


def make_warc_record(record_type, url, block, digest=None):
    lines = ["WARC/1.0", f"WARC-Type: {record_type}", "WARC-Record-ID: <urn:test>"]
    lines += ["WARC-Date: 2020-01-02T03:04:05Z", f"content-length:{len(block)}"]
    lines += [f"WARC-Target-URI: {url}"] if url else []
    lines += [f"WARC-Payload-Digest: {digest}"] if digest else []
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_urls_df(spark, *urls):
    return table(spark, PAGES_SCHEMA, [(None, url) for url in urls])


def test_indexes_and_reads_crawl_in_place(spark, tmp_path):
    sha1 = hashlib.sha1(b"home").digest()
    base32_digest = f"sha1:{base64.b32encode(sha1).decode()}"
    archives = {
        "first.warc.gz": [
            make_warc_record("warcinfo", None, b"software: none"),
            make_warc_record("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "response",
                "http://a.example/large",
                HTTP_HEADERS + LARGE_PAYLOAD,
                "sha256:unchecked",
            ),
            make_warc_record(
                "response", "<http://a.example/>", HTTP_HEADERS + b"home", base32_digest
            ),
        ],
        "day 2/second.warc.gz": [
            make_warc_record("revisit", "http://a.example/", b"", f"sha1:{sha1.hex()}"),
            make_warc_record("response", "ftp://a.example/file", b"no\r\n\r\nheader"),
            make_warc_record("response", "http://b.example/", HTTP_HEADERS),
        ],
        "empty.warc.gz": [],
    }
    crawl_dir = tmp_path / "crawl"
    index_dir = str(tmp_path / "indexed")
    (crawl_dir / "day 2").mkdir(parents=True)
    (crawl_dir / "crawl.log").write_text("no archive")
    for name, records in archives.items():
        (crawl_dir / name).write_bytes(b"".join(map(gzip.compress, records)))

    index_archives(spark, str(crawl_dir), index_dir, block_lines=2)
    records_df = read_archive(
        make_urls_df(spark, "a.example"), index_dir, as_prefix=True
    )
    assert collect_sorted_rows(
        resolve_revisits(records_df, index_dir), "url", "record_type", "payload"
    ) == [
        ("ftp://a.example/file", "response", b"no\r\n\r\nheader"),
        ("http://a.example/", "response", b"home"),
        ("http://a.example/", "revisit", b"home"),
        ("http://a.example/large", "response", LARGE_PAYLOAD),
    ]
    with pytest.raises(FileExistsError):
        index_archives(spark, str(crawl_dir), index_dir)


def test_rebuilds_index_from_archive_records(spark, tmp_path):
    rows = [(-1, "a.example/x y", "é" * 600), (2, None, "é" * 600), (None, "<b>", None)]
    pages = table(spark, PAGES_SCHEMA, rows)
    archive_dir = str(tmp_path / "a")
    rebuilt_dir = str(tmp_path / "b")
    write_archive(pages, archive_dir, datetime(2020, 1, 2))
    index_archives(spark, archive_dir, rebuilt_dir)
    records = collect_sorted_rows(read_archive(pages, rebuilt_dir))
    assert len(records) == 3 and records == collect_sorted_rows(
        read_archive(pages, archive_dir)
    )


VALID_RECORD = make_warc_record("response", "http://a.example/", HTTP_HEADERS)


@pytest.mark.parametrize(
    "content",
    [gzip.compress(VALID_RECORD)[:-9], gzip.compress(VALID_RECORD * 2), VALID_RECORD],
    ids=["cut off", "compressed as a whole", "not compressed"],
)
def test_invalid_archive_raises_with_filename_and_commits_nothing(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is no sound archive"):
        index_archives(spark, str(tmp_path), str(tmp_path / "indexed"))
    assert not (tmp_path / "indexed").exists()
