"""Tests for the built-in corpus queries: parity with reference SQL and derived columns."""

import hashlib
import struct
import zlib

import duckdb
import pytest

from heliospark.llm import queries
from heliospark.llm.inputs import read_multilingual_vocabulary
from tests.llm.support import PAGES_SCHEMA, documents, table
from tests.support import assert_same_rows, collect_sorted_rows

# Fake token, for testing only.
TEXTS = [None, "a" * 201 + "é", f"é token={'0f' * 16}", " the cat"]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [(doc_id, text, "en") for doc_id, text in enumerate(TEXTS)])
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    pages = [(1, "u", "<p>😀" * 200), (2, None, "<p>😀" * 200), (3, "u", None)]
    table(spark, PAGES_SCHEMA, pages).write.parquet(str(corpus_dir / "pages.parquet"))
    return str(corpus_dir)


def run_sql(statement, view_name, path):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {view_name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def test_warc_round_trip_matches_reference_sql(spark, data_dir):
    expected = run_sql(
        queries.WARC_RECORDS_SQL, "pages", f"{data_dir}/pages.parquet/*.parquet"
    )
    assert_same_rows(queries.warc_round_trip(spark, data_dir).toArrow(), expected)


def test_similar_documents_matches_reference_sql(spark, data_root):
    sample_dir = f"{data_root}/sf0.001"
    expected = run_sql(
        queries.SIMILAR_DOCUMENTS_SQL, "documents", f"{sample_dir}/documents.parquet"
    )
    assert_same_rows(queries.similar_documents(spark, sample_dir).toArrow(), expected)


def test_secret_spans_use_code_point_offsets(spark, data_dir):
    spans = "assign:2:40,hex:8:40"
    actual = collect_sorted_rows(queries.document_secrets(spark, data_dir))
    assert actual[0] == (0, 0, 0, 0, sha256(""), "")
    assert actual[2] == (2, 1, 0, 1, sha256(spans), spans)


def test_merges_overlapping_repeats_into_one_span(spark, data_dir):
    actual = collect_sorted_rows(queries.repeated_passages(spark, data_dir))
    assert actual[:2] == [(0, 0, 0, 0, sha256("")), (1, 203, 201, 1, sha256("é"))]


def test_token_ids_are_hashed_as_little_endian_integers(spark, data_dir):
    ranks = read_multilingual_vocabulary(spark).ranks
    packed_ids = struct.pack("<2I", ranks[b" the"], ranks[b" cat"])
    actual = collect_sorted_rows(queries.token_round_trip(spark, data_dir))
    assert actual[0] == (0, 0, sha256(""), sha256(""))
    assert actual[3] == (3, 2, sha256(packed_ids), sha256(" the cat"))


def test_holdout_split_is_determined_by_doc_id(spark, data_dir):
    assert collect_sorted_rows(queries.document_languages(spark, data_dir)) == [
        (
            doc_id,
            zlib.crc32(b"%d" % doc_id) % 3 == 1,
            *(("en", 1) if text else ("und", 0)),
        )
        for doc_id, text in enumerate(TEXTS)
    ]


def test_page_text_length_is_measured_in_code_points(spark, data_dir):
    result_df = queries.page_texts(spark, data_dir)
    assert collect_sorted_rows(result_df, "page_id", "n_chars") == [
        (1, 399),
        (2, 399),
        (3, 0),
    ]
