"""Predefined corpus queries, each applying one operator to a full table in a data directory.

Large outputs such as token ids are reported as digests, so that two runs are easy to compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.llm import bpe, neighbours
from heliospark.llm.extraction import extract_main_text
from heliospark.llm.inputs import (
    read_multilingual_vocabulary,
    read_documents,
    read_embeddings,
    read_pages,
)
from heliospark.llm.jaccard import jaccard_join
from heliospark.llm.language import identify_languages, train_language_model
from heliospark.llm.mixing import Mix, mix_sources
from heliospark.llm.repeats import remove_repeats
from heliospark.llm.secret_scan import BASE_RULES, find_secrets
from heliospark.llm.warc import read_archive, write_archive
from heliospark.storage.scratch import create_scratch_folder

CAPTURE_TIME = datetime(2024, 3, 12, 18)

# DuckDB reference implementations of two queries, used to cross-check results in tests.
WARC_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(strlen(payload) >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized AS a JOIN sized AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, count(DISTINCT partner) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN links USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the total word count in up to two epochs, cycling source weights 3, 1, 2."""
    return mix_sources(docs, (3, 1, 2), total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    allocations = build_standard_mix(read_documents(spark, data_dir)).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then look up every URL in the index and return the matching records."""
    pages = read_pages(spark, data_dir)
    archive_dir = output_dir or create_scratch_folder(spark, "warc")
    write_archive(pages, archive_dir, CAPTURE_TIME)
    return read_archive(pages, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components by four-word shingle Jaccard similarity >= 0.85."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=10)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = read_multilingual_vocabulary(spark, tokenizer_dir)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary, round_trip=True)
    return with_token_digests(encoded).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add `ids_sha256` and replace the decoded bytes with `decoded_sha256`."""
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are `held_out` from training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of 200 bytes or more and return per-document removal statistics."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_pages(spark, data_dir))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.rule < len(BASE_RULES))
    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
