"""End-to-end tests for the corpus pipeline and edge-case tests for its stages."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heliospark.storage.scratch import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

RNG = random.Random(7)
ENGLISH, FRENCH, GERMAN = (generate_text(RNG, 100, lang) for lang in ("en", "fr", "de"))
ROWS = [
    (1, ENGLISH, "en", "a"),
    (1, ENGLISH, "en", "a"),
    (2, replace_random_words(RNG, ENGLISH, 1), "en", "b"),
    # Fake password, for testing only.
    (3, FRENCH.replace(" ", ",password=madeup123 ", 1), "fr", "b"),
    (None, GERMAN, "de", None),
    (5, None, "en", "a"),
    (6, "12 34", None, "b"),
    (7, generate_text(RNG, 100, "ru"), None, "b"),
]
REDACTED = FRENCH.replace(" ", ",password=[REDACTED] ", 1)


def make_corpus(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def test_pipeline_applies_all_stages(spark, tmp_path):
    make_corpus(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    # With a 450-word budget, source a is capped at 2 x 100 words; b and null split the rest 1:2.
    # Their targets of 83 and 167 words fall mid-document, and documents are not truncated.
    expected_docs = [
        (None, GERMAN),
        (None, GERMAN),
        (1, ENGLISH),
        (1, ENGLISH),
        (3, REDACTED),
    ]
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "decoded_sha256", "doc_id"
    )
    assert actual == sorted(
        (hashlib.sha256(text.encode()).hexdigest(), doc_id)
        for doc_id, text in expected_docs
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_stages_preserve_all_columns(spark, rows):
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "score spans row digest size"
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == expected_dtypes
        assert all(row.n_chars == len(row.text) for row in docs.collect())
    assert {value for row in docs.collect() for value in row[5:]} <= {"unrelated"}
    assert corpus_pipeline.tokenize(spark, docs, "").count() == (5 if rows else 0)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = make_corpus(spark, [(1, "word"), (2, "12"), (3, None)])
    assert collect_sorted_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "doc_id"
    ) == [(1,)]
