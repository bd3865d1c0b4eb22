"""Tests for bottom-k sketch estimates against exact set statistics."""

import re

import pytest
from pyspark.sql import functions as F

from heliospark.llm import fingerprints
from heliospark.llm.fingerprints import fingerprint_documents, compute_sketch
from tests.llm.support import documents, with_conflicting_columns
from tests.support import executed_plan, collect_sorted_rows


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def compute_estimates(spark, text_a, text_b, k):
    sketches = documents(spark, [(1, text_a, text_b)]).select(
        compute_sketch("text", k).alias("a"), compute_sketch("lang", k).alias("b")
    )
    return sketches.select(
        fingerprints.estimate_jaccard("a", "b", k),
        fingerprints.estimate_containment("a", "b", k),
        fingerprints.estimate_distinct_count("a", k),
    ).first()


@pytest.mark.parametrize(
    "first, second, expected",
    [
        (
            make_numbered_words(0, 24),
            make_numbered_words(10, 44),
            (10 / 40, 10 / 20, 20),
        ),
        ("One  two", "one\nTWO", (1, 1, 1)),
        ("one two", "two one", (0, 0, 1)),
        (None, " ", (1, 1, 0)),
        ("x " * 9000, "", (0, 0, 1)),
    ],
    ids=["overlap", "spelling", "order", "empty", "repetitive"],
)
def test_estimates_are_exact_for_small_sets(spark, first, second, expected):
    assert tuple(compute_estimates(spark, first, second, 128)) == expected


def test_estimates_are_within_tolerance_for_large_sets(spark):
    estimates = compute_estimates(
        spark, make_numbered_words(0, 30_004), make_numbered_words(10_000, 50_004), 1024
    )
    assert tuple(estimates) == pytest.approx((2 / 5, 2 / 3, 30_000), rel=0.12)


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    docs = documents(spark, [(1, make_numbered_words(0, 3004))])
    full_sketch, merged_sketch = docs.select(
        compute_sketch("text"), compute_sketch("text", part_shingles=70)
    ).first()
    assert full_sketch == merged_sketch and len(full_sketch) == 128

    chunks = [
        (None, make_numbered_words(start, start + 504))
        for start in (0, *range(0, 3000, 500))
    ]
    chunk_sketches = fingerprint_documents(documents(spark, [*chunks, (2, None)]))
    assert collect_sorted_rows(
        fingerprints.merge_sketches_by_key(chunk_sketches, ["doc_id"])
    ) == [(None, full_sketch), (2, [])]


def test_fingerprint_round_trips_for_every_row(spark):
    rows = [
        (1, make_numbered_words(0, 300)),
        (1, make_numbered_words(0, 300)),
        (None, "é"),
        (2, None),
        (3, ""),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows), "sketch fingerprint")
    )
    matches_sketch = fingerprints.from_fingerprint("fingerprint") == F.col("sketch")
    assert collect_sorted_rows(
        result_df.select("doc_id", F.length("fingerprint"), matches_sketch)
    ) == [
        (None, 16, True),
        *[(1, 2048, True)] * 2,
        (2, 0, True),
        (3, 0, True),
    ]
    assert not re.search("Python|Pandas|Arrow|Exchange", executed_plan(result_df))
    assert fingerprint_documents(documents(spark, [])).collect() == []
