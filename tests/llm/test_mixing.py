"""Tests for source mixing against manually calculated targets."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from heliospark.llm.mixing import mix_sources, apply_mix
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

BLOCK = 16


def make_corpus():
    """Build a corpus where sources B, a, b and null have 100, 2,000, 600 and 1,300 words."""
    rng = random.Random(1)
    sizes_by_source = {
        "B": [10] * 10,
        "a": [1000, *[20] * 50],
        "b": [30] * 18,
        None: [13] * 100,
    }
    texts = [
        (generate_text(rng, size), source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    texts += [(None, "a"), ("", "b"), (" \n", None)]
    duplicate_row = (None, generate_text(rng, 30), None, "b")
    return [
        *((n, text, None, source) for n, (text, source) in enumerate(texts)),
        *[duplicate_row] * 2,
    ]


def plan(docs):
    return mix_sources(
        docs, (3, 1, 2), total_share=1.5, max_epochs=2, block_words=BLOCK
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, make_corpus()), "size row row_id row_digest words epoch slot"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan(docs)


# With a 6,000-word budget, B and b hit the two-epoch cap, then null does; a gets the remainder.
TARGETS = {"B": 200, "a": 2000, "b": 1200, None: 2600}


def test_each_source_meets_its_capped_target(mix):
    rows = mix.taken().collect()
    assert len(rows) == len(make_corpus())
    assert {row.source: row.target for row in rows} == pytest.approx(TARGETS)
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert sum((Counter({row.source: row.taken}) for row in rows), Counter()) == TARGETS


def test_every_schedule_prefix_preserves_target_proportions(mix):
    slots = collect_sorted_rows(mix.pieces.groupBy("slot", "source").sum("words"))
    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert sum(num_words != BLOCK for _, _, num_words in slots) <= len(TARGETS)
    cumulative_words = Counter()
    for _, source, num_words in slots:
        cumulative_words[source] += num_words
        for name, target in TARGETS.items():
            assert (
                abs(cumulative_words[name] - cumulative_words.total() * target / 6000)
                <= 4 * BLOCK
            )


def test_plan_is_independent_of_partitioning(spark, mix, as_if_large):
    columns = ("slot", "slot_offset", "doc_id", "first_word", "words")
    repartitioned_mix = plan(documents(spark, make_corpus()[::-1]).repartition(5))
    assert collect_sorted_rows(
        repartitioned_mix.pieces, *columns
    ) == collect_sorted_rows(mix.pieces, *columns)


def test_mixed_documents_match_target_word_counts(docs, mix):
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    word_counts = (
        Counter({row.source: len(row.text.split())}) for row in mixed.collect()
    )
    assert sum(word_counts, Counter()) == TARGETS


def test_mixed_documents_are_written_in_schedule_order(
    docs, mix, tmp_path, as_if_large
):
    apply_mix(docs, mix).write.parquet(str(tmp_path / "mixed"))
    partitions = [
        pq.read_table(path) for path in sorted(tmp_path.glob("mixed/*.parquet"))
    ]
    segments = collect_sorted_rows(
        mix.pieces, "slot", "slot_offset", "row_id", "epoch", "doc_id"
    )
    expected_ids = [
        doc_id for _, _, doc_id in dict.fromkeys(segment[2:] for segment in segments)
    ]
    assert len(partitions) > 1
    assert [
        doc_id for partition in partitions for doc_id in partition["doc_id"].to_pylist()
    ] == expected_ids


def test_named_weights_exclude_other_sources_and_do_not_truncate_last_document(spark):
    rows = [
        (1, " a\nb c d e f", None, "web"),
        (2, "g h i j", None, None),
        (3, "k l", None, "spam"),
    ]
    docs = documents(spark, rows)
    mix = mix_sources(docs, {"web": 2, None: 1}, total_share=0.25)
    assert collect_sorted_rows(mix.taken(), "doc_id", "taken") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(apply_mix(docs, mix)) == rows[:2]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_null_or_empty_input_selects_no_words(spark, rows):
    allocations = plan(documents(spark, rows)).taken()
    assert collect_sorted_rows(
        allocations, "size", "source_size", "target", "taken"
    ) == [(0, 0, 0, 0)] * len(rows)
