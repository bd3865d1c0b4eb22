"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from heliospark.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force(rows, width, threshold):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1))
        return {tuple(words[start : start + width]) for start in starts} - {()}

    shingle_sets = [build_shingles(text) for _, text in rows]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbours[i])


def make_corpus():
    rng = random.Random(3)
    base_text = generate_text(rng, 90)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB ", "É b", "é b", "b a"]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 25))}" for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 4)]
    texts += [long_text, replace_random_words(rng, long_text, 50)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        *rows[:5],
        (None, base_text),
        (None, "nobody else says this"),
        (None, None),
    ]


@pytest.mark.parametrize(
    "width, threshold, cell_texts", [(4, "0.85", 1024), (5, "0.8", 6)]
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, as_if_large, width, threshold, cell_texts
):
    docs = with_conflicting_columns(
        documents(spark, make_corpus()), "digest size copies component_id text_id"
    )
    joined = jaccard_join(docs, width, float(threshold), cell_texts=cell_texts)
    assert collect_sorted_rows(joined) == sort_rows(
        brute_force(make_corpus(), width, Fraction(threshold))
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = enumerate(
        [make_text("a", 20), make_text("a", 17), make_text("b", 20), make_text("b", 16)]
    )
    joined = jaccard_join(documents(spark, rows), 1, 0.85)
    assert collect_sorted_rows(joined) == [
        (0, 20, 0, 1),
        (1, 17, 0, 1),
        (2, 20, 2, 0),
        (3, 16, 3, 0),
    ]


def test_deduplication_keeps_one_complete_row_per_component(spark):
    rng = random.Random(1)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text, "en"),
        (2, replace_random_words(rng, text, 1), "fr"),
        (None, text),
        (9, other_text),
        (9, other_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (7, ""), (8, None)]), "digest row leads"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "lang") == [
        (2, "fr"),
        (7, None),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
