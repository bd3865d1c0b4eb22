"""Tests for repeated substring removal, compared with a brute-force count of all windows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.llm.prefix_free import PrefixFreeParser
from heliospark.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + width]
        for text in texts
        for offset in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if counts[text[offset : offset + width]] > 1:
                removed_mask[offset : offset + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", removed_mask)
        ], kept_bytes


def make_corpus(width):
    rng = random.Random(8)
    base_text = generate_text(rng, 150, "fr")
    shared_passage = generate_text(rng, 60)
    text_to_split = generate_text(rng, 100)[:width]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * width,
        "b" * (width + 1),
        "\0" * 900,
        "xyz " * 300,
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 6)) for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, n % 7)}{shared_passage}{generate_text(rng, n % 5)}"
        for n in range(40)
    ]
    for length in (width - 1, width, width + 1):
        substring = generate_text(rng, 100)[:length]
        texts += [
            f"1{substring}2",
            substring,
            f"{generate_text(rng, 50, 'ru')}3{substring}",
        ]
    texts += [text_to_split, text_to_split[: width // 2], text_to_split[width // 2 :]]
    repeated_text = generate_text(rng, 50, "de")
    texts.append(f"{repeated_text} {generate_text(rng, 20_000)} {repeated_text}")
    return [
        *enumerate(texts),
        (None, shared_passage),
        (3, repeated_text[::-1]),
        (3, repeated_text[::-1]),
    ]


@pytest.mark.parametrize("width, block_rows", [(200, 4096), (200, 3), (24, 50)])
def test_removes_exactly_the_repeated_bytes(spark, as_if_large, width, block_rows):
    docs_df = with_conflicting_columns(
        documents(spark, make_corpus(width)), "digest spans n_bytes kept text_id"
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in remove_repeats(docs_df, width, block_rows=block_rows).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(make_corpus(width), width))


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(random.Random(0), 80)), (2, None)]]
)
def test_removes_nothing_when_input_has_no_repeats(spark, rows):
    actual = remove_repeats(documents(spark, rows)).collect()
    assert sort_rows(actual) == list(brute_force(rows, 200))


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=200))
def test_corpus_order_yields_all_windows_sorted(text):
    parser = PrefixFreeParser(20)
    all_phrase_keys = parser.phrase_keys(pa.array([text]))[0].view(np.int64)
    batch = pa.record_batch(
        {"text_id": [0], "text": [text], "shared": [all_phrase_keys]}
    )
    block = next(parser.parse_suffixes([batch])).sort_by("suffix")
    suffix_rows = block.to_pylist()
    windows = [
        (suffix_rows[index]["lead"] + suffix_rows[index]["suffix"])[
            len(suffix_rows[index]["lead"]) - lookback :
        ][:20]
        for index, lookback, _ in zip(*parser.corpus_order(block))
    ]
    assert windows == sorted(windows)
    assert set(windows) == {
        text[offset : offset + 20].encode() for offset in range(len(text) - 19)
    }
