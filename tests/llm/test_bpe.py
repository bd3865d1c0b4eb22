"""Tests for byte-level BPE against tiktoken and a naive reference implementation."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.llm import bpe
from heliospark.llm.inputs import read_multilingual_vocabulary
from heliospark.llm.merge_replay import encode_words, build_pair_table
from heliospark.llm.word_split import SPLIT_PATTERN, build_char_class_table, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_multilingual_vocabulary(spark)


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300, lang) for lang in SYLLABLES),
        generate_text(rng, 30_000),
    ]
    texts += [
        "it's  THEY'LL\n\n  <|endoftext|> 3.14 ",
        "a" * 5001,
        " " * 300 + "=" * 777,
        "日本語",
    ]
    texts += ["".join(rng.choices("acgt", k=4000))]
    texts += [
        " ".join(
            f"a{chr(code_point)}1 {chr(code_point)} " for code_point in range(0x600)
        )
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "again"), (0, "again")]
    reference_encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode())
        for doc_id, text in rows
        for ids in [reference_encoder.encode_ordinary(text or "")]
    ]

    docs = with_conflicting_columns(
        documents(spark, rows), "n_tokens token_ids decoded"
    )
    passthrough_columns = ("doc_id", "n_tokens")
    encoded = bpe.encode(
        docs, vocabulary, passthrough_columns, round_trip=True, shard_bytes=9000
    )
    assert collect_sorted_rows(encoded) == sort_rows(expected)
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_sorted_rows(decoded) == sort_rows(
        (row[0], row[3]) for row in expected
    )


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\S+ ?|\s+"], ids=["usual", "another"]
)
def test_whitespace_splitting_matches_tiktoken(spark, vocabulary, pattern):
    rng = random.Random(8)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [*whitespace, *" " * 30, *"a the 's ' 7 ! é € 語 😀".split() * 3]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    docs = documents(spark, enumerate(texts))
    encoded = bpe.encode(
        docs, bpe.Vocabulary(vocabulary.ranks, pattern), shard_bytes=2000
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist() for _, _, ids in collect_sorted_rows(encoded)
    ]
    assert actual == [reference_encoder.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_input_produces_no_tokens(spark, vocabulary, rows):
    encoded = bpe.encode(documents(spark, rows), vocabulary, round_trip=True)
    assert collect_sorted_rows(encoded) == [(doc_id, 0, b"", b"") for doc_id, _ in rows]


def test_split_words_matches_regex():
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product("' \n\u3000sreé7", repeat=n)
    ]
    texts += ["I'm he'd we'll you've don't 'L 'l", "'", "ll"]
    texts.append("".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    words, offsets = split_words(
        pa.array(texts), SPLIT_PATTERN, build_char_class_table()
    )
    actual = pa.LargeListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def naive_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=8),
)
def test_encode_words_matches_naive_bpe_for_any_rank_order(tokens, words):
    token_bytes = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(token_bytes)}
    words = [word.encode() for word in words]
    ids, offsets = encode_words(words, ranks, build_pair_table(ranks))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [naive_bpe_encode(word, ranks) for word in words]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
