"""Tests for secret scanning, compared with a full scan using Python regular expressions."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.llm.secret_scan import RULES, Rule, find_secrets, redacted
from heliospark.llm.trigram_index import (
    MATCH_ALL,
    build_trigram_postings,
    build_trigram_query,
)
from heliospark.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows

# All credentials here are fake test data.
HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
SAMPLES = [
    f'token = "{HEX}"',
    "PassWord:hunter2hunter2 and api_key='12345678' apikey=1234567",
    "secret=token: abcdefghij",
    f"😀é {FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {FAKE_ACCESS_KEY.lower()} {HEX[1:]} g{HEX}0G",
    f"passwd\t= 123456789 toKen=123456789 İ secret={FAKE_ACCESS_KEY}",
    "ghp_" + "x" * 36 + " xoxb-" + "0" * 12 + " ftp://user:madeup@host.example",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]


def brute_force(text):
    return sorted(
        (
            match.start(),
            rule_index,
            rule.kind,
            match.end(),
            match.start(rule.secret_group),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    )


def test_spans_match_full_scan(spark):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *SAMPLES,
        f"{generate_text(rng, 30_000, 'fr')} {SAMPLES[1]}",
        f"{HEX} " * 3000,
    ]
    texts += ["😀" * (1018 + shift) + "passwd=12345678" for shift in range(10)]
    texts += [rng.choice(("", " ")).join(rng.choices(SAMPLES, k=4)) for _ in range(30)]
    rows = [*enumerate(texts), (None, SAMPLES[0]), (6, SAMPLES[0])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans row text_key candidate_for trigram"
    )
    scanned_df = find_secrets(docs_df)
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in scanned_df.collect()]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert sorted(scanned_df.columns) == sorted(docs_df.columns)
    assert not re.search("Python|Pandas|Arrow", executed_plan(scanned_df))


def test_verifies_only_candidates_from_stored_index(spark):
    docs_df = documents(spark, [(1, f"KEY-1 {HEX}"), (2, f"KEY-2 {HEX}")])
    postings_df = materialize(build_trigram_postings(docs_df.where("doc_id = 1")))
    rules = [Rule("key", r"KEY-\d"), Rule("hex", r"\p{XDigit}{32}")]
    scanned_df = find_secrets(docs_df, rules, postings_df)
    assert collect_sorted_rows(scanned_df, "doc_id", "spans.kind") == [
        (1, ["key", "hex"]),
        (2, ["hex"]),
    ]


def test_redacts_overlapping_secrets_once(spark):
    texts = [
        f"\N{BOM}😀 token={HEX}zz, then {FAKE_ACCESS_KEY}",
        f"{HEX}{FAKE_ACCESS_KEY}\N{BOM}.",
        "clean",
        "",
        None,
    ]
    scanned_df = find_secrets(documents(spark, enumerate(texts)))
    assert [
        text
        for _, text in collect_sorted_rows(
            scanned_df.select("doc_id", redacted("text", "spans"))
        )
    ] == [
        "\N{BOM}😀 token=[REDACTED], then [REDACTED]",
        "[REDACTED]\N{BOM}.",
        *texts[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def matches_query(query, text):
    term_matches = (
        term in text if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_queries_require_mandatory_trigrams():
    query = build_trigram_query("(?i)API_?key|pass(word|wd)")
    assert all(
        matches_query(query, text)
        for text in ("apikey", "api_key", "passwd", "password")
    )
    assert not any(
        matches_query(query, text) for text in ("api key", "pass", "word", "")
    )
    for pattern in ("[0-9a-f]{32,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[bcd]efg]"):
        assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "."]),
    lambda subpatterns: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "{}({})*", "({})+{}", "({}){{2}}{}"]
        ),
        subpatterns,
        subpatterns,
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    match = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB"))
    assert matches_query(build_trigram_query(pattern), match.lower())
