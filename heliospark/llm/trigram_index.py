"""A trigram inverted index for prefiltering the texts that a regular expression can match.

Every match of `api_?key` contains `api` and `key`, and either `pik` and `ike` or `pi_`, `i_k` and
`_ke`. This Boolean query is derived from the pattern and evaluated against the postings, following
Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is case-insensitive, so it
may return false positives but no false negatives. Rows are processed only by Spark built-ins.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike

# A subpattern is expanded into exact strings as long as it matches at most this many.
_MAX_EXACT_STRINGS = 8

# Segments overlap by two characters and avoid exploding a long text all at once.
_SEGMENT_PATTERN = r"(?s)(?=(.{3,1026}+)).{1,1024}+"

# Java parses nested or intersected character classes and `\v` differently from Python.
_JAVA_SPECIFIC_SYNTAX = re.compile(r"(?<!\\)\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)

    def holds_for(self, trigrams: Column) -> Column:
        """Build a predicate that evaluates the query against a text's trigram array."""
        predicates = (
            (
                F.array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query that any text matching the pattern must satisfy.

    Returns `MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def text_key(text: ColumnLike) -> Column:
    """Hash a text to its postings key. Duplicates share a key; collisions only add candidates."""
    return F.xxhash64(text)


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the index: one row per `trigram` (three bytes of lowercase UTF-8) and `text_key`.

    Write it sorted by trigram to reuse it across scans. If it is queried without being written,
    Spark pushes the trigram filter below the shuffle and builds only the required postings.
    """
    segments = docs.select(text_key("text").alias("text_key"), "text").select(
        "text_key",
        F.explode(F.regexp_extract_all("text", F.lit(_SEGMENT_PATTERN), 1)).alias(
            "segment"
        ),
    )
    lowercased = segments.select(
        "text_key", F.lower("segment").cast("binary").alias("segment")
    )
    positions = lowercased.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("segment") - 2))
    )
    trigram = F.substring("segment", F.col("place"), 3).cast("string")
    return positions.select(trigram.alias("trigram"), "text_key").distinct()


def find_candidate_texts(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each `text_key` that satisfies a query, with the query names in `candidate_for`.

    Posting lists are intersected by grouping on the text key, which distributes a common
    trigram's list across all tasks. Group size is bounded by the number of queried trigrams.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigrams_by_text = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
    )
    names = (
        F.when(query.holds_for(F.col("trigrams")), name)
        for name, query in queries.items()
    )
    matched_queries = F.array_compact(F.array(*names).cast("array<string>"))
    return trigrams_by_text.select(
        "text_key", matched_queries.alias("candidate_for")
    ).filter(F.size("candidate_for") > 0)


# Analysis result for a subpattern: the exact strings it matches, or a query they must satisfy.
_RegexInfo = set[str] | TrigramQuery


def _analyse_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    conjuncts: list[_RegexInfo] = []
    exact_strings = {""}
    for node in nodes:
        node_info = _analyse_node(*node)
        if isinstance(node_info, TrigramQuery):
            conjuncts += [exact_strings, node_info]
            exact_strings = {""}
        elif len(exact_strings) * len(node_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = node_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_node(opcode: object, argument: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.IN:
            return _merge_alternatives([_analyse_node(*member) for member in argument])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if min_count:
                return _as_query(_analyse_sequence(body))
            return (
                _merge_alternatives([{""}, _analyse_sequence(body)])
                if max_count == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _RegexInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)
