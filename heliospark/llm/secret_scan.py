"""Find and redact credentials using only built-in Spark functions.

A trigram index selects candidate texts for each rule, and the rule's regular expression runs only
on those. A rule with no required trigrams, such as a run of hex digits, scans every text.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, as_column, evaluate_once
from heliospark.llm import trigram_index
from heliospark.llm.columns import prefix_scan
from heliospark.operators.joins import lookup_join
from heliospark.storage.scratch import materialize

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<start:int,rule:int,kind:string,end:int,secret_start:int>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret.

    Attributes:
        pattern: A Java regular expression. It must not match the empty string.
        secret_group: The capture group containing the secret. It must end where the match ends.
        min_length: Minimum secret length. Shorter matches are dropped but still consume their text.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats. With the index, each extra rule adds very little cost.
FORMAT_RULES = (
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"(?i)authorization:\x20*bearer\x20+([A-Za-z0-9._~+/=-]+)", 1, 16),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Add a `spans` column with each rule's leftmost non-overlapping matches in the full `text`.

    Each span has a `kind`, a `rule` index into `rules`, and the match's `start`, `end` (exclusive)
    and `secret_start` as zero-based code point offsets. Spans are ordered by start, then by rule.
    Null or empty text has no spans. All rows are preserved, including duplicates, as are all
    columns except an existing `spans`.

    Args:
        postings: Stored output of `build_trigram_postings` for these texts, to avoid reindexing.
    """
    queries = {
        rule.pattern: trigram_index.build_trigram_query(rule.pattern) for rule in rules
    }
    indexed_queries = {
        pattern: query
        for pattern, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }
    if postings is None:
        postings = trigram_index.build_trigram_postings(docs)
    # Materialize so the size is known: a small candidate set is joined without shuffling the texts.
    candidates = materialize(
        trigram_index.find_candidate_texts(postings, indexed_queries)
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), trigram_index.text_key("text").alias("text_key")
    )
    text = F.col("row.text")

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        has_match = text.rlike(rule.pattern)
        if rule.pattern in indexed_queries:
            is_candidate = F.array_contains("candidate_for", rule.pattern).eqNullSafe(
                True
            )
            has_match = is_candidate & has_match
        return F.when(has_match, _find_rule_spans(text, rule_index, rule)).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    spans_by_rule = F.array(
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
    )
    spans = F.sort_array(F.flatten(spans_by_rule.cast(f"array<{_SPANS_TYPE}>")))
    passthrough_columns = (
        F.col("row")[name].alias(name) for name in docs.drop("spans").columns
    )
    return lookup_join(keyed_docs, candidates, "text_key").select(
        *passthrough_columns, spans.alias("spans")
    )


def redacted(
    text: ColumnLike, spans: ColumnLike, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each secret with a placeholder, merging overlapping or adjacent secrets.

    The key name in `token = ...` is preserved. Null text and text without spans are unchanged.
    """
    text, spans = as_column(text), as_column(spans)
    secrets = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span.secret_start.alias("start"), span.end)
        )
    ).cast("array<struct<start:int,end:int>>")
    gaps = F.arrays_zip(
        F.array_prepend(prefix_scan(secrets["end"], F.greatest), 0).alias("start"),
        F.array_append(secrets["start"], F.length(text) + 1).alias("end"),
    )
    retained_gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap.start < gap.end))

    # UTF-32 is fixed-width, so each gap can be sliced without scanning the preceding text.
    def join_gaps(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                utf32_bytes, 4 * gap.start + 1, 4 * (gap.end - gap.start)
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

        return F.array_join(F.transform(retained_gaps, extract_gap), placeholder)

    redacted_text = evaluate_once(F.encode(text, "UTF-32"), join_gaps)
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def _find_rule_spans(text: Column, rule_index: int, rule: Rule) -> Column:
    """Return one rule's spans. End offsets are the cumulative sums of gap and match lengths."""

    def get_group_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), F.length
        )

    gap_lengths = F.transform(F.split(text, rule.pattern), F.length)
    matches = F.arrays_zip(
        prefix_scan(
            F.zip_with(gap_lengths, get_group_lengths(0), operator.add), operator.add
        ).alias("end"),
        get_group_lengths(0).alias("whole"),
        get_group_lengths(rule.secret_group).alias("secret"),
    )
    return F.transform(
        F.filter(matches, lambda match: match.secret >= rule.min_length),
        lambda match: F.struct(
            match.end - match.whole,
            F.lit(rule_index),
            F.lit(rule.kind),
            match.end,
            match.end - match.secret,
        ),
    ).cast(_SPANS_TYPE)
