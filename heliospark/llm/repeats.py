"""Exact substring deduplication using the suffix order from a prefix-free parse.

1. Parse each distinct text into phrases and count phrase occurrences across the corpus.
2. Sort the parse suffixes in Spark, truncated to the repeat length. Suffixes that start with a
   unique phrase cannot be part of a repeat and are skipped.
3. Combine each block of that suffix array with the suffix array of its phrases to get the corpus
   suffix order, in which equal substrings are adjacent (see `prefix_free`).
4. Use a group-by to resolve the few substrings that may have duplicates in another block.

This avoids skew: even a passage shared by a third of the corpus is split across as many blocks as
needed. Hashes are only used to prune candidates; every repeat is verified by byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliospark.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    unpack,
)
from heliospark.llm.columns import null_to_empty, text_digest
from heliospark.llm.prefix_free import (
    FINDINGS_SCHEMA,
    SUFFIXES_SCHEMA,
    PrefixFreeParser,
    merge_spans,
)
from heliospark.llm.shared_keys import deduplicate_texts, find_shared_keys
from heliospark.llm.working_tables import working_tables
from heliospark.operators.frames import union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.storage.scratch import materialize

REPEAT_BYTES = 200
BLOCK_ROWS = 4096

_SPAN_COLUMNS = ("text_id", "start", "end")
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)
_BATCH_BYTES = 4 * 2**20


def remove_repeats(
    docs: DataFrame, repeat_bytes: int = REPEAT_BYTES, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Remove every byte covered by a substring of length `repeat_bytes` that occurs more than once.

    Texts are processed in full as UTF-8. Occurrences may be in the same text and may overlap, but
    never span two texts. All occurrences are removed, so duplicate texts and rows become empty
    unless they are shorter than `repeat_bytes`. Null text is treated as empty.

    Returns one row per input row, regardless of its id: `doc_id`, `n_bytes`, the merged `removed`
    spans (end exclusive) and the `kept` bytes, which may begin or end mid-character. Other columns
    are ignored.

    Args:
        block_rows: Number of parse suffixes a task processes at a time. Does not affect the result.
    """
    spans = _find_repeated_spans(docs, PrefixFreeParser(repeat_bytes), block_rows)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").alias("text"),
        text_digest("text").alias("digest"),
    )
    return (
        lookup_join(keyed_docs, spans, "digest")
        .drop("digest")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_repeated_spans(
    docs: DataFrame, parser: PrefixFreeParser, block_rows: int
) -> DataFrame:
    """Return the `digest` and repeated `spans` of each text with repeats. Spans may overlap."""
    with working_tables(docs.sparkSession) as store:
        texts = store(
            deduplicate_texts(docs.where(F.octet_length("text") >= parser.window))
        )
        phrases = find_shared_keys(
            texts, parser.phrase_keys, bytes_per_key=parser.gap / 2
        )
        suffixes = store(
            texts.join(store(phrases.where(F.size("shared") > 0)), "text_id")
            .select("text_id", "text", "shared")
            .mapInArrow(parser.parse_suffixes, from_arrow_schema(SUFFIXES_SCHEMA))
        )
        find_repeats = partial(parser.repeated_windows, block_rows=block_rows)
        findings = store(
            suffixes.dropna(subset="suffix")
            .repartitionByRange("suffix", "lead", "text_id")
            .sortWithinPartitions("suffix")
            .mapInArrow(find_repeats, from_arrow_schema(FINDINGS_SCHEMA))
        )
        repeated_spans = union_by_name(
            [
                suffixes.where(F.isnull("suffix")).select(*_SPAN_COLUMNS),
                findings.where(F.isnull("window")).select(*_SPAN_COLUMNS),
                _find_cross_block_repeats(findings),
            ]
        )
        return materialize(_group_spans_by_text(texts, repeated_spans))


def _find_cross_block_repeats(findings: DataFrame) -> DataFrame:
    """Return the spans of windows emitted by multiple blocks. Each block emits a window only once."""
    candidate_span = F.when(F.isnotnull("text_id"), F.struct(*_SPAN_COLUMNS))
    return (
        findings.dropna(subset="window")
        .groupBy("window")
        .agg(
            F.count("*").alias("blocks"), F.collect_list(candidate_span).alias("spans")
        )
        .where(F.col("blocks") > 1)
        .select(F.inline("spans"))
    )


def _group_spans_by_text(texts: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    spans_by_text = repeated_spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    full_text_span = F.array(
        F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("end"))
    )
    spans = F.when(F.col("copies") > 1, full_text_span).otherwise(F.col("spans"))
    return (
        texts.join(spans_by_text, "text_id", "left")
        .select("digest", spans.alias("spans"))
        .dropna()
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = unpack(batch["text"], np.uint8)
        spans = batch["spans"].flatten()
        row_indices = lengths_to_segment_ids(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        ).astype(np.int64)
        starts, ends = merge_spans(
            (row_indices << 32) + spans.field("start").to_numpy(),
            (row_indices << 32) + spans.field("end").to_numpy(),
        )
        row_indices = starts >> 32
        starts = starts % 2**32
        ends = ends % 2**32
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))

        boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), removed_spans
                ),
                "kept": pack(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
