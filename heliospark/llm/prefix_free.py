"""Prefix-free parsing and the corpus suffix ordering derived from it.

A trigger is a substring whose minimum rolling hash is at its first or last position. This
condition depends only on the substring's own bytes and bounds the distance between triggers in any
text. A phrase runs from the start of one trigger to the end of the next. Since a phrase has no
interior trigger, no phrase suffix is a prefix of another. Corpus suffixes can therefore be ordered
by their phrase suffixes, with ties broken by the parse suffixes that follow (Boucher et al.,
"Prefix-free parsing for building big BWTs", 2019).

This module implements the per-task steps of `repeats`. A window is a substring of the minimum
repeat length; phrases are short enough that every window contains a complete phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from heliospark.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    mix_hash64,
    unpack,
)

# A row with a `suffix` holds the bytes of a parse suffix starting at byte offset `start` of a text.
# `lead` is the preceding phrase without its first byte and closing trigger. Rows with a null
# `text_id` exist only for other rows to match against. A row with an `end` is a confirmed repeat.
SUFFIXES_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "lead": pa.binary(),
        "suffix": pa.binary(),
    }
)

# Repeated spans. A row with a `window` is a repeat only if another row has the same window.
FINDINGS_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "window": pa.binary(),
    }
)

_HASHED_BYTES = 8
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for detecting repeats of `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if self.gap < 2:
            raise ValueError("repeats must be at least 13 bytes long")

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive triggers, in bytes."""
        return (self.window - _HASHED_BYTES + 1) // 3

    @property
    def trigger(self) -> int:
        """Trigger length in bytes."""
        return self.gap + _HASHED_BYTES

    def phrase_keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated phrase hashes of all texts and the phrase count per text."""
        keys, text_indices, _, _ = self._phrases(*unpack(texts, np.uint8))
        return keys, np.bincount(text_indices, minlength=len(texts))

    def parse_suffixes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the parse suffixes that may repeat, given texts and their `shared` phrases.

        Duplicates within a batch are confirmed repeats, so only one copy is emitted for sorting.
        """
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            data, offsets = unpack(batch["text"], np.uint8)
            text_indices, lead_starts, starts, ends = self._extents(
                data, offsets, batch["shared"]
            )
            text, pair_to_id = data.tobytes(), defaultdict(lambda: len(pair_to_id))
            pairs = (
                (text[a:b], text[b:c]) for a, b, c in zip(lead_starts, starts, ends)
            )
            pair_ids = np.fromiter(map(pair_to_id.__getitem__, pairs), np.int64)
            _, first_indices, counts = np.unique(
                pair_ids, return_index=True, return_counts=True
            )

            text_ids = batch["text_id"].to_numpy()[text_indices]
            text_offsets = offsets[text_indices]
            yield _build_record_batch(
                SUFFIXES_SCHEMA,
                text_id=pa.array(text_ids[first_indices], mask=counts > 1),
                start=(starts - text_offsets)[first_indices],
                lead=[lead for lead, _ in pair_to_id],
                suffix=[suffix for _, suffix in pair_to_id],
            )
            is_repeated = counts[pair_ids] > 1
            yield _build_span_batch(
                SUFFIXES_SCHEMA,
                text_ids[is_repeated],
                (lead_starts - text_offsets)[is_repeated],
                (ends - text_offsets)[is_repeated],
            )

    def repeated_windows(
        self, batches: Batches, block_rows: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by duplicate windows in a partition of the parse suffix array."""
        for batch in batches:
            for offset in range(0, len(batch), block_rows):
                yield from self._compare_neighbours(batch.slice(offset, block_rows))

    def corpus_order(
        self, block: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows that extend into a block of sorted parse suffixes.

        Returns, for each window in lexicographic order: its row index in the block, its backward
        offset from the start of that row's suffix, and the rank of its phrase suffix.
        """
        closing_triggers = pc.binary_slice(block["suffix"], 0, self.trigger)
        phrases = pc.binary_join_element_wise(
            block["lead"], closing_triggers, b""
        ).dictionary_encode()
        suffix_ranks, rank_offsets = self._rank_phrase_suffixes(phrases.dictionary)

        min_lookbacks = self.window - pc.binary_length(block["suffix"]).to_numpy()
        counts = pc.binary_length(block["lead"]).to_numpy() - min_lookbacks + 1
        rows = lengths_to_segment_ids(counts)
        lookbacks = concat_ranges(min_lookbacks, counts)
        ranks = suffix_ranks[rank_offsets[phrases.indices.to_numpy()[rows]] + lookbacks]
        order = np.argsort(ranks * len(block) + rows)
        return rows[order], lookbacks[order], ranks[order]

    def _phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the hash, text index, start and end of each phrase bounded by two triggers."""
        padded = np.concatenate([data, np.zeros(self.trigger, dtype=np.uint8)])
        # Reading eight bytes as one integer gives their base-256 polynomial rolling hash.
        rolling_hashes = np.ndarray(len(data) + self.gap, "<u8", padded, strides=1)
        hashes = mix_hash64(rolling_hashes)
        rolling_min = hashes32 = hashes.astype(np.uint32)
        width = 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        triggers = np.flatnonzero(
            (rolling_min == hashes32[: len(data)])
            | (rolling_min == hashes32[self.gap :])
        )

        starts = triggers[:-1]
        ends = triggers[1:] + self.trigger
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        prefix_sums = np.cumsum(hashes, out=hashes)
        return (
            mix_hash64(prefix_sums[ends - _HASHED_BYTES] - prefix_sums[starts]),
            text_indices,
            starts,
            ends,
        )

    def _extents(
        self, data: np.ndarray, offsets: np.ndarray, shared_keys: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, lead start, start and suffix end of each candidate phrase.

        A window containing a unique phrase cannot repeat, so suffixes are truncated just before
        the end of such a phrase.
        """
        keys, text_indices, starts, ends = self._phrases(data, offsets)
        is_shared = np.isin(keys.view(np.int64), shared_keys.flatten().to_numpy())
        end_limits = np.where(is_shared, offsets[text_indices + 1], ends - 1)
        ends = np.minimum(
            np.minimum.accumulate(end_limits[::-1])[::-1], starts + self.window
        )
        lead_starts = offsets[text_indices]
        lead_starts[1:] = np.maximum(lead_starts[1:], starts[:-1] + 1)
        fits_window = ends - lead_starts >= self.window
        return (
            text_indices[fits_window],
            lead_starts[fits_window],
            starts[fits_window],
            ends[fits_window],
        )

    def _rank_phrase_suffixes(
        self, dictionary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary's inverse suffix array as dense ranks, and per-phrase offsets.

        Each phrase's suffixes start at its offset and are listed from the closing trigger backwards.
        """
        max_length = self.gap + self.trigger
        matrix, lengths = _to_padded_matrix(dictionary, self.gap + max_length)
        counts = lengths - self.trigger + 1
        phrase_ids = lengths_to_segment_ids(counts)
        starts = counts[phrase_ids] - 1 - concat_ranges(0, counts)
        suffixes = sliding_window_view(matrix, max_length, axis=1)[phrase_ids, starts]
        buffers = [None, pa.py_buffer(np.ascontiguousarray(suffixes))]
        ranks = pc.rank(
            pa.Array.from_buffers(pa.binary(max_length), len(phrase_ids), buffers),
            tiebreaker="dense",
        )
        return ranks.to_numpy().astype(np.int64), lengths_to_offsets(counts)

    def _compare_neighbours(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, lookbacks, ranks = self.corpus_order(block)

        # Two windows are equal if their phrase suffixes match and their parse suffixes fall in one
        # suffix array interval whose longest common prefix (LCP) covers the remaining bytes.
        matrix, lengths = _to_padded_matrix(block["suffix"], self.window + 1)
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        lcp = np.concatenate([[self.window], mismatches.argmax(axis=1)])
        intervals = np.cumsum(lcp < self.window - np.arange(self.gap)[:, None], axis=1)
        interval_ids = intervals[lookbacks, rows]
        run_starts, counts = find_runs(ranks * len(block) + interval_ids)

        text_ids = block["text_id"].fill_null(-1).to_numpy()[rows]
        starts = block["start"].to_numpy()[rows] - lookbacks
        is_repeated = np.repeat(counts > 1, counts) & (text_ids >= 0)
        yield _build_span_batch(
            FINDINGS_SCHEMA,
            text_ids[is_repeated],
            starts[is_repeated],
            starts[is_repeated] + self.window,
        )

        # The first and last intervals may cross block boundaries, so emit their windows to match later.
        is_boundary = (interval_ids[run_starts] == 0) | (
            interval_ids[run_starts] == intervals[lookbacks[run_starts], -1]
        )
        run_starts, counts = run_starts[is_boundary], counts[is_boundary]
        leads, suffixes = (
            block.select(["lead", "suffix"]).take(rows[run_starts]).to_pydict().values()
        )
        yield _build_record_batch(
            FINDINGS_SCHEMA,
            text_id=pa.array(
                text_ids[run_starts], mask=(counts > 1) | (text_ids[run_starts] < 0)
            ),
            start=starts[run_starts],
            end=starts[run_starts] + self.window,
            window=[
                lead[len(lead) - lookback :] + suffix[: self.window - lookback]
                for lead, suffix, lookback in zip(
                    leads, suffixes, lookbacks[run_starts].tolist()
                )
            ],
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap_indices = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gap_indices + 1]), np.append(
        ends[gap_indices], ends[-1:]
    )


def _build_span_batch(
    schema: pa.Schema, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch of spans, merged within each text."""
    unique_ids, text_indices = np.unique(text_ids, return_inverse=True)
    starts, ends = merge_spans(
        (text_indices << 32) + starts, (text_indices << 32) + ends
    )
    return _build_record_batch(
        schema, text_id=unique_ids[starts >> 32], start=starts % 2**32, end=ends % 2**32
    )


def _build_record_batch(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["start"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}
    ).cast(schema)


def _to_padded_matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one byte string per row, and the string lengths."""
    data, offsets = unpack(strings, np.uint8)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(strings), width), dtype=np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix, lengths
