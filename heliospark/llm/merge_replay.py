"""Vectorized byte-pair encoding (BPE) merges over a batch of words."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import repeat

import numpy as np

from heliospark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Sentinel for a word separator, a position merged into its left neighbour, or an unranked pair.
_NO_RANK = 2**31 - 1


def build_pair_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a lookup table of mergeable pairs: sorted keys in row 0, merged ranks in row 1."""
    pairs = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(
        [*sorted(pairs), (_NO_RANK << 32 | _NO_RANK, _NO_RANK)], dtype=np.int64
    ).T.copy()


def encode_words(
    words: Sequence[bytes], ranks: Mapping[bytes, int], pair_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words into a flat array of token ids and per-word offsets.

    A word already in the vocabulary is encoded as a single token. Otherwise, the lowest-ranked
    pair is merged repeatedly, leftmost first, until no mergeable pair remains.
    """
    word_ranks = np.fromiter(map(ranks.get, words, repeat(_NO_RANK)), np.int32)
    word_bytes = list(words)
    for word_idx in np.flatnonzero(word_ranks != _NO_RANK).tolist():
        word_bytes[word_idx] = b"\0"
    lengths = np.fromiter(map(len, word_bytes), np.int64) + 1
    boundaries = lengths_to_offsets(lengths)

    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
    tokens = byte_ranks[np.frombuffer(b"\0".join([b"", *word_bytes, b""]), np.uint8)]
    tokens[boundaries] = _NO_RANK
    tokens[boundaries[:-1][word_ranks != _NO_RANK] + 1] = word_ranks[
        word_ranks != _NO_RANK
    ]

    _MergeReplay(tokens, lengths_to_segment_ids(lengths), pair_table).run()
    positions = np.flatnonzero(tokens != _NO_RANK)
    return tokens[positions].astype("<u4"), np.searchsorted(positions, boundaries)


class _MergeReplay:
    """A linked list of tokens with an inverted index from pair rank to positions.

    A pair's position is that of its left token. Index entries are invalidated lazily: when a pair
    changes, its stale entry stays in the index and is later detected via `pair_rank` and skipped.
    """

    def __init__(
        self, tokens: np.ndarray, word_ids: np.ndarray, pair_table: np.ndarray
    ) -> None:
        self.tokens = tokens
        self.word = word_ids
        self.pair_keys, self.ranks = pair_table
        positions = np.arange(len(tokens), dtype=np.int32)
        self.left = positions - 1
        self.right = positions + 1
        self.pair_rank = np.full(len(tokens), _NO_RANK, dtype=np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._enter(positions[:-1])

    def run(self) -> None:
        """Apply all merges in rank order, updating the tokens in place."""
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.pair_rank[positions] == rank])
            if len(positions):
                self._merge(self._due(positions, rank), rank)

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions to merge now, taking every other pair in overlaps such as `aaaa`.

        A merge may create a lower-ranked pair that must be merged first. In that case, later
        positions in the same word are deferred and added back to the index.
        """
        if (self.word[positions[1:]] != self.word[positions[:-1]]).all():
            return positions
        run_ids = lengths_to_offsets(self.right[positions[:-1]] != positions[1:])
        selected = positions[concat_ranges(0, find_runs(run_ids)[1]) % 2 == 0]

        prev_tokens = self.tokens[self.left[selected]]
        next_tokens = self.tokens[self.right[self.right[selected]]]
        prev_tokens[1:][self.left[selected[1:]] == self.right[selected[:-1]]] = rank
        merged = np.full(len(selected), rank)
        cutoffs = selected[
            np.minimum(
                self._rank_of(prev_tokens, merged), self._rank_of(merged, next_tokens)
            )
            < rank
        ]
        if not len(cutoffs):
            return selected
        prev_cutoff = cutoffs[np.maximum(np.searchsorted(cutoffs, positions) - 1, 0)]
        deferred = positions[
            (prev_cutoff < positions) & (self.word[prev_cutoff] == self.word[positions])
        ]
        self._post(rank, deferred)
        return np.setdiff1d(selected, deferred, assume_unique=True)

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self.right[positions]
        successors = self.right[removed]
        self.tokens[positions] = rank
        self.tokens[removed] = self.pair_rank[removed] = _NO_RANK
        self.right[positions], self.left[successors] = successors, positions
        predecessors = self.left[positions]
        unmerged_predecessors = predecessors[1:][predecessors[1:] != positions[:-1]]
        self._enter(
            np.concatenate([positions, predecessors[:1], unmerged_predecessors])
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that currently start at the given positions."""
        ranks = self._rank_of(
            self.tokens[positions], self.tokens[self.right[positions]]
        )
        self.pair_rank[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        if len(order):
            ranks, positions = ranks[order], positions[order]
            starts, counts = find_runs(ranks)
            for rank, start, count in zip(
                ranks[starts].tolist(), starts.tolist(), counts.tolist()
            ):
                self._post(rank, positions[start : start + count])

    def _post(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            self.index[rank] = []
            heapq.heappush(self.pending, rank)
        self.index[rank].append(positions)

    def _rank_of(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        keys = left_tokens.astype(np.int64) << 32 | right_tokens
        indices = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[indices] == keys, self.ranks[indices], _NO_RANK)
