"""Simple tree matching (Yang, 1991): maximize same-label node pairs, preserving parents and order.

Child lists are matched in full, regardless of length. Common prefixes and suffixes are paired
directly, and subtrees are compared once per pair of distinct shapes with the same label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

# A node's label, followed by the shapes of its children.
Shape = tuple

_ScoreFunction = Callable[[int, np.ndarray], np.ndarray]


class Match(NamedTuple):
    """The number of matched node pairs and the indices of the matched children in each tree."""

    pairs: int
    children: list[tuple[int, int, Match]]


def match_trees(left: Shape, right: Shape) -> Match:
    """Return a maximum matching of two trees, assuming their roots match."""
    left_children = left[1:]
    right_children = right[1:]
    prefix_length = _common_prefix_length(left_children, right_children)
    suffix_length = _common_prefix_length(
        left_children[prefix_length:][::-1], right_children[prefix_length:][::-1]
    )
    left_end = len(left_children) - suffix_length
    right_end = len(right_children) - suffix_length
    equal_pairs = [(n, n) for n in range(prefix_length)] + [
        (left_end + n, right_end + n) for n in range(suffix_length)
    ]
    child_matches = [
        (i, j, match_trees(left_children[i], right_children[j])) for i, j in equal_pairs
    ]
    if prefix_length < min(left_end, right_end):
        middle_matches = _match_sequences(
            left_children[prefix_length:left_end],
            right_children[prefix_length:right_end],
        )
        child_matches += [
            (prefix_length + i, prefix_length + j, match)
            for i, j, match in middle_matches
        ]
    return Match(1 + sum(match.pairs for _, _, match in child_matches), child_matches)


def _common_prefix_length(
    left_shapes: Sequence[Shape], right_shapes: Sequence[Shape]
) -> int:
    return sum(takewhile(bool, map(eq, left_shapes, right_shapes)))


def _match_sequences(
    left_shapes: Sequence[Shape], right_shapes: Sequence[Shape]
) -> list[tuple[int, int, Match]]:
    shape_to_id = {
        shape: shape_id for shape_id, shape in enumerate(dict.fromkeys(right_shapes))
    }
    shapes_by_label: dict[str, list[tuple[int, Shape]]] = {}
    for shape, shape_id in shape_to_id.items():
        shapes_by_label.setdefault(shape[0], []).append((shape_id, shape))
    matches_by_shape = {
        left: {
            shape_id: match_trees(left, right)
            for shape_id, right in shapes_by_label.get(left[0], [])
        }
        for left in dict.fromkeys(left_shapes)
    }
    matches = [matches_by_shape[left] for left in left_shapes]
    column_shape_ids = np.array([shape_to_id[right] for right in right_shapes])

    def score_row(row: int, columns: np.ndarray) -> np.ndarray:
        scores_by_shape = np.zeros(len(shape_to_id), np.int32)
        for shape_id, match in matches[row].items():
            scores_by_shape[shape_id] = match.pairs
        return scores_by_shape[column_shape_ids[columns]]

    left_labels = {left[0] for left in left_shapes}
    rows = [row for row, candidates in enumerate(matches) if candidates]
    columns = np.flatnonzero([right[0] in left_labels for right in right_shapes])
    return [
        (i, j, matches[i][column_shape_ids[j]])
        for i, j in _hirschberg_align(rows, columns, score_row)
    ]


def _hirschberg_align(
    rows: list[int], columns: np.ndarray, score_fn: _ScoreFunction
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a maximum-score alignment in linear space (Hirschberg, 1975)."""
    if not rows or not len(columns):
        return
    if len(rows) == 1:
        if (row_scores := score_fn(rows[0], columns)).any():
            yield rows[0], int(columns[row_scores.argmax()])
        return
    upper = rows[: len(rows) // 2]
    lower = rows[len(rows) // 2 :]
    split_scores = _compute_prefix_scores(upper, columns, score_fn)[
        ::-1
    ] + _compute_prefix_scores(lower[::-1], columns[::-1], score_fn)
    # Break ties with the last split point so that earlier rows are matched first.
    split_index = len(columns) - split_scores.argmax()
    yield from _hirschberg_align(upper, columns[:split_index], score_fn)
    yield from _hirschberg_align(lower, columns[split_index:], score_fn)


def _compute_prefix_scores(
    rows: list[int], columns: np.ndarray, score_fn: _ScoreFunction
) -> np.ndarray:
    """Return the best alignment score of `rows` against each prefix of `columns`."""
    scores = np.zeros(len(columns) + 1, np.int32)
    for row in rows:
        candidate_scores = np.maximum(scores[1:], scores[:-1] + score_fn(row, columns))
        np.maximum.accumulate(candidate_scores, out=scores[1:])
    return scores
