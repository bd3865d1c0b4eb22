"""Per-task steps of the Jaccard join: shingling texts and comparing sets in two bounded cells."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heliospark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    mix_hash64,
)

_DENSE_CELLS = 2**22


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ].tolist()
    encoded = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]

    # `ngram_hashes[n - 1][i]` is the hash of the n-gram starting at word i.
    ngram_hashes = [word_hashes]
    for shift in range(1, shingle_words):
        ngram_hashes.append(mix_hash64(ngram_hashes[-1][:-1]) + word_hashes[shift:])

    sets = []
    for start, end in zip(offsets, offsets[1:]):
        width = max(min(end - start, shingle_words), 1)
        hashes = np.sort(ngram_hashes[width - 1][start : end - width + 1])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find all links between a tile's two cells, or within the cell if both are the same.

    Returns one row per linked text with `links`, the number of linked documents, and `root`, the
    representative of its connected component within the tile. Individual pairs are never emitted.
    """
    columns = {
        name: tile[name].to_numpy() for name in tile.column_names if name != "shared"
    }
    shared = tile["shared"].combine_chunks()
    tokens = shared.flatten().to_numpy()
    lengths = shared.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    sizes = columns["size"]
    left = np.flatnonzero(columns["cell"] == columns["low_cell"])
    right = np.flatnonzero(columns["cell"] == columns["high_cell"])

    # Filter group pairs, using each group's first member as its representative.
    (left_reps, left_group), (right_reps, right_group) = (
        _index_groups(columns["group"], side) for side in (left, right)
    )
    group_mask = (
        _count_overlaps(tokens, starts, columns["prefix_length"], left_reps, right_reps)
        > 0
    )
    group_mask &= _is_similar(
        np.minimum.outer(lengths[left_reps], lengths[right_reps]),
        sizes[left_reps],
        sizes[right_reps],
        threshold,
    )

    # Expand the remaining group pairs into candidate text pairs and verify them.
    candidates = group_mask[np.ix_(left_group, right_group)]
    if columns["low_cell"][0] == columns["high_cell"][0]:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    left, right, candidates = (
        left[row_mask],
        right[col_mask],
        candidates[np.ix_(row_mask, col_mask)],
    )
    overlaps = _count_overlaps(tokens, starts, lengths, left, right)
    i, j = np.nonzero(
        candidates & _is_similar(overlaps, sizes[left], sizes[right], threshold)
    )

    sources = np.concatenate([left[i], right[j]])
    targets = np.concatenate([right[j], left[i]])
    link_counts = np.zeros(len(sizes), dtype=np.int64)
    np.add.at(link_counts, sources, columns["copies"][targets])
    text_ids = columns["text_id"]
    roots = _find_component_roots(len(sizes), sources, targets)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "text_id": text_ids[linked],
            "root": text_ids[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _index_groups(
    group_ids: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first member of each group and the group index of each member."""
    _, first_indices, group_indices = np.unique(
        group_ids[members], return_index=True, return_inverse=True
    )
    return members[first_indices], group_indices


def _is_similar(
    overlaps: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    union_sizes = np.add.outer(left_sizes, right_sizes) - overlaps
    return (
        overlaps.astype(np.int64) * threshold.denominator
        >= union_sizes * threshold.numerator
    )


def _count_overlaps(
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count common tokens for each left/right pair, using the first `lengths` tokens of each set.

    Sets are encoded as binary matrix rows over the tokens present on both sides. The matrix is
    built one block of columns at a time to bound memory use.
    """
    overlaps = np.zeros((len(left), len(right)), dtype=np.int64)
    if not overlaps.size:
        return overlaps
    set_indices = np.concatenate([left, right])
    values = tokens[concat_ranges(starts[set_indices], lengths[set_indices])]
    order = np.argsort(values)
    rows = lengths_to_segment_ids(lengths[set_indices])[order]
    run_starts, counts = find_runs(values[order])
    left_counts = np.add.reduceat(rows < len(left), run_starts, dtype=np.int64)
    is_shared = (left_counts > 0) & (left_counts < counts)
    rows = rows[np.repeat(is_shared, counts)]
    columns = lengths_to_segment_ids(counts[is_shared])

    width = max(min(_DENSE_CELLS // len(set_indices), np.count_nonzero(is_shared)), 1)
    for start, count in zip(*find_runs(columns // width)):
        block = np.zeros((len(set_indices), width), dtype=np.float32)
        block[rows[start : start + count], columns[start : start + count] % width] = 1
        overlaps += (block[: len(left)] @ block[len(left) :].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, roots[sources], roots[targets])
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
