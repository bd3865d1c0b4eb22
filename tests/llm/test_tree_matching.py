"""Tests for tree matching, compared with a reference dynamic programming implementation."""

import random

from heliospark.llm.tree_matching import match_trees


def max_matching_size(left, right):
    if left[0] != right[0]:
        return 0
    row = [0] * len(right)
    for left_child in left[1:]:
        prev_row, row = row, [0]
        for column, right_child in enumerate(right[1:]):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + max_matching_size(left_child, right_child),
                )
            )
    return 1 + row[-1]


def random_tree(rng, label, widths):
    num_children = rng.randint(0, widths[0]) if widths else 0
    return (
        label,
        *(random_tree(rng, rng.choice("abc"), widths[1:]) for _ in range(num_children)),
    )


def test_matching_is_optimal_for_narrow_and_wide_trees():
    rng = random.Random(1)
    for widths in [(5, 2, 2)] * 300 + [(200, 3)] * 10:
        left, right = (random_tree(rng, "body", widths) for _ in range(2))
        match = match_trees(left, right)
        assert match.pairs == max_matching_size(left, right)
        index_pairs = sorted((i, j) for i, j, _ in match.children)
        assert all(left[i + 1][0] == right[j + 1][0] for i, j in index_pairs)
        assert all(
            a < c and b < d for (a, b), (c, d) in zip(index_pairs, index_pairs[1:])
        )
