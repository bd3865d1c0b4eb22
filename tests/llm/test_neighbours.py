"""Tests for nearest neighbour search against a brute-force NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from heliospark.llm.centroids import CentroidGraph
from heliospark.llm.neighbours import build_index, exact_search, compute_recall, search
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def test_recall_is_high_with_one_third_duplicate_vectors(spark):
    vectors = (
        np.random.default_rng(5)
        .normal(size=(3000, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), "lists list score"
    )
    queries = embeddings.filter("vec_id % 50 = 0")
    distances_by_query = {
        n: np.linalg.norm(vectors - vectors[n], axis=1) for n in range(0, 3000, 50)
    }
    ground_truth = [
        (query_id, rank, vec_id)
        for query_id, distances in distances_by_query.items()
        for rank, vec_id in enumerate(
            [n for n in distances.argsort(stable=True) if n != query_id][:10], 1
        )
    ]

    index = build_index(embeddings, list_rows=40)
    assert index.list_sizes.sum() == 3000
    assert index.postings.filter("size(lists) > 1").count() > 100
    exact_df = exact_search(index, queries)
    approx_df = search(index, queries, tile_rows=15)
    assert collect_sorted_rows(exact_df, "query_id", "rank", "vec_id") == ground_truth

    approx_rows = collect_sorted_rows(approx_df)
    hits = {(row[0], row[2]) for row in approx_rows} & {
        (row[0], row[2]) for row in ground_truth
    }
    assert compute_recall(approx_df, exact_df) == pytest.approx(
        len(hits) / len(ground_truth)
    )
    assert len(hits) >= 0.9 * len(ground_truth)
    assert [row[:2] for row in approx_rows] == [row[:2] for row in ground_truth]
    assert approx_rows == sorted(approx_rows, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        math.isclose(score, distances_by_query[query_id][n])
        for query_id, _, n, score in approx_rows
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 3]),
        (2, [1, -3]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [5, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    embeddings = table(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])],
    )
    result_df = search(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 0),
        (0, 2, 1, 3),
        (0, 3, 2, 3),
        (0, 4, 4, 5),
    ]


def test_breaks_ties_by_lowest_id_and_excludes_self_matches(spark):
    embeddings = table(
        spark, EMBEDDINGS_SCHEMA, [*((n, [1, 0]) for n in range(500)), (500, [1, 2])]
    )
    result_df = search(
        build_index(embeddings), embeddings.filter("vec_id IN (0, 1, 499, 500)"), k=2
    )
    nearest_ids = {0: (1, 2), 1: (0, 2), 499: (0, 1), 500: (0, 1)}
    expected = [
        (query_id, vec_id) for query_id, ids in nearest_ids.items() for vec_id in ids
    ]
    assert collect_sorted_rows(result_df, "query_id", "vec_id") == expected


def test_empty_index_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert (
        search(
            build_index(empty_df), table(spark, EMBEDDINGS_SCHEMA, [(1, [1])])
        ).collect()
        == []
    )


def test_posting_lists_are_balanced_and_graph_search_finds_centroids_in_range():
    points = np.random.default_rng(1).normal(size=(8000, 8))
    graph = CentroidGraph.fit(points, 400)
    list_sizes = np.bincount([list_ids[0] for list_ids in graph.assign(points, 1, 1.0)])
    assert len(list_sizes) == 400 and list_sizes.max() <= 2 * list_sizes.mean()
    for query in points[:50]:
        distances = graph.distances(query)
        in_range = np.flatnonzero(distances <= 1.5 * distances.min())
        assert sorted(graph.search(query, 1.5)) == in_range.tolist()
