"""Tests for the graph operators against a reference breadth-first search."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliospark.operators import graph, graph_blocks
from tests.support import collect_sorted_rows

NAMES = st.sampled_from([*"abcdefghijklmnop", "", "～", "😀"])
EDGES = st.lists(st.tuples(NAMES, NAMES), min_size=1, max_size=25)


def search(edges, origins):
    """Map each reachable node to (hops, nearest origin) by BFS, using the smallest origin on ties."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    labels = {origin: (0, origin) for origin in origins}
    queue = sorted(origins)
    for node in queue:
        for neighbour in neighbours[node] - labels.keys():
            labels[neighbour] = (labels[node][0] + 1, labels[node][1])
            queue.append(neighbour)
    return labels


def assert_components(roots, edges):
    components = defaultdict(set)
    for node, root in roots:
        components[root].add(node)
    assert sorted(node for node, _ in roots) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == search(edges, [root]).keys() for root, nodes in components.items()
    )


def make_edge_table(edges):
    return pa.table(list(zip(*edges)), names=["source", "target"])


def symmetrize_edges(edges):
    return edges + [(target, source) for source, target in edges]


@settings(deadline=None, database=None)
@given(EDGES)
def test_local_roots_finds_connected_components_in_block(edges):
    arcs = make_edge_table(symmetrize_edges(edges))
    for endpoint in ("source", "target"):
        arcs = arcs.append_column(
            f"{endpoint}_rank", [[hash(node) for node in arcs[endpoint].to_pylist()]]
        )
    roots = graph_blocks.local_roots(arcs).to_pydict()
    assert_components(list(zip(roots["node"], roots["root"])), edges)


@settings(deadline=None, database=None)
@given(EDGES, st.sets(NAMES, max_size=3))
def test_origin_labels_propagate_within_block(edges, origins):
    arcs = make_edge_table(symmetrize_edges(edges))
    source_origins = [
        node if node in origins else None for node in arcs["source"].to_pylist()
    ]
    arcs = arcs.append_column("origin", pa.array(source_origins, pa.string()))
    arcs = arcs.append_column(
        "hops", pa.array([None if o is None else 0 for o in source_origins], "int32")
    )
    arcs = arcs.append_column("length", [[1] * len(source_origins)])
    propagated_rows = graph_blocks.spread_origins(arcs).to_pylist()
    assert {row["node"]: (row["hops"], row["origin"]) for row in propagated_rows} == {
        node: label
        for node, label in search(edges, origins).items()
        if node not in origins
    }


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chain_hub_and_cycle_across_blocks(spark):
    chain = [f"chain{i}" for i in Random(0).sample(range(1500), 1500)]
    edges = [
        *pairwise(chain),
        *(("hub", f"spoke{i}") for i in range(800)),
        *pairwise("abca"),
        ("a", "b"),
        ("loop", "loop"),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(make_edge_table(edges)), block_arcs=100
    )
    assert_components(collect_sorted_rows(components_df), edges)


def collect_nearest_origins(spark, edges, origins, **options):
    input_dfs = map(
        spark.createDataFrame, (make_edge_table(edges), pa.table({"node": origins}))
    )
    labels_df = graph.find_nearest_origins(*input_dfs, **options)
    return {node: (hops, origin) for node, hops, origin in labels_df.collect()}


@pytest.mark.usefixtures("as_if_large")
def test_nearest_origins_match_bfs_across_partitions(spark):
    rng = Random(1)
    edges = [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(170)]
    origins = [f"n{i}" for i in range(0, 130, 9)]
    assert collect_nearest_origins(spark, edges, origins, block_arcs=20) == search(
        edges, origins
    )


def test_nearest_origins_have_no_depth_limit(spark):
    chain = [f"n{i:04d}" for i in range(2001)]
    edges = list(pairwise(chain))
    origins = [chain[0], chain[-1]]
    labels = collect_nearest_origins(spark, edges, origins)
    assert labels["n1000"] == (1000, "n0000")
    assert labels == search(edges, origins)


@pytest.mark.usefixtures("as_if_large")
def test_chain_with_random_node_ids_converges_in_logarithmic_passes(spark):
    chain = [f"n{i}" for i in Random(2).sample(range(3000), 3000)]
    edges = [*pairwise(chain), *pairwise("abcd"), *pairwise("xyz")]
    origins = [chain[0], "a"]
    with patch.object(
        graph, "_spread_pass", wraps=graph._spread_pass
    ) as spread_pass_spy:
        assert collect_nearest_origins(spark, edges, origins, block_arcs=100) == search(
            edges, origins
        )
    assert spread_pass_spy.call_count <= 2 * math.log2(len(chain))
