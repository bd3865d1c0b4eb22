"""Executor-side steps of the graph operators, each processing one bounded block of arcs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BlockStep = Callable[[pa.Table], pa.Table]

# Bypassing a node of higher degree would add more shortcut edges than it removes.
BYPASS_DEGREE = 3

_UNREACHED = np.iinfo(np.int64).max


def in_blocks(
    batches: Iterable[pa.RecordBatch], step: BlockStep, block_arcs: int
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to a partition in blocks of about `block_arcs` rows to bound memory usage."""
    block: list[pa.RecordBatch] = []
    num_arcs = 0
    for batch in batches:
        block.append(batch)
        num_arcs += batch.num_rows
        if num_arcs >= block_arcs:
            yield from step(pa.Table.from_batches(block)).to_batches()
            block, num_arcs = [], 0
    if num_arcs:
        yield from step(pa.Table.from_batches(block)).to_batches()


def local_roots(arcs: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node of its connected component within the block."""
    nodes, source, target = _index_nodes(arcs)

    # Reindex the nodes by rank, so that the lowest index in a component is its root.
    rank = np.empty(len(nodes), dtype=np.int64)
    rank[source] = arcs["source_rank"].to_numpy()
    rank[target] = arcs["target_rank"].to_numpy()
    by_rank = np.argsort(rank)
    new_index = np.argsort(by_rank)
    nodes = nodes.take(by_rank)
    source = new_index[source]
    target = new_index[target]

    # Union-find: link each arc's higher endpoint to its lower one, apply path compression, and
    # repeat with the arcs that still connect different roots.
    root = np.arange(len(nodes))
    while source.size:
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[source] != root[target]
        source = root[source[roots_differ]]
        target = root[target[roots_differ]]
    return pa.table({"node": nodes, "root": nodes.take(root)})


def spread_origins(arcs: pa.Table) -> pa.Table:
    """Propagate the `hops` and `origin` labels of source nodes through the block.

    Returns the nodes whose label improved: a nearer origin, or a smaller one at the same distance.
    """
    nodes, source, target = _index_nodes(arcs)
    has_label = pc.is_valid(arcs["origin"])
    labelled_arcs = arcs.filter(has_label)
    origins = pc.unique(labelled_arcs["origin"]).sort()

    # Encode each label as one integer that sorts by hops, then by origin.
    hop_stride = max(len(origins), 1)
    initial_labels = np.full(len(nodes), _UNREACHED)
    initial_labels[source[has_label.to_numpy()]] = (
        labelled_arcs["hops"].to_numpy().astype(np.int64) * hop_stride
        + pc.index_in(labelled_arcs["origin"], origins).to_numpy()
    )

    # CSR adjacency: a node's neighbours are `neighbours[offsets[node] : offsets[node + 1]]`. Each
    # iteration relaxes the outgoing arcs of the nodes whose label just improved.
    by_source = np.argsort(source)
    neighbours = target[by_source]
    lengths = arcs["length"].to_numpy().astype(np.int64)[by_source]
    offsets = np.searchsorted(source[by_source], np.arange(len(nodes) + 1))
    labels = initial_labels.copy()
    frontier = np.flatnonzero(initial_labels != _UNREACHED)
    while frontier.size:
        degree = offsets[frontier + 1] - offsets[frontier]
        shift = np.repeat(offsets[frontier + 1] - degree.cumsum(), degree)
        arc_indices = shift + np.arange(shift.size)
        reached = neighbours[arc_indices]
        candidates = (
            np.repeat(labels[frontier], degree) + lengths[arc_indices] * hop_stride
        )
        frontier = np.unique(reached[candidates < labels[reached]])
        np.minimum.at(labels, reached, candidates)

    improved = np.flatnonzero(labels < initial_labels)
    hops, origin = np.divmod(labels[improved], hop_stride)
    return pa.table(
        {
            "node": nodes.take(improved),
            "hops": hops.astype(np.int32),
            "origin": origins.take(origin),
        }
    )


def spread_and_bypass(arcs: pa.Table) -> pa.Table:
    """Propagate origin labels through a block of arcs and bypass eligible low-degree nodes.

    Each edge is stored as two arcs, one flagged `is_owned`. A node is removable if this block owns
    all its `degree` edges, since no other block can then remove a neighbour or add to its edges.

    Returns the improved labels; the remaining owned edges, from `source` to `node`; and the
    incoming arcs of each bypassed `node` at removal time, tagged with this `block` ID.
    """
    nodes, source, target = _index_nodes(arcs)
    is_owned = arcs["is_owned"].to_numpy()
    edges = np.column_stack([source, target, arcs["length"].to_numpy()])[is_owned]
    degree = np.zeros(len(nodes), dtype=np.int64)
    degree[source] = arcs["degree"].to_numpy()
    is_removable = np.bincount(edges[:, :2].ravel(), minlength=len(nodes)) == degree

    def to_edge_table(rows: np.ndarray) -> pa.Table:
        endpoints = {"source": nodes.take(rows[:, 0]), "node": nodes.take(rows[:, 1])}
        return pa.table(endpoints | {"length": rows[:, 2]})

    remaining, bypassed = map(
        to_edge_table, _bypass_low_degree_nodes(edges, is_removable)
    )
    block_id = pa.repeat(
        repr((arcs["source"][0].as_py(), arcs["target"][0].as_py())), len(bypassed)
    )
    results = [
        spread_origins(arcs),
        remaining,
        bypassed.append_column("block", block_id),
    ]
    return pa.concat_tables(results, promote_options="default")


def _bypass_low_degree_nodes(
    edges: np.ndarray, is_removable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace low-degree nodes with shortcut edges between their neighbours.

    Edges are (source, target, length) rows. Each iteration removes an independent set of nodes.
    """
    rng = np.random.default_rng(0)
    bypassed = [edges[:0]]
    while True:
        arcs = np.concatenate([edges, edges[:, [1, 0, 2]]])
        degree = np.bincount(arcs[:, 1], minlength=len(is_removable))
        to_remove = is_removable & (degree > 0) & (degree <= BYPASS_DEGREE)
        if not to_remove.any():
            return edges, np.concatenate(bypassed)
        rank = rng.permutation(len(to_remove))
        to_remove[
            arcs[to_remove[arcs[:, 0]] & (rank[arcs[:, 0]] < rank[arcs[:, 1]]), 1]
        ] = False

        incoming = arcs[to_remove[arcs[:, 1]]]
        incoming = incoming[np.argsort(incoming[:, 1])]
        bypassed.append(incoming)
        next_edges = [edges[~to_remove[edges[:, :2]].any(axis=1)]]
        for left, right in (
            (incoming[:-1], incoming[1:]),
            (incoming[:-2], incoming[2:]),
        ):
            shortcuts = np.column_stack(
                [left[:, 0], right[:, 0], left[:, 2] + right[:, 2]]
            )
            next_edges.append(shortcuts[left[:, 1] == right[:, 1]])
        edges = _shortest_per_pair(np.concatenate(next_edges))


def _shortest_per_pair(edges: np.ndarray) -> np.ndarray:
    edges[:, :2].sort(axis=1)
    edges = edges[np.lexsort(edges.T[::-1])]
    return edges[np.diff(edges[:, :2], axis=0, prepend=-1).any(axis=1)]


def _index_nodes(arcs: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the endpoints, returning distinct nodes and source and target indices."""
    endpoints = pa.concat_arrays(
        arcs["source"].chunks + arcs["target"].chunks
    ).dictionary_encode()
    source, target = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, source, target
