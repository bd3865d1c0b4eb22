"""Connected components and multi-source shortest paths in undirected graphs of any depth.

Edges have two string columns, `source` and `target`. Each iteration range-partitions them by
node, and every task fully traverses its local arcs (directed edges), producing a smaller graph
for the next iteration. A high-degree node's arcs are split over as many tasks as needed. Each
iteration is materialized to shared scratch storage, so losing an executor reruns only its tasks.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliospark.operators import graph_blocks
from heliospark.operators.frames import empty_frame, union_by_name
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import first_per_key
from heliospark.schemas import INT, TEXT, make_schema
from heliospark.storage.scratch import latest_materialized, materialize, materialized

BLOCK_ARCS = 1_000_000

_EDGE_COLUMNS = ("source", "target", "length")
_ROOTS_SCHEMA = make_schema(node=TEXT, root=TEXT)
_LABELS_SCHEMA = make_schema(node=TEXT, hops=INT, origin=TEXT)
_BLOCK_RESULT_SCHEMA = StructType(
    [*_LABELS_SCHEMA, *make_schema(source=TEXT, length=INT, block=TEXT)]
)

# Pickle the block functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(graph_blocks)


def connected_components(edges: DataFrame, block_arcs: int = BLOCK_ARCS) -> DataFrame:
    """Map each `node` that has an edge to a `root`, the representative of its component.

    Each iteration contracts every block-local component into one node and continues with the
    edges between those nodes. Roots are chosen by a hash that is reseeded every iteration, so the
    graph shrinks geometrically regardless of node IDs.
    """
    contractions: list[DataFrame] = []
    with latest_materialized() as checkpoint:
        while not (edges := checkpoint(edges)).isEmpty():
            roots, edges = _contract(edges, len(contractions), block_arcs)
            contractions.append(roots)

    components = empty_frame(edges.sparkSession, _ROOTS_SCHEMA)
    for roots in reversed(contractions):
        final_roots = components.toDF("root", "final_root")
        components = lookup_join(roots, final_roots, "root").select(
            "node", F.coalesce("final_root", "root").alias("root")
        )
    return components


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, block_arcs: int = BLOCK_ARCS
) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each reachable `node`.

    Ties are broken by the smallest origin ID. An origin is 0 hops from itself.

    Args:
        origins: A single `node` column with no duplicates.
    """
    origin_labels = origins.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    )
    candidate_arcs = _exclude_target_nodes(
        _to_bidirectional_arcs(materialize(edges)), origins
    )
    arcs = materialize(
        lookup_join(
            candidate_arcs, origin_labels.withColumnRenamed("node", "source"), "source"
        )
    )
    one_hop_labels = arcs.dropna(subset="origin").select(
        F.col("target").alias("node"), F.lit(1).alias("hops"), "origin"
    )
    neighbours = materialize(first_per_key(one_hop_labels, ["node"], "origin"))

    # The origins and their neighbours now have final labels and usually cover most of the graph.
    unresolved = _exclude_target_nodes(
        arcs.filter("origin IS NULL AND source != target"), neighbours
    ).select(F.least("source", "target"), F.greatest("source", "target"), F.lit(1))
    remaining_edges = materialize(unresolved.toDF(*_EDGE_COLUMNS).distinct())
    return union_by_name(
        [origin_labels, _propagate_labels(remaining_edges, neighbours, block_arcs)]
    )


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, block_arcs: int
) -> DataFrame:
    """Propagate labels along the edges until convergence.

    Each iteration also bypasses low-degree nodes with shortcut edges, so a chain or tree loses a
    fraction of its nodes per iteration regardless of node IDs. After convergence, the bypasses
    are processed in reverse, labelling each bypassed node from its neighbours at removal time.
    """
    bypasses = []
    with ExitStack() as stack, latest_materialized() as checkpoint:
        for iteration in count():
            if edges.isEmpty():
                break
            lazy_results = _spread_pass(edges, labels, iteration, block_arcs)
            results = stack.enter_context(materialized(lazy_results))
            labels = checkpoint(
                _select_best_labels(labels, results.dropna(subset="origin"))
            )
            if labels.filter("is_new").isEmpty():
                break
            arcs = results.dropna(subset="source").withColumnRenamed("node", "target")
            edges = arcs.filter(F.isnull("block")).select(*_EDGE_COLUMNS)
            bypasses.append(arcs.dropna(subset="block").select("block", *_EDGE_COLUMNS))

        for arcs in reversed(bypasses):
            by_block = _with_source_labels(arcs, labels).groupBy("block")
            candidates = by_block.applyInArrow(
                graph_blocks.spread_origins, _LABELS_SCHEMA
            )
            labels = checkpoint(_select_best_labels(labels, candidates))
        return materialize(labels.select(_LABELS_SCHEMA.names))


def _spread_pass(
    edges: DataFrame, labels: DataFrame, seed: int, block_arcs: int
) -> DataFrame:
    """Run `graph_blocks.spread_and_bypass` per block. The lower-hash endpoint owns each edge."""
    ranks = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
        for endpoint in _EDGE_COLUMNS[:2]
    ]
    arcs = _to_bidirectional_arcs(edges).withColumn("is_owned", ranks[0] < ranks[1])
    degrees = arcs.groupBy("source").agg(F.count("*").alias("degree"))
    arcs = lookup_join(arcs, _with_source_labels(degrees, labels), "source")
    # Split a node's arcs across partitions only if its degree is too high for it to be bypassed.
    split_key = F.when(F.col("degree") > graph_blocks.BYPASS_DEGREE, F.col("target"))
    partitioned = arcs.repartitionByRange("source", split_key).sortWithinPartitions(
        "source", "target"
    )
    return _map_blocks(
        partitioned, graph_blocks.spread_and_bypass, _BLOCK_RESULT_SCHEMA, block_arcs
    )


def _with_source_labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(
        arcs, labels.select(F.col("node").alias("source"), "hops", "origin"), "source"
    )


def _select_best_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    all_labels = union_by_name(
        df.select(*_LABELS_SCHEMA.names, F.lit(df is candidates).alias("is_new"))
        for df in (labels, candidates)
    )
    return first_per_key(all_labels, ["node"], "hops", "origin", "is_new")


def _exclude_target_nodes(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    return lookup_join(
        arcs, nodes.select(F.col("node").alias("target")), "target", "left_anti"
    )


def _contract(
    edges: DataFrame, seed: int, block_arcs: int
) -> tuple[DataFrame, DataFrame]:
    """Contract once, returning each node's root and the edges between roots that share a node."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    arcs = _partition_by_node(_to_bidirectional_arcs(edges)).withColumns(ranks)
    block_roots = materialize(
        _map_blocks(arcs, graph_blocks.local_roots, _ROOTS_SCHEMA, block_arcs)
    )
    roots = first_per_key(
        block_roots, ["node"], F.xxhash64(F.lit(seed), "root"), "root"
    )
    contracted_edges = (
        lookup_join(
            block_roots.toDF("node", "source"),
            roots.toDF("node", "target"),
            "node",
            "inner",
        )
        .filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    return roots, contracted_edges


def _to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = edges.drop("source", "target").columns
    return edges.select(F.inline(F.array(forward, backward)), *other_cols)


def _partition_by_node(arcs: DataFrame) -> DataFrame:
    return arcs.repartitionByRange("source", "target").sortWithinPartitions(
        "source", "target"
    )


def _map_blocks(
    arcs: DataFrame, step: graph_blocks.BlockStep, schema: StructType, block_arcs: int
) -> DataFrame:
    process_partition = partial(
        graph_blocks.in_blocks, step=step, block_arcs=block_arcs
    )
    return arcs.mapInArrow(process_partition, schema)
