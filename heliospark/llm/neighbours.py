"""Approximate nearest neighbour search over balanced posting lists.

Vectors are clustered around centroids into posting lists of similar size, and boundary vectors are
replicated to several lists. A query traverses an in-memory centroid graph and scans the lists whose
distance is within a ratio of the nearest list's (Chen et al., "SPANN", 2021). This probe ratio is
highly data-dependent, so it is calibrated against brute-force search when the index is built.

Only the centroids are fitted on a sample and broadcast, and both the sample size and centroid count
are bounded. Every vector is indexed. Large or frequently probed lists are split into tiles, all of
which are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from heliospark.llm.arrays import Batches
from heliospark.llm.centroids import CentroidGraph, squared_distances
from heliospark.operators.merge import first_per_key
from heliospark.schemas import INT, make_schema
from heliospark.storage.scratch import materialize

LIST_ROWS = 256
MAX_LISTS = 16_384
SAMPLE_VALUES = 2**23
REPLICAS = 4
TARGET_RECALL = 0.99
TILE_ROWS = 2048

_REPLICATION_RATIO = 1.1
_SAMPLE_ROWS_PER_LIST = 8
_CALIBRATION_QUERIES = 200
_CALIBRATION_NEIGHBOURS = 10
_BATCH_ROWS = 1024
_NEIGHBOURS_TYPE = pa.list_(pa.struct({"score": pa.float64(), "vec_id": pa.int64()}))


@dataclass(frozen=True)
class VectorIndex:
    """An approximate nearest neighbour index.

    Attributes:
        postings: Each `vec_id` and `embedding` with its posting `lists`, nearest first.
        list_sizes: Number of vectors per list, counting each vector only in its nearest list.
        ratio: Maximum distance of a probed list, as a multiple of the nearest list's distance.
    """

    postings: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    ratio: float


def build_index(
    embeddings: DataFrame,
    *,
    list_rows: int = LIST_ROWS,
    max_lists: int = MAX_LISTS,
    sample_values: int = SAMPLE_VALUES,
    replicas: int = REPLICAS,
    target_recall: float = TARGET_RECALL,
) -> VectorIndex:
    """Index the `vec_id` and `embedding` of every valid row; other columns are ignored.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain a null or
    non-finite value, or differ from the most common dimension. Rows are deduplicated by id, keeping
    the vector that sorts first.

    Args:
        list_rows: Target posting list size before replication, subject to the `max_lists` limit.
        sample_values: Approximate sample size (rows times dimension) used to fit the centroids.
        replicas: Maximum number of posting lists per vector.
        target_recall: Recall that a sample of the rows must reach during calibration.
    """
    vectors = materialize(_filter_valid_embeddings(embeddings))
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, num_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    vectors = vectors.filter(F.size("embedding") == dim)

    sample = np.zeros((1, dim))
    if num_rows:
        sample_df = _sample_vectors(
            vectors, num_rows, max(sample_values // dim, _CALIBRATION_QUERIES)
        )
        sample = _to_matrix(sample_df.toArrow().sort_by("vec_id")["embedding"])
    num_lists = min(
        num_rows / list_rows, max_lists, len(sample) / _SAMPLE_ROWS_PER_LIST
    )
    graph = CentroidGraph.fit(sample, max(math.ceil(num_lists), 1))

    postings = _assign_posting_lists(
        vectors,
        graph,
        lambda graph, block: graph.assign(block, replicas, _REPLICATION_RATIO),
    )
    sizes = np.zeros(len(graph.centroids), dtype=np.int64)
    for list_id, count in postings.groupBy(F.col("lists")[0]).count().collect():
        sizes[list_id] = count
    return VectorIndex(
        postings,
        graph,
        sizes,
        _calibrate_probe_ratio(postings, num_rows, graph, target_recall),
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query, excluding the query's own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact Euclidean distance in
    double precision. Ties go to the smaller id. A query gets fewer than `k` rows only if the index
    has too few vectors. Queries need `vec_id` and `embedding` columns, and invalid queries (see
    `build_index`) return no rows.
    """
    ratio, sizes = index.ratio, index.list_sizes

    def select_probe_lists(graph: CentroidGraph, query: np.ndarray) -> np.ndarray:
        lists = graph.search(query, ratio)
        if sizes[lists].sum() > k:
            return lists
        by_distance = np.argsort(graph.distances(query))
        min_lists = np.searchsorted(np.cumsum(sizes[by_distance]), k + 1) + 1
        return np.union1d(lists, by_distance[:min_lists])

    valid_queries = _filter_valid_embeddings(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )
    probes = _assign_posting_lists(
        valid_queries,
        index.graph,
        lambda graph, block: [select_probe_lists(graph, q) for q in block],
    )
    return _scan_posting_lists(
        _prune_duplicate_postings(index.postings, k), probes, k, tile_rows
    )


def exact_search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Like `search`, but compare every query with every vector by blockwise brute force."""
    valid_queries = _filter_valid_embeddings(queries).filter(
        F.size("embedding") == index.graph.centroids.shape[1]
    )
    return _brute_force_scan(index.postings, materialize(valid_queries), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours found in `approximate`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    recall = joined.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
    return 1.0 if recall is None else recall


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    non_null = embeddings.select(F.col("vec_id").cast("long"), "embedding").dropna()
    return first_per_key(
        non_null.filter(is_finite & is_nonzero), ["vec_id"], "embedding"
    )


def _prune_duplicate_postings(postings: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct vector, which does not change search results.

    Identical vectors tie, so the `k` smallest ids other than the query's own outrank the rest.
    Without pruning, each query in a large duplicate group would be compared with the whole group.
    """
    # Spark applies this limit in each task before the shuffle, so no task gets a whole group.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = postings.withColumn("place", row_number)
    return materialize(ranked.filter(F.col("place") <= k + 1).drop("place"))


def _sample_vectors(vectors: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    return vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(num_rows, 1))) < sample_size
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)


def _assign_posting_lists(
    vectors: DataFrame,
    graph: CentroidGraph,
    select_lists: Callable[[CentroidGraph, np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Materialize the vectors with a `lists` column, computed in batches by `select_lists`."""
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(
        (graph.centroids, graph.links)
    )

    def add_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
        local_graph = CentroidGraph(*broadcast_graph.value)
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                block = batch.slice(offset, _BATCH_ROWS)
                lists = select_lists(local_graph, _to_matrix(block["embedding"]))
                yield block.append_column(
                    "lists", pa.array(lists).cast(pa.list_(pa.int32()))
                )

    schema = StructType([*vectors.schema, *make_schema(lists=ArrayType(INT))])
    return materialize(vectors.mapInArrow(add_lists, schema))


def _calibrate_probe_ratio(
    postings: DataFrame, num_rows: int, graph: CentroidGraph, target_recall: float
) -> float:
    """Return the smallest probe ratio at which sampled queries reach the target recall."""
    if len(graph.centroids) == 1:
        return 1.0
    queries = materialize(_sample_vectors(postings, num_rows, _CALIBRATION_QUERIES))
    true_neighbours = materialize(
        _brute_force_scan(postings, queries, _CALIBRATION_NEIGHBOURS)
    )
    distances = {
        row.vec_id: graph.distances(np.array(row.embedding))
        for row in queries.collect()
    }
    neighbour_lists = (
        true_neighbours.join(postings, "vec_id").select("query_id", "lists").collect()
    )
    required_ratios = [
        distances[query_id][lists].min() / distances[query_id].min()
        for query_id, lists in neighbour_lists
        if distances[query_id].min() > 0
    ]
    return float(np.quantile(required_ratios or [1.0], target_recall, method="higher"))


def _brute_force_scan(postings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    single_list = F.array(F.lit(0))
    inputs = (df.withColumn("lists", single_list) for df in (postings, queries))
    return _scan_posting_lists(*inputs, k, TILE_ROWS)


def _scan_posting_lists(
    postings: DataFrame, probes: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Compare each query with all vectors in its probed lists and return the `k` nearest."""
    list_vectors, list_queries = (
        df.select("vec_id", "embedding", F.explode("lists").alias("list"))
        for df in (postings, probes)
    )
    num_splits = F.ceil(F.count("*") / tile_rows)
    shards = list_vectors.groupBy("list").agg(num_splits.alias("shards"))
    blocks = list_queries.groupBy("list").agg(num_splits.alias("blocks"))
    # Safe to broadcast: there is one row per list, and the number of lists is bounded.
    grid = F.broadcast(materialize(shards.join(blocks, "list")))

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str) -> DataFrame:
        return (
            df.join(grid, "list")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id", "list"), F.col(salt_col)))
            .withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
            )
            .groupBy("list", "shards", "blocks")
        )

    nearest = (
        group_by_tile(list_vectors, "shards", "blocks")
        .cogroup(group_by_tile(list_queries, "blocks", "shards"))
        .applyInArrow(
            lambda vectors, queries: _top_k_in_tile(vectors, queries, k),
            "query_id long, nearest array<struct<score:double,vec_id:long>>",
        )
    )
    # Spark applies this limit in each task before the shuffle. Use dense_rank because replicas tie.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = nearest.select("query_id", F.inline("nearest")).withColumn("rank", rank)
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _top_k_in_tile(vector_table: pa.Table, query_table: pa.Table, k: int) -> pa.Table:
    """Find top-k candidates by matrix product, allowing for rounding error, then rerank exactly."""
    nearest = []
    if len(vector_table) and len(query_table):
        ids = vector_table["vec_id"].to_numpy()
        vectors = _to_matrix(vector_table["embedding"])
        queries = _to_matrix(query_table["embedding"])
        tolerances = 1e-10 * ((queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
        kth = min(k, len(ids) - 1)
        for query_id, query, approx_sq_distances, tolerance in zip(
            query_table["vec_id"].to_numpy(),
            queries,
            squared_distances(queries, vectors),
            tolerances,
        ):
            exceeds_cutoff = (
                approx_sq_distances
                > np.partition(approx_sq_distances, kth)[kth] + tolerance
            )
            candidates = np.flatnonzero(~exceeds_cutoff & (ids != query_id))
            scores = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            nearest.append(
                list(zip(scores[top_k].tolist(), ids[candidates][top_k].tolist()))
            )
    return pa.table(
        {
            "query_id": query_table["vec_id"][: len(nearest)],
            "nearest": pa.array(nearest, _NEIGHBOURS_TYPE),
        }
    )
