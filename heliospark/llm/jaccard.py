"""Exact Jaccard similarity self-join over word shingles, using grouped prefix filtering.

Each text's shingles are sorted by ascending frequency. Two texts can only meet the threshold if
their prefixes overlap. Texts with the same size and prefix get identical filter results, so they
are collapsed into a group. Pairs of groups are filtered, and only the remaining candidates are
expanded and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A cluster of near-duplicates has quadratically many links, so pairs are never materialized as rows.
Texts are partitioned into bounded cells that co-locate similar texts. Each task compares two cells
and returns one row per text, which is enough to count all links and find connected components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.llm.columns import WORD, null_to_empty, integer_divide, text_digest
from heliospark.llm.jaccard_tiles import compare_tile, shingle_sets
from heliospark.llm.shared_keys import deduplicate_texts, find_shared_keys
from heliospark.llm.working_tables import working_tables
from heliospark.operators.graph import connected_components
from heliospark.operators.joins import lookup_join
from heliospark.operators.merge import first_per_key
from heliospark.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
CELL_TEXTS = 1024

_CELL_SHINGLES = 2**19
_BYTES_PER_WORD = 6


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    cell_texts: int = CELL_TEXTS,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Shingles are sequences of `shingle_words` consecutive words from the full, ASCII-lowercased
    `text`, compared by 64-bit hash. A shorter text is treated as a single shingle. A text that is
    null or has no words is never linked.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `n_links` (the number of other rows linked to it). Duplicate rows count
    as copies of each other. Rows with a null id are included, but `component_id` is null only if
    the component has no non-null id. Other columns are ignored.

    Args:
        cell_texts: Approximate maximum number of texts per cell. Does not affect the result.
    """
    clusters = _cluster_texts(docs, shingle_words, threshold, cell_texts)
    keyed = docs.select("doc_id", text_digest("text").alias("digest"))
    has_words = F.col("n_shingles") > 0
    return lookup_join(keyed, clusters, "digest").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one full row per `jaccard_join` component, choosing the smallest `doc_id`.

    Identical rows are deduplicated too. Texts with no words never count as duplicates and are
    always retained.
    """
    representatives = _cluster_texts(docs, shingle_words, threshold, CELL_TEXTS).filter(
        "leads"
    )
    has_words = null_to_empty("text").rlike(WORD)
    keyed = docs.filter(has_words).select(
        text_digest("text").alias("digest"), F.struct("*").alias("row")
    )
    unique_docs = first_per_key(keyed, ["digest"], F.isnull("row.doc_id"), "row.doc_id")
    deduplicated = unique_docs.join(representatives, "digest", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(docs.filter(~has_words))


def _cluster_texts(
    docs: DataFrame, shingle_words: int, min_similarity: float, cell_texts: int
) -> DataFrame:
    """Cluster similar texts and return one row per `digest`.

    Each row has `n_shingles`, `n_links`, `component_id` and `leads`, which flags the component's
    representative.
    """
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )

    with working_tables(docs.sparkSession) as store:
        texts = store(deduplicate_texts(docs))
        sets = store(_build_ordered_shingle_sets(texts, shingle_words, threshold))
        cell_members = store(_assign_cells(sets, texts, cell_texts))
        tile_links = store(
            cell_members.join(
                _find_candidate_tiles(cell_members, threshold), ["cell", "group"]
            )
            .groupBy("low_cell", "high_cell")
            .applyInArrow(
                lambda tile: compare_tile(tile, threshold),
                "text_id long, root long, links long",
            )
        )
        text_metadata = texts.drop("text").join(
            sets.select("text_id", "size"), "text_id"
        )
        return materialize(
            _with_representatives(store(_with_components(text_metadata, tile_links)))
        )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum shingle overlap required for a match: `ceil(size * threshold)`."""
    scaled_size = F.col("size") * threshold.numerator
    return integer_divide(
        scaled_size + threshold.denominator - 1, threshold.denominator
    )


def _build_ordered_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each text's set `size`, its `shared` shingles and how many of them are in its prefix.

    Shingles unique to a text sort first and cannot match. If they fill the entire prefix, as they
    do for most texts, no match is possible and `shared` is null.
    """
    sets = find_shared_keys(
        texts, partial(shingle_sets, shingle_words=shingle_words), _BYTES_PER_WORD
    )
    prefix_length = (F.size("shared") - _min_overlap(threshold) + 1).cast("int")
    can_match = (F.col("size") > 0) & (prefix_length > 0)
    return sets.withColumns(
        {"prefix_length": prefix_length, "shared": F.when(can_match, F.col("shared"))}
    )


def _prefix() -> Column:
    return F.slice("shared", 1, F.col("prefix_length"))


def _assign_cells(sets: DataFrame, texts: DataFrame, cell_texts: int) -> DataFrame:
    """Assign each candidate text to a `cell` and a `group` within it, and add its `copies` count.

    Cells are keyed by minimum hash, which similar sets tend to share. Skewed keys are salted
    across as many cells as needed.
    """
    candidates = sets.dropna(subset="shared").withColumn("least", F.array_min("shared"))
    load_factor = F.greatest(F.count("*") / cell_texts, F.sum("size") / _CELL_SHINGLES)
    skewed_keys = (
        candidates.groupBy("least")
        .agg(F.ceil(load_factor).alias("cells"))
        .filter("cells > 1")
    )
    salt = F.pmod(F.xxhash64("text_id"), F.coalesce("cells", F.lit(1)))
    return (
        lookup_join(candidates, skewed_keys, "least")
        .withColumns(
            {"cell": F.xxhash64("least", salt), "group": F.xxhash64("size", _prefix())}
        )
        .drop("least", "cells")
        .join(texts.select("text_id", "copies"), "text_id")
    )


def _find_candidate_tiles(cell_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the tiles (pairs of cells) in which each group may have a match.

    Applies a positional filter: the overlap of two sets is bounded by the shorter suffix starting
    at their first common shingle. Each prefix position therefore has a `reach`, the maximum size
    of a matching set whose first common shingle is at that position.
    """
    groups = cell_members.groupBy(
        "cell", "group", "size", _prefix().alias("prefix")
    ).count()
    n_shared = F.size("prefix") + _min_overlap(threshold) - 1
    overlap_scale = threshold.numerator + threshold.denominator
    max_match_size = integer_divide(
        (F.col("left") - F.col("pos")) * overlap_scale, threshold.numerator
    ) - F.col("size")
    postings = (
        groups.withColumn("left", n_shared)
        .select("cell", "group", "size", "count", "left", F.posexplode("prefix"))
        .withColumns({"shingle": F.col("col"), "reach": max_match_size})
    )
    cell_bounds = postings.groupBy("shingle", F.col("cell").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.sum("count").alias("texts"),
    )
    return (
        postings.join(cell_bounds, "shingle")
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .filter((F.col("cell") != F.col("other")) | (F.col("texts") > 1))
        .select(
            "cell",
            "group",
            F.least("cell", "other").alias("low_cell"),
            F.greatest("cell", "other").alias("high_cell"),
        )
        .distinct()
    )


def _with_components(texts: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Add `n_links` and the connected component's `root`, which is null for isolated texts."""
    node = F.col("text_id").cast("string")
    edges = tile_links.select(
        node.alias("source"), F.col("root").cast("string").alias("target")
    )
    roots = connected_components(edges.filter("source != target")).select(
        F.col("node").cast("long").alias("text_id"), "root"
    )
    link_counts = tile_links.groupBy("text_id").agg(F.sum("links").alias("links"))
    return (
        texts.join(link_counts, "text_id", "left")
        .join(roots, "text_id", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )


def _with_representatives(texts: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "digest")
    connected = texts.dropna(subset="root")
    representatives = connected.groupBy("root").agg(F.min(sort_key).alias("leader"))
    singletons = texts.filter(F.isnull("root")).withColumn("leader", sort_key)
    return (
        lookup_join(connected, representatives, "root")
        .unionByName(singletons)
        .select(
            "digest",
            F.col("size").alias("n_shingles"),
            "n_links",
            F.col("leader.first_id").alias("component_id"),
            (F.col("leader.digest") == F.col("digest")).alias("leads"),
        )
    )
