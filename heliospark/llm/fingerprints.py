"""Bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is a sorted array of the k smallest hashes of a text's distinct shingles, which forms a
uniform sample. The k smallest hashes across two sketches form the sketch of their union, so chunks
can be sketched independently and merged. Estimates are exact for texts with fewer than k shingles;
otherwise their standard error is at most about 1 / sqrt(k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, as_column, evaluate_once
from heliospark.llm.columns import split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
PART_SHINGLES = 4096

_LARGEST_HASH = 2**63 - 1
_HEX_DIGITS = 16


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `sketch`, `fingerprint` and estimated `n_shingles` columns computed from the full `text`.

    Rows are not shuffled, filtered or deduplicated. Existing columns with these names are
    overwritten. A text that is null or has no words gets an empty sketch and fingerprint.
    """
    return docs.withColumn(
        "sketch", compute_sketch("text", k, shingle_words)
    ).withColumns(
        {
            "fingerprint": to_fingerprint("sketch"),
            "n_shingles": estimate_distinct_count("sketch", k),
        }
    )


def compute_sketch(
    text: ColumnLike,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    part_shingles: int = PART_SHINGLES,
) -> Column:
    """Compute the bottom-k sketch of the lowercased text.

    A text with fewer than `shingle_words` words is treated as a single shingle. Long texts are
    hashed in chunks of `part_shingles` shingles, which are merged into the sketch incrementally.
    """
    empty_sketch = F.array().cast("array<bigint>")

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 1
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + part_shingles - 1, last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        merged = F.aggregate(
            F.sequence(F.lit(1), last_start, F.lit(part_shingles)),
            empty_sketch,
            merge_chunk,
        )
        return F.when(F.size(words) > 0, merged).otherwise(empty_sketch)

    return evaluate_once(split_words(F.lower(text)), sketch_words)


def merge(left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge `sketch` values by key, e.g. across a book's chapters or a source's texts.

    Each task keeps only the k smallest hashes per key before the final merge, so a key can have
    any number of rows. Null sketches are treated as empty, and null keys form their own group.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("place", rank).filter(F.col("place") <= k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(
    left: ColumnLike, right: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch present in both sets.

    Two empty sets have a similarity of 1.
    """

    def compute_similarity(union: Column) -> Column:
        intersection_size = F.size(
            F.array_intersect(F.array_intersect(left, right), union)
        )
        return F.when(F.size(union) == 0, 1.0).otherwise(
            intersection_size / F.size(union)
        )

    return evaluate_once(merge(left, right, k), compute_similarity)


def estimate_containment(
    query: ColumnLike, reference: ColumnLike, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles contained in `reference`; 1 if `query` is empty.

    Only hashes within the range of the `reference` sketch can be compared. Returns null if `query`
    is so much smaller that none of its hashes fall in that range.
    """
    upper_bound = F.coalesce(F.get(reference, k - 1), F.lit(_LARGEST_HASH))
    n_comparable = F.size(F.filter(query, lambda value: value <= upper_bound))
    n_matched = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(n_matched, n_comparable)
    )


def estimate_distinct_count(sketch: ColumnLike, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    estimate = (k - 1) / (F.get(sketch, k - 1) / _LARGEST_HASH)
    return F.coalesce(estimate, F.size(sketch).cast("double"))


def to_fingerprint(sketch: ColumnLike) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    hex_hashes = F.transform(
        sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_fingerprint(fingerprint: ColumnLike) -> Column:
    """Decode a hex string produced by `to_fingerprint` back into a sketch."""
    hex_hashes = F.regexp_extract_all(
        as_column(fingerprint), F.lit(f".{{{_HEX_DIGITS}}}"), 0
    )
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))
