"""Mix sources to target weights with a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. The schedule maps each slot's van der Corput point through the cumulative source weights
and assigns a source's n-th block to its n-th slot. The weights therefore hold over any contiguous
range of the mix, not just overall.

Prefix sums and ranks are computed over sorted slices rather than a window partitioned by source, so
they tolerate arbitrary source skew. Texts are read once, to count their words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike
from heliospark.llm.columns import integer_divide, text_digest, split_words
from heliospark.operators.joins import lookup_join
from heliospark.operators.ordering import (
    sort_into_slices,
    with_position,
    with_preceding,
)
from heliospark.storage.scratch import materialize

BLOCK_WORDS = 2048

# Either a mapping from source name to weight, where unlisted sources get zero, or a sequence of
# weights assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_CELLS_PER_ROW = 4096


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    Attributes:
        documents: One row per input row, with a unique `row_id`, plus `row_digest`, `doc_id`,
            `source` and `size`.
        targets: One row per `source`, with its `source_size`, `weight` and `target` word count.
        pieces: Document segments that form the mix when ordered by `slot` and `slot_offset`. Each
            covers `words` words of a `row_id` starting at `first_word`, and includes `doc_id`,
            `source` and `epoch`. Slot numbers are increasing but not consecutive.
    """

    documents: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each document with its source's statistics and words `taken` across all epochs."""
        words_per_row = self.pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
        doc_usage = self.documents.join(
            _prevent_broadcast(words_per_row), "row_id", "left"
        )
        return lookup_join(doc_usage.fillna({"taken": 0}), self.targets, "source")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `total_share` times the total word count, allocated to sources by weight.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the
    others by weight. Targets are met to the nearest word, so a source's last block may be partial
    and its last document truncated. The plan depends on the rows and the seed, not on partitioning.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled, and a
    long text spans several blocks. Every row counts as a document, regardless of its `doc_id` or
    any duplicates. Other columns are ignored, and empty input produces an empty mix.
    """
    documents = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            _row_digest().alias("row_digest"),
            "doc_id",
            "source",
            F.size(split_words("text")).cast("long").alias("size"),
        )
    )
    targets = materialize(
        _compute_source_targets(documents, weights, total_share, max_epochs)
    )
    quotas = targets.select("source", F.round("target").cast("long").alias("quota"))
    blocks = _build_shuffled_blocks(documents, quotas, max_epochs, block_words, seed)
    segments = lookup_join(
        blocks,
        _prevent_broadcast(_build_schedule(quotas, block_words)),
        ["source", "block"],
        "inner",
    )
    return Mix(documents, targets, segments.drop("block"))


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of `docs` in mix order, each repeated once per epoch that samples it.

    Rows are ordered by their first segment, so the weights also hold across the output rows, to
    within one document's length. A document truncated by the plan is still returned in full, so a
    source exceeds its target by less than one document. For duplicates on `doc_id`, `source` and
    `text`, one arbitrary row represents the group.
    """
    occurrences = (
        mix.pieces.groupBy("row_id", "epoch")
        .agg(
            F.min("slot").alias("slot"),
            F.min_by("slot_offset", "slot").alias("slot_offset"),
        )
        .join(
            _prevent_broadcast(mix.documents.select("row_id", "row_digest")), "row_id"
        )
    )
    sampled_docs = lookup_join(
        occurrences, _deduplicate_by_digest(docs, mix.documents), "row_digest", "inner"
    )
    return sampled_docs.orderBy("slot", "slot_offset").select("row.*")


def _deduplicate_by_digest(docs: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one record per `row_digest`, with the full input row in the `row` struct."""
    counts = documents.groupBy("row_digest").count()
    # Materialize so Spark knows the size: if duplicates are few, only their texts are shuffled here.
    duplicate_digests = materialize(counts.filter(F.col("count") > 1).drop("count"))
    rows = docs.select(_row_digest().alias("row_digest"), F.struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_digests, "row_digest", "left_semi"
    ).dropDuplicates(["row_digest"])
    return lookup_join(rows, duplicate_digests, "row_digest", "left_anti").union(
        deduplicated
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark tends to underestimate data that grows with the corpus."""
    return df.hint("merge")


def _row_digest() -> Column:
    return text_digest(F.to_json(F.struct("doc_id", "source", F.sha2("text", 256))))


def _compute_source_targets(
    documents: DataFrame, weights: Weights, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling, subject to per-source caps.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are
    saturated gives a lower bound on the words per unit of weight, and the largest bound is exact.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_position(sort_into_slices(sizes, F.asc_nulls_last("source")))
    sources = numbered.select(
        "source", "source_size", _source_weight(weights).alias("weight")
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    cumulative = _with_prefix_sums(
        sources.filter(weight > 0), [], [cap / weight], full=cap, gone=weight
    )
    remaining_words = total_share * (total_words or 0) - F.col("full")
    remaining_weight = F.greatest((total_weight or 0) - F.col("gone"), weight)
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(cap.cast("double"), weight * words_per_weight)
    )


def _source_weight(weights: Weights) -> Column:
    by_name = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if by_name else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if not by_name:
        return F.get(F.lit(values), ((F.col("position") - 1) % len(values)).cast("int"))
    name_matches = F.array(*(F.col("source").eqNullSafe(name) for name in weights))
    return F.get(
        F.lit([0.0, *values]), F.array_position(name_matches, True).cast("int")
    )


def _build_shuffled_blocks(
    documents: DataFrame,
    quotas: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Return the document segments in each `block` of each source, up to the source's quota."""
    epochs = documents.filter(F.col("size") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    order = ["epoch", F.xxhash64(F.lit(seed), "epoch", "row_digest"), "row_id"]
    doc_offsets = lookup_join(
        _with_prefix_sums(epochs, ["source"], order, start=F.col("size")),
        quotas,
        "source",
    )

    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    spanned_blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        doc_offsets.filter(start < end)
        .withColumn("block", F.explode(spanned_blocks))
        .select(
            "source",
            "block",
            "row_id",
            "doc_id",
            "epoch",
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("words"),
            (segment_start - block_start).alias("slot_offset"),
        )
    )


def _build_schedule(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a `source` to each `slot`, with the slot's rank within that source as `block`.

    The unit interval is split into 2**bits cells, and each source is assigned one cell per block it
    contributes. The first 2**bits van der Corput points hit each cell once, so every source gets
    exactly one slot per block. Slots that map to unassigned cells are dropped.
    """
    num_blocks = integer_divide(F.col("quota") + block_words - 1, block_words)
    active_sources = quotas.filter(F.col("quota") > 0)
    bits = (active_sources.agg(F.sum(num_blocks)).first()[0] or 1).bit_length()
    cumulative = _with_prefix_sums(
        active_sources, [], ["source"], first_cell=num_blocks
    )

    last_cell = F.col("first_cell") + num_blocks - 1
    chunk_start = F.explode(F.sequence("first_cell", last_cell, F.lit(_CELLS_PER_ROW)))
    cell = F.explode(
        F.sequence("from", F.least(F.col("from") + _CELLS_PER_ROW - 1, last_cell))
    )
    source_cells = (
        cumulative.withColumn("from", chunk_start)
        .repartition("from")
        .withColumn("cell", cell)
    )

    slot_ids = quotas.sparkSession.range(2**bits).toDF("slot")
    points = slot_ids.withColumn("cell", _van_der_corput(F.col("slot"), bits))
    slots = materialize(
        points.join(_prevent_broadcast(source_cells), "cell").select("source", "slot")
    )
    return _with_prefix_sums(slots, ["source"], ["slot"], block=F.lit(1))


def _van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point for `index`, scaled by 2**bits, by reversing its bits."""
    digits = (F.shiftright(index, bit).bitwiseAND(1) for bit in reversed(range(bits)))
    return sum(F.shiftleft(digit, position) for position, digit in enumerate(digits))


def _with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], **sums: Column
) -> DataFrame:
    """Add exclusive prefix sums within each key, sorted by `order`."""
    summed = with_preceding(sort_into_slices(df, *keys, *order), keys, sums=sums)
    return summed.select(*df.columns, *sums)
