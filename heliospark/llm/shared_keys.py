"""Find the hash keys in each text that occur more than once across the corpus.

A corpus has about as many shingles or phrases as words, which is too many to shuffle as one row
each. Instead, each batch of texts pre-aggregates its key counts and shuffles them as packed arrays,
bucketed by key. Each bucket sums the counts and returns only the shared keys. Even a hot key is
sent to its bucket at most once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliospark.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    find_runs,
    unpack,
)
from heliospark.llm.columns import null_to_empty, text_digest

# Maps texts to their concatenated uint64 keys and the key count per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BATCH_BYTES = 4 * 2**20
_MAX_BATCH_TEXTS = np.iinfo(np.int16).max
_KEYS_PER_BUCKET = 2**20

# `batch` is the id of the batch's first text, and `owners` holds text indices within the batch.
# For a key repeated within a batch, `owners` holds its negated count. Its text indices are in the
# batch's metadata packet, which has a negative `bucket` and the key count per text in `counts`.
_PACKET_SCHEMA = "bucket long, batch long, keys binary, owners binary, counts binary"


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by `text`, adding `digest`, `n_bytes`, `copies` and `first_id` (minimum `doc_id`).

    Null text is treated as empty. Duplicates are combined map-side before the shuffle. `text_id`
    is unique, but only stable once the result is materialized.
    """
    return (
        docs.groupBy(null_to_empty("text").alias("text"))
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("digest", text_digest("text"))
        .withColumn("n_bytes", F.octet_length("text"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def find_shared_keys(
    texts: DataFrame, keys_of: KeyExtractor, bytes_per_key: float
) -> DataFrame:
    """Return the key count (`size`) and the `shared` keys for each `text_id`, rarest first.

    Keys follow the same global order in every text: by corpus frequency, then by key.

    Args:
        texts: Materialized output of `deduplicate_texts`, so retried tasks form the same batches.
        bytes_per_key: Estimated bytes of text per key, used to choose the number of buckets.
    """
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        4 * num_partitions, int(total_bytes / bytes_per_key / _KEYS_PER_BUCKET)
    )
    return (
        texts.select("text_id", "text")
        .mapInArrow(
            partial(_partition_keys, keys_of=keys_of, buckets=buckets), _PACKET_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_reduce_bucket, _PACKET_SCHEMA)
        .groupBy("batch")
        .applyInArrow(
            _assemble_text_rows, "text_id long, size long, shared array<long>"
        )
    )


def _partition_keys(
    batches: Batches, keys_of: KeyExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_by_consecutive_ids(
        split_batches_by_bytes(batches, "text", _BATCH_BYTES)
    ):
        batch_id = batch["text_id"][0]
        keys, sizes = keys_of(batch["text"])
        order = np.argsort(keys)
        keys = keys[order]
        owners = lengths_to_segment_ids(sizes).astype(np.int16)[order]
        run_starts, counts = find_runs(keys)

        is_repeated = np.repeat(counts > 1, counts)
        yield pa.record_batch(
            {
                "bucket": [-1 - batch_id.as_py()],
                "batch": [batch_id],
                "keys": [keys[is_repeated].tobytes()],
                "owners": [owners[is_repeated].tobytes()],
                "counts": [sizes.astype(np.int64).tobytes()],
            }
        )

        keys = keys[run_starts]
        owners = np.where(
            counts > 1, -np.minimum(counts, _MAX_BATCH_TEXTS), owners[run_starts]
        )
        bucket_ids = ((keys >> 32) * buckets >> 32).astype(np.int64)
        starts, lengths = find_runs(bucket_ids)
        yield pa.record_batch(
            {
                "bucket": bucket_ids[starts],
                "batch": pa.repeat(batch_id, len(starts)),
                "keys": pack(keys, lengths_to_offsets(lengths)),
                "owners": pack(owners.astype(np.int16), lengths_to_offsets(lengths)),
                "counts": pa.repeat(b"", len(starts)),
            }
        )


def _split_by_consecutive_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in zip(
            *find_runs(batch["text_id"].to_numpy() - np.arange(len(batch)))
        ):
            for offset in range(start, start + length, _MAX_BATCH_TEXTS):
                yield batch.slice(
                    offset, min(_MAX_BATCH_TEXTS, start + length - offset)
                )


def _reduce_bucket(packets: pa.Table) -> pa.Table:
    """Reduce a bucket to its shared keys and their corpus counts. Metadata packets pass through."""
    if packets["bucket"][0].as_py() < 0:
        return packets
    keys, offsets = unpack(packets["keys"], np.uint64)
    owners, _ = unpack(packets["owners"], np.int16)
    order = np.argsort(keys)
    run_starts, lengths = find_runs(keys[order])
    partial_counts = np.maximum(-owners[order], 1)
    counts = np.empty(len(keys), dtype=np.int64)
    counts[order] = np.repeat(
        np.add.reduceat(partial_counts, run_starts, dtype=np.int64), lengths
    )

    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    packed = [
        pack(values[shared_indices], offsets) for values in (keys, owners, counts)
    ]
    reduced_packets = pa.table(
        [packets["bucket"], packets["batch"], *packed], packets.column_names
    )
    return reduced_packets.filter(np.diff(offsets) > 0)


def _assemble_text_rows(packets: pa.Table) -> pa.Table:
    """Combine a batch's metadata and reduced packets into one row per text."""
    is_metadata = pc.less(packets["bucket"], 0)
    metadata = packets.filter(is_metadata)
    reduced_packets = packets.filter(pc.invert(is_metadata))
    sizes, _ = unpack(metadata["counts"], np.int64)
    keys, _ = unpack(reduced_packets["keys"], np.uint64)
    owners, _ = unpack(reduced_packets["owners"], np.int16)
    counts, _ = unpack(reduced_packets["counts"], np.int64)

    key_order = np.argsort(keys)
    repeated_indices = key_order[
        np.searchsorted(keys[key_order], unpack(metadata["keys"], np.uint64)[0])
    ]
    key_indices = np.concatenate([np.flatnonzero(owners >= 0), repeated_indices])
    owners = np.concatenate(
        [owners[owners >= 0], unpack(metadata["owners"], np.int16)[0]]
    )
    sorted_indices = key_indices[
        np.lexsort((keys[key_indices], counts[key_indices], owners))
    ]
    offsets = lengths_to_offsets(np.bincount(owners, minlength=len(sizes))).astype(
        np.int32
    )
    return pa.table(
        {
            "text_id": metadata["batch"][0].as_py() + np.arange(len(sizes)),
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                offsets, keys[sorted_indices].view(np.int64)
            ),
        }
    )
