"""Byte-level BPE encoding and decoding.

Texts are encoded in batches. Each task splits a shard of the corpus into words, deduplicates
them, and replays the vocabulary's merges over all distinct words at once (see `merge_replay`).
A word's tokens don't depend on other words, so no shuffle is needed.

Token ids are stored in the layout that training jobs memory-map: one binary value of
little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from heliospark.llm.arrays import Batches, split_batches_by_bytes, pack, unpack
from heliospark.llm.merge_replay import encode_words, build_pair_table
from heliospark.llm.word_split import SPLIT_PATTERN, build_char_class_table, split_words
from heliospark.schemas import BIGINT, make_schema
from heliospark.storage import files

SHARD_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    def spellings(self) -> pa.Array:
        """Return token bytes indexed by id, with empty bytes for unused ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array([by_id.get(rank, b"") for rank in range(max(by_id) + 1)])


def read_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
    lines = map(str.split, files.read_text(spark, path).strip().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    *,
    round_trip: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode each `text` in full as `token_ids`, with the token count in `n_tokens`.

    There are no special tokens. Null or empty text yields no tokens. Each input row produces one
    output row. Columns in `keep` are passed through unless they share a name with a new column.

    Args:
        round_trip: Also decode the ids in the same task, into the binary column `decoded`.
        shard_bytes: Bytes of text per merge replay, which bounds task memory. A longer text
            is still encoded in full.
    """
    added_fields = make_schema(n_tokens=BIGINT, token_ids=BinaryType())
    if round_trip:
        added_fields.add("decoded", BinaryType())
    passthrough = [name for name in keep if name not in added_fields.names]
    schema = StructType([*docs.select(passthrough).schema, *added_fields])
    pattern = vocabulary.pattern
    ranks = dict(vocabulary.ranks)
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        (
            build_char_class_table(),
            ranks,
            build_pair_table(ranks),
            vocabulary.spellings(),
        )
    )

    def encode_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        char_classes, ranks, pair_table, token_bytes = lookup_tables.value
        for shard in split_batches_by_bytes(batches, "text", shard_bytes):
            ids = _encode_texts(
                *split_words(shard["text"], pattern, char_classes), ranks, pair_table
            )
            columns = [pa.array(np.diff(unpack(ids, np.uint32)[1])), ids]
            if round_trip:
                columns.append(_decode_ids(ids, token_bytes))
            yield pa.record_batch(
                [*shard.select(passthrough).columns, *columns], schema.names
            )

    return docs.select(*dict.fromkeys([*passthrough, "text"])).mapInArrow(
        encode_shards, schema
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, passing through the `keep` columns.

    Null `token_ids` decode to empty bytes. An id beyond the vocabulary's range raises an error.
    """
    passthrough = [name for name in keep if name != "decoded"]
    schema = StructType(
        [*encoded.select(passthrough).schema, *make_schema(decoded=BinaryType())]
    )
    token_bytes = encoded.sparkSession.sparkContext.broadcast(vocabulary.spellings())

    def decode_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in split_batches_by_bytes(batches, "token_ids", SHARD_BYTES):
            decoded = _decode_ids(shard["token_ids"].fill_null(b""), token_bytes.value)
            yield pa.record_batch(
                [*shard.select(passthrough).columns, decoded], schema.names
            )

    return encoded.select(*dict.fromkeys([*passthrough, "token_ids"])).mapInArrow(
        decode_shards, schema
    )


def _encode_texts(
    words: pa.Array,
    text_offsets: np.ndarray,
    ranks: Mapping[bytes, int],
    pair_table: np.ndarray,
) -> pa.Array:
    """Return each text's token ids, using one merge replay over the batch's distinct words."""
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    word_token_ids = pack(*encode_words(distinct_words, ranks, pair_table))
    return _concat_pieces(word_token_ids, dict_encoded.indices.to_numpy(), text_offsets)


def _decode_ids(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    return _concat_pieces(token_bytes, *unpack(token_ids, np.uint32))


def _concat_pieces(
    pieces: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather `pieces` by `indices` and concatenate each group between consecutive offsets."""
    groups = pa.ListArray.from_arrays(offsets.astype(np.int32), pieces.take(indices))
    return pc.binary_join(groups, b"")
