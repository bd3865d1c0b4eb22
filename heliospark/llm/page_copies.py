"""Remove a site's near-duplicate pages, which would make article text look like template text.

Each block is fingerprinted with min-hashes drawn from its whole length, and counts as new if most
of them do not occur in earlier blocks. A page is a distinct article if over 10% of its text is new.
Text shared with earlier pages is excluded from the denominator, so a long template can't mask a
short article. However, a page that adds only one line, or adds text under a previously seen title,
is measured against its full text, since that suggests a date or advert next to a duplicate article.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.llm.page_trees import HEADER_TITLE, Node
from heliospark.llm.working_tables import Store
from heliospark.operators.frames import union_by_name

PASSAGE = (
    "struct<length: int, is_title: boolean, is_headline: boolean, marks: array<long>>"
)

_NEW_TEXT_SHARE = 0.1
_LINE_CHARACTERS = 80
_SHINGLE_BYTES = 24
_PART_SHINGLES = 32
_MAX_PARTS = 6
_HASH_SHARDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_Number = int | Column


class Passage(NamedTuple):
    """A text block's fingerprint. `marks` holds the full-text hash, followed by shingle hashes."""

    length: int
    is_title: bool
    is_headline: bool
    marks: list[int]


def hash_text(text: str) -> int:
    """Return a signed 64-bit hash of the text, for use as a key when counting."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


def extract_passages(tree: Node) -> list[Passage]:
    """Return one passage for each distinct block text in a page."""
    nodes_by_text = {block.text: node for node in tree.walk() for block in node.blocks}
    return [
        Passage(
            len(text),
            _is_title(node),
            node.tag in ("h1", "h2"),
            _compute_passage_hashes(text),
        )
        for text, node in nodes_by_text.items()
    ]


def deduplicate_articles(trees: Iterable[Node]) -> Iterator[Node]:
    """Yield the pages that are not near-duplicates of earlier ones."""
    seen: set[int] = set()
    for tree in trees:
        new_chars = new_headline_chars = unshared_chars = total_chars = num_titles = 0
        for (
            length,
            is_title,
            is_headline,
            (text_hash, *shingle_hashes),
        ) in extract_passages(tree):
            total_chars += length
            num_titles += is_title
            if text_hash not in seen:
                unshared_chars += length
                if _is_new_passage(
                    len(set(shingle_hashes) - seen), len(shingle_hashes)
                ):
                    new_chars += length
                    new_headline_chars += length * is_headline
            seen.update([text_hash, *shingle_hashes])
        if _is_distinct_page(
            new_chars, new_headline_chars, unshared_chars, total_chars, num_titles
        ):
            yield tree


def deduplicate_pages(pages: DataFrame, store: Store) -> DataFrame:
    """Return each `page` that is not a near-duplicate of earlier pages on the same `host`.

    Pages are ordered by `page` and compared by their `passages`. Shuffling all hashes at once would
    take more space than the compressed pages, so they are processed one shard at a time, and
    `store` frees each shard's shuffle data before the next.
    """
    first_occurrences = union_by_name(
        store(_find_first_occurrences(pages, shard)) for shard in range(_HASH_SHARDS)
    )
    unshared_passages = (
        first_occurrences.repartition("page")
        .select("page", F.explode("places").alias("place"))
        .groupBy("page", F.shiftright("place", 1).alias("pos"))
        .agg(
            F.max(F.col("place") % 2).alias("wholes"),
            (F.count("*") - 1).alias("unseen"),
        )
        .filter("wholes > 0")
    )
    page_summaries = pages.select(
        "page",
        F.aggregate("passages.length", F.lit(0), lambda acc, x: acc + x).alias("total"),
        F.array_contains("passages.is_title", True).cast("int").alias("titles"),
        F.col("passages.length").alias("lengths"),
        F.col("passages.is_headline").alias("headlines"),
        F.transform("passages.marks", lambda hashes: F.size(hashes) - 1).alias("parts"),
    ).dropDuplicates(["page"])
    length, is_headline, num_hashes = (
        F.get(name, "pos") for name in ("lengths", "headlines", "parts")
    )
    new_chars = length * _is_new_passage(F.col("unseen"), num_hashes).cast("int")
    page_stats = (
        unshared_passages.join(page_summaries.hint("merge"), "page")
        .groupBy("page", "total", "titles")
        .agg(
            F.sum(new_chars).alias("new"),
            F.sum(new_chars * is_headline.cast("int")).alias("new_headlines"),
            F.sum(length).alias("unshared"),
        )
    )
    stat_cols = map(F.col, ("new", "new_headlines", "unshared", "total", "titles"))
    return page_stats.filter(_is_distinct_page(*stat_cols)).select("page")


def _find_first_occurrences(pages: DataFrame, shard: int) -> DataFrame:
    """For one hash shard, return each `page` with the `places` of the hashes first seen in it.

    Each entry in `places` is encoded as twice the passage index, plus one for the full-text hash.
    """
    is_text_hash = (F.col("n") == 0).cast("int")
    return (
        pages.select(
            "host", "page", F.posexplode("passages.marks").alias("pos", "marks")
        )
        .select("host", "page", "pos", F.posexplode("marks").alias("n", "mark"))
        .withColumn("mark", F.xxhash64("host", "mark", is_text_hash))
        .filter(F.pmod("mark", F.lit(_HASH_SHARDS)) == shard)
        .groupBy("mark")
        .agg(
            F.min(
                F.struct("page", (2 * F.col("pos") + is_text_hash).alias("place"))
            ).alias("holder")
        )
        .groupBy("holder.page")
        .agg(F.collect_list("holder.place").alias("places"))
    )


def _is_title(node: Node) -> bool:
    return node.tag == "h1" and node.label != HEADER_TITLE


def _is_new_passage(num_unseen: _Number, num_hashes: _Number) -> bool | Column:
    return 3 * num_unseen > 2 * num_hashes


def _is_distinct_page(
    new_chars: _Number,
    new_headline_chars: _Number,
    unshared_chars: _Number,
    total_chars: _Number,
    num_titles: _Number,
) -> bool | Column:
    has_body = (new_chars > _LINE_CHARACTERS) & (new_chars > new_headline_chars)
    is_article = has_body & ((new_headline_chars > 0) | (num_titles == 0))
    return (new_chars > _NEW_TEXT_SHARE * total_chars) | is_article & (
        new_chars > _NEW_TEXT_SHARE * unshared_chars
    )


def _compute_passage_hashes(text: str) -> list[int]:
    """Return the text hash, the first and last shingle hashes, and each equal part's min-hash."""
    data = text.encode(errors="surrogatepass").ljust(_SHINGLE_BYTES)
    num_shingles = len(data) - _SHINGLE_BYTES + 1
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(0, _SHINGLE_BYTES, 8):
        hashes = (
            hashes ^ np.ndarray(num_shingles, "<u8", data, offset, (1,))
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    shingles = hashes.view(np.int64)
    num_parts = min(max(num_shingles // _PART_SHINGLES, 1), _MAX_PARTS)
    min_hashes = np.minimum.reduceat(
        shingles, [num_shingles * part // num_parts for part in range(num_parts)]
    )
    return [
        hash_text(text),
        *{shingles.item(0), shingles.item(-1), *min_hashes.tolist()},
    ]
