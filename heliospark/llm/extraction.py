"""Extract the main text of web pages by wrapper induction.

Each page is parsed once. A host's distinct tree shapes are aligned in bounded groups, and the
resulting wrappers are merged recursively into one per host (see `wrappers`). Spark then aggregates
per-slot statistics over the host's deduplicated articles and uses them to extract each page's text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliospark.llm import wrappers
from heliospark.llm.arrays import Batches, split_batches_by_bytes
from heliospark.llm.columns import null_to_empty, text_digest, url_part
from heliospark.llm.page_copies import (
    PASSAGE,
    deduplicate_pages,
    extract_passages,
    hash_text,
)
from heliospark.llm.page_trees import (
    HEADER_TITLE,
    PROSE_TAGS,
    Node,
    pack_tree,
    parse_page,
    unpack_tree,
)
from heliospark.llm.working_tables import Store, working_tables
from heliospark.operators.joins import lookup_join
from heliospark.storage.scratch import materialize

GROUP_PAGES = 64

_BATCH_BYTES = 2**20
_CACHED_LAYOUTS = 64
# `page` is a hash of the HTML and `layout` a hash of the tree shape, both scoped to the host. Nodes
# are indexed in `Node.walk` order.
_PARSED_SCHEMA = f"""
    page_id long, url string, host long, page long, layout binary, tree string, shape string,
    classes array<string>, comments array<int>, passages array<{PASSAGE}>,
    blocks array<struct<node: int, box: int, text: long, prose: double, in_header: boolean>>
"""
_ALIGNED_SCHEMA = (
    "host long, layout binary, group binary, slots array<int>, shape string"
)
_RESULT_SCHEMA = "page_id long, url string, text string"

_Rows = Iterator[list[dict]]


def extract_main_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """Return each row's `page_id`, `url` and the article `text` extracted from its full `html`.

    Removes the site template and anything marked up as a menu, header, footer, sidebar, notice,
    advert, form, script or comment, even if it varies between pages. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines.

    Null or empty pages yield an empty string. Pages without a URL are grouped under one host.
    Duplicate rows and page copies count once during template detection. If a host has only one
    page, extraction relies on that page's markup and text alone. Other columns are ignored.

    Args:
        group_pages: Approximate number of distinct page shapes to align per group. Template
            statistics are always computed over the whole host.
    """
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").alias("html"),
        F.xxhash64(F.lower(url_part("url", "host"))).alias("host"),
    )
    with working_tables(pages.sparkSession) as store:
        parsed = materialize(
            _map_batches(pages_with_host, _parse_batches, _PARSED_SCHEMA)
        )
        layouts = _assign_host_slots(
            store(_get_layout_shapes(parsed)), max(group_pages, 2), store
        )
        unique_pages = (
            parsed.select("page", "layout", "comments", "blocks")
            .dropDuplicates(["page"])
            .join(
                store(deduplicate_pages(parsed, store)).hint("merge"),
                "page",
                "left_semi",
            )
        )
        slot_stats = _compute_slot_stats(
            store(lookup_join(unique_pages, layouts, "layout")), store
        )
        nodes = layouts.select(
            "host", "layout", F.posexplode("slots").alias("node", "slot")
        )
        node_stats = F.struct(
            "node", "pages", "holds_comments", "varies", "varying_prose", "texts"
        )
        templates = materialize(
            lookup_join(nodes, slot_stats, ["host", "slot"], "inner")
            .groupBy("layout")
            .agg(F.to_json(F.collect_list(node_stats)).alias("template"))
        )
    trees = parsed.select("page_id", "url", "layout", "tree")
    return _map_batches(
        lookup_join(trees, templates, "layout"), _extract_text_batches, _RESULT_SCHEMA
    )


def _get_layout_shapes(parsed: DataFrame) -> DataFrame:
    """Return each `layout` with its `host`, `shape` and `unique` (single-page) classes."""
    unique_classes = (
        parsed.select("host", "page", "layout", F.explode("classes").alias("label"))
        .groupBy("host", "label")
        .agg(
            (F.min("page") == F.max("page")).alias("is_unique"),
            F.min("layout").alias("layout"),
        )
        .where("is_unique")
        .groupBy("layout")
        .agg(F.collect_list("label").alias("unique"))
    )
    return lookup_join(
        parsed.select("host", "layout", "shape").distinct(), unique_classes, "layout"
    )


def _assign_host_slots(shapes: DataFrame, group_size: int, store: Store) -> DataFrame:
    """Return each `layout` with its `host` and the `slots` its nodes map to in the host wrapper."""
    group_counts = shapes.groupBy("host").agg(
        F.ceil(F.count("*") / group_size).alias("groups")
    )
    salt = F.pmod(F.xxhash64("layout"), F.col("groups"))
    grouped = (
        lookup_join(shapes, group_counts, "host")
        .withColumn("group", text_digest(F.concat_ws(" ", "host", salt)))
        .repartition("group")
        .sortWithinPartitions("group", F.desc(F.length("shape")), "shape")
    )
    aligned = store(_map_batches(grouped, _align_layouts, _ALIGNED_SCHEMA))
    layouts = aligned.where("shape IS NULL")
    group_wrappers = aligned.where("shape IS NOT NULL")
    if group_wrappers.isEmpty():
        return layouts.select("host", "layout", "slots")

    null_classes = F.lit(None).cast("array<string>").alias("unique")
    merged = _assign_host_slots(
        group_wrappers.select("host", "layout", "shape", null_classes),
        group_size,
        store,
    )
    slot_mapping = merged.select(
        F.col("layout").alias("group"), F.col("slots").alias("moves")
    )
    slots = F.transform("slots", lambda slot: F.coalesce(F.get("moves", slot), slot))
    return store(
        lookup_join(layouts, slot_mapping, "group").select(
            "host", "layout", slots.alias("slots")
        )
    )


def _compute_slot_stats(unique_pages: DataFrame, store: Store) -> DataFrame:
    """Aggregate `Slot` statistics by `host` and `slot`, keeping only candidate template `texts`."""

    def get_slot(node_col: str) -> Column:
        return F.get("slots", F.col(node_col))

    keys = ["host", "slot"]
    slots = store(
        unique_pages.select(
            "host", "comments", F.posexplode("slots").alias("node", "slot")
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("pages"),
            F.max(F.array_contains("comments", F.col("node"))).alias("holds_comments"),
        )
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    prose = F.col("prose").cast("decimal(18,6)")
    text_counts = (
        unique_pages.select("host", "slots", F.inline("blocks"))
        .withColumns({"slot": get_slot("node"), "box": get_slot("box")})
        .groupBy(*keys, "box", "in_header", "text")
        .agg(F.count("*").alias("count"), F.sum(prose).alias("prose"))
    )
    min_support = F.greatest(
        F.lit(wrappers.MIN_SUPPORT), wrappers.MIN_SUPPORT_RATIO * F.col("pages")
    )
    is_constant = F.col("count") >= min_support
    text_stats = store(
        lookup_join(text_counts, slots, keys)
        .groupBy(*keys, "box", "in_header")
        .agg(
            (F.count("*") > 1).alias("varies"),
            F.collect_list(F.when(is_constant, F.array("text", "count"))).alias(
                "texts"
            ),
            F.sum(F.when(~is_constant, F.col("prose"))).alias("prose"),
        )
    )
    container_stats = (
        text_stats.where("varies OR NOT in_header")
        .groupBy("host", F.col("box").alias("slot"))
        .agg(F.sum("prose").cast("double").alias("prose"))
    )
    return (
        slots.join(text_stats.select(*keys, "varies", "texts"), keys, "left")
        .join(container_stats, keys, "left")
        .withColumn("varying_prose", F.col("prose") / F.col("pages"))
        .fillna({"varies": False, "varying_prose": 0.0})
    )


def _map_batches(
    df: DataFrame, func: Callable[[Batches], _Rows], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def to_record_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema) for rows in func(batches)
        )

    return df.mapInArrow(to_record_batches, schema_ddl)


def _parse_batches(batches: Batches) -> _Rows:
    for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        yield [
            row | _extract_page_features(row["host"], row["html"])
            for row in batch.to_pylist()
        ]


def _extract_page_features(host: int, html: str) -> dict:
    tree = parse_page(html)
    shape = json.dumps(wrappers.tree_shape(tree))
    return {
        "page": hash_text(f"{host} {html}"),
        "layout": xxhash.xxh3_128_digest(f"{host} {shape}".encode()),
        "tree": json.dumps(pack_tree(tree), ensure_ascii=False, separators=(",", ":")),
        "shape": shape,
        "classes": sorted(wrappers.get_container_classes(tree)),
        "comments": [
            i
            for i, node in enumerate(tree.walk())
            if wrappers.looks_like_comments(node)
        ],
        "passages": extract_passages(tree),
        "blocks": list(_blocks(tree)),
    }


def _blocks(tree: Node) -> Iterator[tuple]:
    """Yield each node's distinct text hashes and the prose length they add to their container."""
    containers: dict[Node, tuple[int, int]] = {}
    for node_idx, node in enumerate(tree.walk()):
        container_idx, repeats = (
            containers[node] if node.tag in PROSE_TAGS else (node_idx, node.repeats)
        )
        containers.update(dict.fromkeys(node.children, (container_idx, repeats)))
        unlinked_chars: dict[str, int] = {}
        for block in node.blocks:
            unlinked_chars[block.text] = (
                unlinked_chars.get(block.text, 0) + block.unlinked
            )
        for text, n_chars in unlinked_chars.items():
            yield node_idx, container_idx, hash_text(
                text
            ), n_chars / repeats, node.label == HEADER_TITLE


def _align_layouts(batches: Batches) -> _Rows:
    """Yield a `slots` row per layout and a `shape` row per wrapper that still needs merging."""
    rows = (
        row
        for batch in split_batches_by_bytes(batches, "shape", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for (host, group, n_groups), group_rows in groupby(
        rows, itemgetter("host", "group", "groups")
    ):
        layouts = list(group_rows)
        wrapper, slots = wrappers.align_shapes(
            (json.loads(row.pop("shape")), set(row["unique"] or ())) for row in layouts
        )
        yield [
            row | {"slots": layout_slots} for row, layout_slots in zip(layouts, slots)
        ]
        if n_groups > 1:
            yield [{"host": host, "layout": group, "shape": json.dumps(wrapper)}]


def _extract_text_batches(batches: Batches) -> _Rows:
    get_slots = lru_cache(_CACHED_LAYOUTS)(_read_slots)
    for batch in split_batches_by_bytes(batches, "tree", _BATCH_BYTES):
        rows = batch.to_pylist()
        for row in rows:
            tree = unpack_tree(json.loads(row["tree"]))
            slots = get_slots(row["template"] or "[]")
            for node_idx, node in enumerate(tree.walk()):
                node.slot = slots.get(node_idx) or wrappers.Slot(node.label)
                node.slot.label = node.label
            row["text"] = wrappers.extract_article_text(tree)
        yield rows


def _read_slots(template: str) -> dict[int, wrappers.Slot]:
    """Deserialize a layout's template into unlabelled slots, keyed by node index."""
    slots = {}
    for stats in json.loads(template):
        slot = slots[stats["node"]] = wrappers.Slot("")
        slot.pages, slot.holds_comments = stats["pages"], stats["holds_comments"]
        slot.varies, slot.varying_prose = stats["varies"], stats["varying_prose"]
        slot.texts.update(dict(stats.get("texts", ())))
    return slots
