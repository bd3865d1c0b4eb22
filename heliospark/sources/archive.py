"""Parse archive documents: JSON files that each contain an array of published events."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from heliospark.functions.columns import ColumnLike
from heliospark.functions.json_text import parse_objects, variant_to_number
from heliospark.schemas import EVENT_COLUMNS, TEXT, make_schema
from heliospark.storage.scratch import cached

log = logging.getLogger(__name__)

# A non-numeric severity becomes null instead of invalidating the whole file.
_ENTRY_SCHEMA = make_schema(
    **dict.fromkeys(EVENT_COLUMNS, TEXT) | {"severity_score": VariantType()}
)


def parse_document(content: ColumnLike) -> Column:
    """Parse a document's entries, returning null unless it is one complete JSON array of objects."""
    return parse_objects(content, _ENTRY_SCHEMA)


def explode_entries(
    documents: DataFrame, entries_col: ColumnLike, id_col: str
) -> DataFrame:
    """Explode parsed documents into one row per raw entry, with a zero-based `entry_pos`."""
    entries = documents.select(
        id_col, F.posexplode(entries_col).alias("entry_pos", "entry")
    )
    return entries.select(id_col, "entry_pos", "entry.*").withColumn(
        "severity_score", variant_to_number(F.col("severity_score"))
    )


@contextmanager
def document_entries(documents: DataFrame) -> Iterator[DataFrame]:
    """Parse documents once and yield their entries, with `file_id` and `entry_pos`.

    Corrupt documents are skipped entirely, with a warning for each.
    """
    parsed = documents.select(
        "file_id",
        "file_name",
        F.isnull("content").alias("is_unreadable"),
        parse_document("content").alias("entries"),
    )
    with cached(parsed):
        corrupt_files = parsed.filter(F.isnull("entries")).select(
            "file_name", "is_unreadable"
        )
        # Shuffle so all documents are parsed in parallel before names are streamed to the driver.
        for file_name, is_unreadable in corrupt_files.hint(
            "rebalance"
        ).toLocalIterator():
            warn_skipped_document(file_name, is_unreadable=is_unreadable)
        yield explode_entries(parsed, "entries", "file_id")


def warn_skipped_document(file_name: str, *, is_unreadable: bool) -> None:
    """Log a warning with the reason a document was skipped."""
    reason = "unreadable" if is_unreadable else "malformed"
    log.warning("archive file %s is %s and counts as empty", file_name, reason)
