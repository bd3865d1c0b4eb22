"""Parse and validate landed feed responses.

Each response is accepted or rejected as a whole. Otherwise a truncated body or a type mismatch
would overwrite stored rows with partially parsed data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from heliospark.functions.columns import ColumnLike, any_of
from heliospark.functions.json_text import parse_objects
from heliospark.functions.times import timestamp_ntz_literal, to_utc
from heliospark.schemas import FEED_RESPONSES, FEEDS, RawTable, make_schema

ACCEPTED = "accepted"
HTTP_OK = 200

# Bodies are many times larger once decompressed, so use small row groups and input splits.
RESPONSE_SPLIT_BYTES = 4 * 2**20
RESPONSE_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(RESPONSE_SPLIT_BYTES),
}

_ViolationCheck = Callable[[Column, RawTable], Column]


def to_feed_responses(responses: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert successful responses, numbered by `request_no`, to `feed_responses` rows.

    Response IDs increase with `fetched_at`, so later fetches take precedence when loaded.
    """
    first_id = (to_utc(fetched_at) - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return responses.withColumns(
        {
            "response_id": F.col("request_no") + first_id,
            "fetched_at": timestamp_ntz_literal(fetched_at),
            "http_status": F.lit(HTTP_OK),
        }
    ).select(*FEED_RESPONSES.columns)


def validate_responses(
    responses: DataFrame, feeds: Iterable[str] = tuple(FEEDS)
) -> DataFrame:
    """Parse each body once with its feed's schema, and add `verdict` and `record_count`.

    `verdict` is set by the first matching rule:

    - `unknown_feed`: the feed is not FLR, CME or GST;
    - `http_error`: the status is missing or isn't 200;
    - `malformed`: the body isn't one complete JSON array of objects;
    - `wrong_type`: a numeric, boolean or child array field at any level has a type mismatch;
    - `missing_key`: an event, analysis or model run has no key;
    - `accepted`.

    Use `accepted_records` to read the parsed records from the result.

    Args:
        feeds: Feeds to validate. If this is only a subset, all other responses are filtered out.
    """
    feeds = tuple(sorted(set(feeds)))
    return (
        filter_by_feeds(responses, feeds)
        .withColumns({_records_column(feed): _parse_body(feed) for feed in feeds})
        .withColumn("verdict", _verdict(feeds))
        .withColumn(
            "record_count", F.when(is_accepted(), _parsed_size(feeds)).cast("bigint")
        )
    )


def filter_by_feeds(responses: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Filter responses by feed. Selecting all feeds also keeps responses from unknown feeds."""
    feeds = sorted(set(feeds))
    return (
        responses.filter(F.col("feed").isin(*feeds))
        if len(feeds) < len(FEEDS)
        else responses
    )


def is_accepted() -> Column:
    """Return a predicate matching responses that passed validation."""
    return F.col("verdict") == ACCEPTED


def accepted_records(feed: str) -> Column:
    """Return a response's nested records, or null if it was rejected or is from another feed."""
    return F.when(is_accepted(), F.col(_records_column(feed)))


def record_schema(levels: Sequence[RawTable]) -> StructType:
    """Build the schema for records at the first of `levels`, including nested child arrays."""
    table, *child_levels = levels
    derived_columns = {table.key, table.parent.key} if table.parent else {table.key}
    types = (
        {table.key_field: table.schema[table.key].dataType} if table.key_field else {}
    )
    types |= {
        field.name: field.dataType
        for field in table.schema
        if field.name not in derived_columns
    }
    types |= dict.fromkeys(table.json_columns, VariantType())
    if child_levels:
        types[child_levels[0].list_field] = ArrayType(record_schema(child_levels))
    return make_schema(**types)


def _records_column(feed: str) -> str:
    return f"{feed.lower()}_records"


@cache
def _parse_body(feed: str) -> Column:
    should_parse = (F.col("feed") == feed) & (F.col("http_status") == HTTP_OK)
    return F.when(should_parse, parse_objects("body", record_schema(FEEDS[feed])))


def _parsed_size(feeds: Sequence[str]) -> Column:
    return F.coalesce(*(F.array_size(_records_column(feed)) for feed in feeds))


@cache
def _verdict(feeds: tuple[str, ...]) -> Column:
    def has_violation(check: _ViolationCheck) -> Column:
        return any_of(
            _any_object_violates(_records_column(feed), FEEDS[feed], check)
            for feed in feeds
        )

    # Reparse only failed bodies, with an empty schema, to tell malformed JSON from type mismatches.
    parse_error = F.when(
        parse_objects("body", make_schema()).isNull(), "malformed"
    ).otherwise("wrong_type")
    return (
        F.when(F.isnull("feed") | ~F.col("feed").isin(*feeds), "unknown_feed")
        .when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(_parsed_size(feeds).isNull(), parse_error)
        .when(has_violation(_is_null_object), "wrong_type")
        .when(has_violation(_is_missing_key), "missing_key")
        .otherwise(ACCEPTED)
    )


def _any_object_violates(
    objects: ColumnLike, levels: Sequence[RawTable], check: _ViolationCheck
) -> Column:
    table, *child_levels = levels

    def check_recursively(item: Column) -> Column:
        if not child_levels:
            return check(item, table)
        return check(item, table) | _any_object_violates(
            item[child_levels[0].list_field], child_levels, check
        )

    return F.exists(objects, check_recursively)


def _is_null_object(item: Column, _: RawTable) -> Column:
    return item.isNull()


def _is_missing_key(item: Column, table: RawTable) -> Column:
    return item[table.key_field].isNull() if table.key_field else F.lit(False)
