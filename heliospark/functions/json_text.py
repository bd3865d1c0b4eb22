"""Strict parsing of JSON arrays in string columns."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from heliospark.functions.columns import ColumnLike, as_column, evaluate_once
from heliospark.schemas import TEXT, make_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def parse_array(text: ColumnLike, element_type: DataType) -> Column:
    """Parse exactly one complete JSON array of `element_type`, or return null.

    On its own, `from_json` ignores trailing text, wraps a single object in an array and nulls out
    fields of the wrong type. To detect this, the text is parsed as a map value between two sentinel
    keys. Any extra content adds a key or displaces a sentinel. The sentinels are random, so the
    input cannot forge them.
    """
    prefix = F.lit(f'{{"marked":{{"{_OPENING}":')
    suffix = F.lit(f',"{_CLOSING}":null}}}}')
    schema = make_schema(marked=MapType(TEXT, ArrayType(element_type)), damage=TEXT)

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["marked"]) == F.lit([_OPENING, _CLOSING])
        is_valid = has_expected_keys & parsed["damage"].isNull()
        return F.when(is_valid, F.get(F.map_values(parsed["marked"]), 0))

    envelope = F.concat(prefix, as_column(text), suffix)
    return evaluate_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_objects(text: ColumnLike, schema: StructType) -> Column:
    """Parse exactly one complete JSON array of objects matching `schema`, or return null."""
    return evaluate_once(
        parse_array(text, schema),
        lambda objects: F.when(F.forall(objects, F.isnotnull), objects),
    )


def extract_string_values(text: ColumnLike, field_name: str) -> Column:
    """Extract a field's string values from a JSON array of objects; empty for other input."""
    values = parse_objects(text, make_schema(**{field_name: VariantType()}))[field_name]
    strings = F.filter(values, lambda value: F.schema_of_variant(value) == "STRING")
    return F.coalesce(strings.cast("array<string>"), F.array().cast("array<string>"))


def is_array_or_json_null(text: ColumnLike) -> Column:
    """Check whether the text is exactly one complete JSON array or JSON `null`."""
    is_json_null = F.btrim(text, F.lit(" \t\r\n")) == "null"
    # Try an empty schema first: skipping objects is much cheaper than converting them to strings.
    is_object_array = parse_array(text, make_schema()).isNotNull()
    return is_json_null | is_object_array | parse_array(text, TEXT).isNotNull()


def variant_to_json(value: Column) -> Column:
    """Serialize a VARIANT to JSON, returning null for SQL null or JSON `null`."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def variant_to_number(value: Column) -> Column:
    """Cast a numeric VARIANT to double. Other values, including quoted numbers, become null."""
    return F.to_json(value).try_cast("double")
