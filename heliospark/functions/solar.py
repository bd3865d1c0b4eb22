"""Column expressions for flare classes, solar disc coordinates and events' JSON array fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, as_column
from heliospark.functions.json_text import extract_string_values
from heliospark.functions.times import parse_feed_time

# Base-10 exponent of the peak X-ray flux for each flare class letter, in watts per square metre.
FLUX_EXPONENTS = {"A": -8, "B": -7, "C": -6, "M": -5, "X": -4}
MAJOR_CLASSES = ("M", "X")

_DECIMAL_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_VALID_CLASS = r"\A[ABCMX]\d+(\.\d+)?\z"
_LOCATION = r"\A[NS](\d{1,2})[EW](\d{1,3})\z"


def class_letter(class_type: ColumnLike) -> Column:
    """Return the first character of a flare class like `M2.3`, without validating it."""
    return F.substring(class_type, 1, 1)


def class_magnitude(class_type: ColumnLike) -> Column:
    """Return the numeric suffix, or null. Values are comparable only within a class letter."""
    suffix = F.substr(as_column(class_type), F.lit(2))
    return F.when(suffix.rlike(_DECIMAL_NUMBER), suffix.try_cast("double"))


def is_major_class(class_type: ColumnLike) -> Column:
    """Check whether the flare is in one of the two strongest classes, M or X."""
    return class_letter(class_type).isin(*MAJOR_CLASSES)


def is_valid_class(class_type: ColumnLike) -> Column:
    """Check whether the value is exactly a class letter followed by an unsigned decimal number."""
    return as_column(class_type).rlike(_VALID_CLASS)


def flux(class_type: ColumnLike) -> Column:
    """Return the peak flux in watts per square metre, or null for an invalid class."""
    return _flux_string(class_type).try_cast("double")


def flux_desc_key(class_type: ColumnLike) -> Column:
    """Build an ascending sort key for descending flux, precise enough to tie `C10.0` and `M1.0`."""
    return F.struct(
        -flux(class_type), -_flux_string(class_type).try_cast("decimal(38,32)")
    )


def parse_disc_position(location: ColumnLike) -> tuple[Column, Column]:
    """Parse a location like `S05E110` into latitude and longitude, with south and east negative.

    Both are null if the format doesn't match exactly or either coordinate is out of range.
    """
    location = as_column(location)
    latitude, longitude = (
        F.when(
            location.rlike(_LOCATION), F.regexp_extract(location, _LOCATION, group)
        ).cast("int")
        for group in (1, 2)
    )
    in_range = (latitude <= 90) & (longitude <= 180)
    return (
        F.when(in_range, latitude * F.when(location.contains("S"), -1).otherwise(1)),
        F.when(in_range, longitude * F.when(location.contains("E"), -1).otherwise(1)),
    )


def linked_ids(linked_events: ColumnLike) -> Column:
    """Extract event IDs from a JSON array of linked events, keeping duplicates."""
    return extract_string_values(linked_events, "activityID")


def instrument_names(instruments: ColumnLike) -> Column:
    """Extract the distinct names from a JSON array of instruments."""
    return F.array_distinct(extract_string_values(instruments, "displayName"))


def notification_times(sent_notifications: ColumnLike) -> Column:
    """Extract the valid issue timestamps from a JSON array of notifications."""
    raw_times = extract_string_values(sent_notifications, "messageIssueTime")
    return F.array_compact(F.transform(raw_times, parse_feed_time))


def _flux_string(class_type: ColumnLike) -> Column:
    """Format the flux in scientific notation. Parsing it rounds once; multiplying rounds twice."""
    class_type = as_column(class_type)
    exponents = F.create_map(
        *(F.lit(item) for pair in FLUX_EXPONENTS.items() for item in pair)
    )
    exponent = exponents[class_letter(class_type)].cast("string")
    flux_text = F.concat(F.substr(class_type, F.lit(2)), F.lit("e"), exponent)
    return F.when(is_valid_class(class_type), flux_text)
