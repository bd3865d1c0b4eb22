"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliospark.functions.columns import ColumnLike, evaluate_once

WORD = r"[^\x20\x09-\x0D]+"

# Optional scheme and userinfo, then the capture groups: host, port, path, query.
_URL = (
    r"(?s)^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)(?:\?([^#]*))?"
)
_URL_PARTS = ("host", "port", "path", "query")


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: ColumnLike) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def text_digest(text: ColumnLike) -> Column:
    """The SHA-256 of a text as bytes, which stands for it in joins. Null counts as empty."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def url_part(url: ColumnLike, part: str) -> Column:
    """Parse any string as a URL and return its `host`, `port`, `path` or `query`; empty if none."""
    return F.regexp_extract(null_to_empty(url), _URL, _URL_PARTS.index(part) + 1)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array, such as a cumulative sum.

    The stride doubles each round, so the cost is O(n log n) rather than O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        rounds = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(rounds, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return evaluate_once(values, scan)
