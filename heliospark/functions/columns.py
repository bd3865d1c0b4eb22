"""General helpers for column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def nan_to_null(number: ColumnLike) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def finite_or_null(number: ColumnLike) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so `func` can reuse its result."""
    return F.get(F.transform(F.array(expr), func), 0)
