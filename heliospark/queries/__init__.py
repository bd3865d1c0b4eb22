"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

The data directory holds the input tables as `<table>.parquet`, or is a warehouse or site written by
the jobs. Batch queries that write output take an optional `output_dir`, which defaults to a
temporary directory that lasts until the application ends.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from heliospark.queries import (
    analytics,
    archive,
    feeds,
    forecasts,
    live,
    loads,
    publishing,
    staging,
    streams,
    warehouse,
)

TOPICS = (
    feeds,
    loads,
    staging,
    warehouse,
    publishing,
    archive,
    analytics,
    live,
    streams,
    forecasts,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in topic order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
