"""Fetch a large date range from the remote catalogue using parallel requests on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliospark.schemas import FEEDS
from heliospark.sources import feed_service
from heliospark.sources.feed_service import FeedService
from heliospark.sources.feeds import to_feed_responses

# Pickle the client by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(feed_service)


def plan_requests(
    spark: SparkSession,
    start: date,
    end: date,
    *,
    slice_days: int = 1,
    feeds: Iterable[str] = tuple(FEEDS),
    parts: int = 1,
) -> DataFrame:
    """Build one numbered request per date slice, feed and part, from `start` through `end`."""
    if end < start or slice_days < 1:
        raise ValueError(
            "the range must not be empty, and a slice must span at least a day"
        )
    feeds = list(feeds)
    num_slices = (end - start).days // slice_days + 1
    slice_start = F.date_add(
        F.lit(start), (F.floor(F.col("id") / parts) * slice_days).cast("int")
    )
    exploded_feeds = F.posexplode(F.lit(feeds)).alias("place", "feed")
    feed_slices = spark.range(num_slices * parts).select("id", exploded_feeds)
    return feed_slices.select(
        (F.col("id") * len(feeds) + F.col("place")).alias("request_no"),
        "feed",
        slice_start.alias("start_date"),
        F.least(F.date_add(slice_start, slice_days - 1), F.lit(end)).alias("end_date"),
        (F.col("id") % parts).alias("part"),
    )


def fetch_responses(
    requests: DataFrame,
    service: FeedService,
    fetched_at: datetime,
    connections: int = 8,
) -> DataFrame:
    """Execute the requests and return `feed_responses` rows. Any failed request fails the job.

    Args:
        connections: Number of tasks, which limits the number of concurrent requests.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                body = service.get(
                    request["feed"],
                    request["start_date"],
                    request["end_date"],
                    request["part"],
                )
                yield batch.slice(row_index, 1).append_column(
                    "body", pa.array([body], pa.string())
                )

    responses = requests.repartition(connections, "request_no").mapInArrow(
        fetch_partition, requests.withColumn("body", F.lit(None).cast("string")).schema
    )
    return to_feed_responses(responses, fetched_at)
