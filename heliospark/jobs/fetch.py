"""Fetch the feeds and write the responses to the landing directory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from heliospark.functions.times import to_utc
from heliospark.plans.flatten import TRAILING_DAYS
from heliospark.sources.feed_service import FeedService
from heliospark.sources.remote import fetch_responses, plan_requests
from heliospark.sources.saved_answers import read_saved_responses
from heliospark.storage.landing import land_run

# A daily run's date range fits in one slice, so its responses share an end date and form one load.
SLICE_DAYS = TRAILING_DAYS + 1


def fetch_feeds(
    spark: SparkSession,
    service: FeedService,
    landing_dir: str,
    run_time: datetime,
    *,
    start: date | None = None,
    end: date | None = None,
    slice_days: int = SLICE_DAYS,
    connections: int = 8,
) -> None:
    """Fetch the three feeds for a date range and append the responses to the landing directory.

    The range defaults to the run's UTC date and the previous seven days, so consecutive runs
    overlap and pick up revisions. If any request fails, nothing is written. Reruns, such as
    scheduler retries, are idempotent: a run that has already landed fetches and writes nothing.
    """
    end = end or to_utc(run_time).date()
    start = start or end - timedelta(days=TRAILING_DAYS)
    requests = plan_requests(
        spark, start, end, slice_days=slice_days, parts=service.parts
    )
    land_run(
        fetch_responses(requests, service, run_time, connections), landing_dir, run_time
    )


def land_saved_answers(
    spark: SparkSession, responses_dir: str, landing_dir: str, run_time: datetime
) -> None:
    """Ingest saved JSON responses into the landing directory as if they had just been fetched."""
    land_run(
        read_saved_responses(spark, responses_dir, run_time), landing_dir, run_time
    )
