"""Tests for feed fetching with stub transports. The access key is a dummy value."""

import json
from datetime import date, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException, PythonException

from heliospark.jobs.fetch import fetch_feeds, land_saved_answers
from heliospark.jobs.load import load_responses
from heliospark.schemas import FEED_RESPONSES, IMPACTS
from heliospark.sources import feed_service
from heliospark.sources.feed_service import TOKEN_VARIABLE, FeedService, FetchError
from heliospark.sources.remote import plan_requests
from heliospark.sources.tables import read_files
from heliospark.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows

URL = "https://catalogue.example/events"
ACCESS_KEY = "made-up-access-key"
DAY = date(2024, 3, 1)


@pytest.fixture
def access_key(monkeypatch):
    monkeypatch.setenv(TOKEN_VARIABLE, ACCESS_KEY)


def make_stub_service(*statuses):
    """Return a service that responds with `statuses` in order, and its list of requested URLs."""
    requested_urls = []

    def transport(url, _):
        requested_urls.append(url)
        return statuses[len(requested_urls) - 1], "[]"

    return FeedService(URL, backoff_seconds=0, transport=transport), requested_urls


@pytest.mark.usefixtures("access_key")
def test_transient_failures_are_retried():
    service, requested_urls = make_stub_service(None, 429, 200)
    assert service.get("CME", DAY, DAY) == "[]"
    request = urlsplit(requested_urls[-1])
    assert request.path == "/events/CME"
    assert parse_qs(request.query) == {
        "startDate": ["2024-03-01"],
        "endDate": ["2024-03-01"],
        "api_key": [ACCESS_KEY],
    }


@pytest.mark.usefixtures("access_key")
@pytest.mark.parametrize("statuses", [(403,), (500, 503, 500)])
def test_persistent_failures_raise_fetch_error(statuses):
    service, requested_urls = make_stub_service(*statuses)
    with pytest.raises(FetchError, match=f"HTTP status {statuses[-1]}"):
        service.get("FLR", DAY, DAY)
    assert len(requested_urls) == len(statuses)


@pytest.mark.usefixtures("access_key")
@pytest.mark.parametrize(
    "error", [URLError, lambda url: HTTPError(url, 403, url, None, None)]
)
def test_errors_do_not_leak_access_key(monkeypatch, error):
    def failing_urlopen(url, timeout):
        raise error(url)

    monkeypatch.setattr(feed_service, "urlopen", failing_urlopen)
    service = FeedService(URL, backoff_seconds=0)
    with pytest.raises(FetchError) as exc_info:
        service.get("FLR", DAY, DAY)
    assert ACCESS_KEY not in f"{exc_info.value} {service}"
    assert exc_info.value.__context__ is None


def test_missing_access_key_raises_fetch_error(monkeypatch):
    monkeypatch.delenv(TOKEN_VARIABLE, raising=False)
    with pytest.raises(FetchError, match=TOKEN_VARIABLE):
        FeedService(URL).get("FLR", DAY, DAY)


def test_request_slices_cover_date_range_exactly(spark):
    requests_df = plan_requests(
        spark, date(2024, 2, 24), DAY, slice_days=3, feeds=["GST"]
    )
    assert collect_sorted_rows(requests_df, "start_date", "end_date") == [
        (date(2024, 2, 24), date(2024, 2, 26)),
        (date(2024, 2, 27), date(2024, 2, 29)),
        (DAY, DAY),
    ]


def test_daily_fetches_land_overlapping_windows_in_order(spark, tmp_path):
    service = FeedService(URL, token_variable=None, transport=lambda url, _: (200, url))
    for day in (8, 9):
        run_time = datetime(2024, 3, day, 6)
        fetch_feeds(
            spark, service, str(tmp_path), run_time, slice_days=1, connections=2
        )

    responses = (
        read_files(spark, str(tmp_path), FEED_RESPONSES)
        .orderBy("response_id")
        .collect()
    )
    assert len({row.response_id for row in responses}) == len(responses) == 2 * 8 * 3
    flare_days = [row.end_date.day for row in responses if row.feed == "FLR"]
    assert flare_days == [*range(1, 9), *range(2, 10)]
    assert all(
        f"/{row.feed}?startDate={row.start_date}" in row.body for row in responses
    )


def test_daily_fetch_lands_one_batch_ending_on_run_date(spark, tmp_path):
    service = FeedService(URL, token_variable=None, transport=lambda *_: (200, "[]"))
    fetch_feeds(spark, service, str(tmp_path), datetime(2024, 3, 8, 6), connections=2)
    landed_df = read_files(spark, str(tmp_path), FEED_RESPONSES)
    assert (
        collect_sorted_rows(landed_df, "start_date", "end_date")
        == [(DAY, date(2024, 3, 8))] * 3
    )


def test_retried_fetch_is_idempotent(spark, tmp_path):
    enlil_run = {"link": "r", "impactList": [{"location": "Mars"}]}
    body = json.dumps(
        [{"activityID": "c", "cmeAnalyses": [{"link": "a", "enlilList": [enlil_run]}]}]
    )
    service = FeedService(
        URL, None, transport=lambda url, _: (200, body if "CME" in url else "[]")
    )
    for _ in range(2):
        fetch_feeds(
            spark,
            service,
            f"{tmp_path}/landing",
            datetime(2024, 3, 8, 6),
            connections=2,
        )

    landed_df = read_files(spark, f"{tmp_path}/landing", FEED_RESPONSES)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert load_responses(warehouse, landed_df, [IMPACTS]).row_counts == {
        IMPACTS.name: 1
    }
    assert [folder.name for folder in (tmp_path / "landing").iterdir()] == [
        "fetched=2024-03-08"
    ]


def test_requests_are_split_into_parts(spark, tmp_path):
    service = FeedService(URL, None, transport=lambda url, _: (200, url), parts=2)
    fetch_feeds(spark, service, str(tmp_path), datetime(2024, 3, 8, 6), connections=2)
    landed_df = read_files(spark, str(tmp_path), FEED_RESPONSES).filter("feed = 'GST'")
    week_url = f"{URL}/GST?startDate=2024-03-01&endDate=2024-03-08"
    assert collect_sorted_rows(landed_df, "body") == [
        (f"{week_url}&part=0&parts=2",),
        (f"{week_url}&part=1&parts=2",),
    ]


def test_fetch_writes_nothing_if_any_request_fails(spark, tmp_path):
    def transport(url, _):
        return (404 if "GST?startDate=2024-03-05" in url else 200), "[]"

    service = FeedService(URL, token_variable=None, transport=transport)
    with pytest.raises(
        PythonException, match="GST from 2024-03-05 to 2024-03-05: HTTP status 404"
    ):
        fetch_feeds(
            spark, service, str(tmp_path), datetime(2024, 3, 8, 6), slice_days=1
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_saved_responses_land_in_filename_order(spark, tmp_path):
    def save_and_land_response(filename, body):
        (tmp_path / "saved" / "GST").mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / "GST" / filename).write_text(body)
        landing_dir = str(tmp_path / f"landing {filename}")
        land_saved_answers(
            spark, str(tmp_path / "saved"), landing_dir, datetime(2024, 3, 9)
        )
        return read_files(spark, landing_dir, FEED_RESPONSES)

    save_and_land_response("2024-03-01_2024-03-08.json", '[\n{"gstID": "g"}\n]')
    landed_df = save_and_land_response("2024-02-23_2024-03-01 again.json", "")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            landed_df, "response_id", "feed", "end_date", "body"
        )
    ] == [
        ("GST", DAY, None),
        ("GST", date(2024, 3, 8), '[\n{"gstID": "g"}\n]'),
    ]
    with pytest.raises(PySparkException, match="undated.json isn't named"):
        save_and_land_response("undated.json", "[]")
