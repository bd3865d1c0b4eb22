"""HTTP client used by fetch tasks to query the remote catalogue by date range."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

# Spark redacts settings whose names contain "token" from its logs and event files.
TOKEN_VARIABLE = "FEED_API_TOKEN"

Transport = Callable[[str, float], tuple[int | None, str | None]]


class FetchError(RuntimeError):
    """Raised when a request fails. The message never includes the URL or the API key."""


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Send a GET request and return (status, body). The status is None if there is no response."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


@dataclass(frozen=True)
class FeedService:
    """Client for an API that serves JSON arrays at `<base_url>/<feed>?startDate=...&endDate=...`.

    The API key is read from each executor's environment at request time, so it never appears
    in query plans, serialized tasks or landed rows.

    Attributes:
        token_variable: Environment variable containing the API key, or None if no key is needed.
        attempts: Maximum number of attempts. Timeouts, throttling and server errors are retried.
        backoff_seconds: Delay before the first retry. It doubles with each subsequent retry.
        transport: Sends a request. Override it to use a proxy or replay recorded responses.
        parts: Number of responses to split a date range's events across, if the API supports
            `&part=...&parts=...`. This keeps response bodies small even on high-volume days.
    """

    base_url: str
    token_variable: str | None = TOKEN_VARIABLE
    timeout_seconds: float = 30
    attempts: int = 3
    backoff_seconds: float = 2
    transport: Transport = http_get
    parts: int = 1

    def get(self, feed: str, start: date, end: date, part: int = 0) -> str:
        """Fetch a feed's response body for `start` through `end`, or raise `FetchError`."""
        part_params = {"part": part, "parts": self.parts} if self.parts > 1 else {}
        query = urlencode(
            {"startDate": start, "endDate": end, **part_params, **self._credentials()}
        )
        url = f"{self.base_url.rstrip('/')}/{feed}?{query}"
        status = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(url, self.timeout_seconds)
            if status == HTTPStatus.OK:
                return body
            if not _is_retryable(status):
                break
        reason = "no answer" if status is None else f"HTTP status {status}"
        raise FetchError(f"{feed} from {start} to {end}: {reason}")

    def _credentials(self) -> dict[str, str]:
        if self.token_variable is None:
            return {}
        if self.token_variable not in os.environ:
            raise FetchError(f"set {self.token_variable} in the executors' environment")
        return {"api_key": os.environ[self.token_variable]}


def _is_retryable(status: int | None) -> bool:
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status >= 500
