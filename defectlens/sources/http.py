"""An HTTP client for Spark tasks, with timeouts, rate limiting and retries."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

TOO_MANY_REQUESTS = 429

# Takes a URL, headers and a timeout; returns (status, body), or (None, None) if there's no response.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]


class Attempt(NamedTuple):
    http_status: int | None
    fetched_at: datetime
    body: str | None


def send(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request with urllib. This is the default transport."""
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpPolicy:
    """Request settings for an API. The rate limit is shared across all ``workers``."""

    workers: int = 4
    requests_per_second: float = 5.0
    timeout_seconds: float = 30.0
    retries: int = 3
    backoff_seconds: float = 1.0
    user_agent: str = "defectlens/0.1"
    transport: Transport = send


class HttpClient:
    """A per-worker client that enforces its share of the policy's rate limit."""

    def __init__(self, policy: HttpPolicy):
        self._policy = policy
        self._not_before = 0.0

    def get(
        self, url: str, params: Mapping[str, object], headers: Mapping[str, str]
    ) -> Iterator[Attempt]:
        """Send a GET request and yield each attempt, retrying network errors, 429s and 5xxs."""
        policy = self._policy
        request_url = f"{url}?{urllib.parse.urlencode(params)}"
        headers = {
            "Accept": "application/json",
            "User-Agent": policy.user_agent,
            **headers,
        }
        for retry in range(policy.retries + 1):
            backoff = policy.backoff_seconds * 2 ** (retry - 1) if retry else 0.0
            time.sleep(max(self._not_before - time.monotonic(), backoff))
            self._not_before = (
                time.monotonic() + policy.workers / policy.requests_per_second
            )
            status, body = policy.transport(
                request_url, headers, policy.timeout_seconds
            )
            yield Attempt(status, datetime.now(UTC), body)
            if status is not None and status < 500 and status != TOO_MANY_REQUESTS:
                return
