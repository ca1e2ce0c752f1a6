"""Clients for the language-model service, and the retry policy applied to every call."""

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVICE_UNAVAILABLE = 503


class ModelClient(Protocol):
    """Makes a single request attempt and returns the HTTP status and body. It is pickled and runs on the executors.

    Raises ``TimeoutError``, ``ConnectionError`` or another ``OSError`` if no response is received.
    """

    def __call__(
        self, request: str, attempt: int, timeout_s: float
    ) -> tuple[int, str | None]: ...


@dataclass(frozen=True)
class RetryPolicy:
    """Retries HTTP 503 responses and network failures with exponential backoff. Other responses are not retried."""

    attempts: int = 3
    timeout_s: float = 10.0
    first_wait_s: int = 1
    sleep: Callable[[float], None] = time.sleep

    def waited_before(self, attempt: int) -> int:
        """Return the cumulative backoff in seconds before the given attempt starts."""
        return self.first_wait_s * (2 ** (attempt - 1) - 1)

    def call(self, client: ModelClient, request: str) -> Iterator[dict]:
        """Send a request with retries, yielding a record for each attempt."""
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                self.sleep(
                    self.waited_before(attempt) - self.waited_before(attempt - 1)
                )
            record = {"attempt": attempt, "sent_at": datetime.now(UTC)}
            start_time = time.monotonic()
            try:
                record["http_status"], record["body"] = client(
                    request, attempt, self.timeout_s
                )
            except (OSError, http.client.HTTPException) as error:
                record["failure"] = _classify_failure(error)
            if record.get("failure") != "connection":
                record["latency_ms"] = int(1000 * (time.monotonic() - start_time))
            yield record
            if (
                record.get("http_status", HTTP_SERVICE_UNAVAILABLE)
                != HTTP_SERVICE_UNAVAILABLE
            ):
                return


def _classify_failure(error: Exception) -> str:
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    if isinstance(cause, TimeoutError):
        return "timeout"
    return (
        "disconnect"
        if isinstance(cause, ConnectionResetError | http.client.HTTPException)
        else "connection"
    )


def _noop_sleep(seconds: float) -> None:
    """Skip the backoff delay when no live service is being called."""


DEFAULT_RETRY_POLICY = RetryPolicy()
PLAYBACK_RETRY_POLICY = RetryPolicy(sleep=_noop_sleep)


@dataclass(frozen=True)
class HttpModelClient:
    """Posts requests to a hosted model.

    The API key is read on the executor from the environment variable named by ``key_variable``, so it
    never appears in query plans, logs or configuration.
    """

    url: str
    key_variable: str | None = None
    key_header: str = "x-api-key"

    def __call__(self, request: str, attempt: int, timeout_s: float) -> tuple[int, str]:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers[self.key_header] = os.environ[self.key_variable]
        http_request = urllib.request.Request(
            self.url, request.encode(), headers, method="POST"
        )
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout_s)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")


def playback_client(
    request: str, attempt: int, timeout_s: float
) -> tuple[int, str | None]:
    """Replay a recorded reply. ``request`` is a JSON object that maps attempt numbers to recorded replies."""
    reply = json.loads(request).get(str(attempt), {})
    if "http_status" in reply:
        return reply["http_status"], reply.get("body")
    raise {"timeout": TimeoutError, "disconnect": ConnectionResetError}.get(
        reply.get("failure"), ConnectionError
    )
