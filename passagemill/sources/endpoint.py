"""A minimal JSON-over-HTTP client for model servers and search servers."""

import json
import os
import time
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError


@dataclass(frozen=True)
class Endpoint:
    """An HTTP client for a server's base URL.

    ``auth_variable`` names the environment variable that holds the ``Authorization`` header, such
    as ``Bearer <token>``. It is read by the process making the request, so the secret is never
    pickled into a query plan or logged.
    """

    url: str
    auth_variable: str | None = None
    timeout_seconds: float = 300.0
    max_attempts: int = 5
    first_pause_seconds: float = 1.0

    def post(self, route: str, payload: dict[str, Any]) -> dict[str, Any]:
        """POST a JSON payload, retrying transient failures with exponential backoff."""
        body = json.dumps(payload)
        for attempt in range(self.max_attempts - 1):
            try:
                return self.request("POST", route, body)
            except (OSError, HTTPException) as error:
                if not _is_retryable(error):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self.request("POST", route, body)

    def request(
        self,
        method: str,
        route: str,
        body: str = "",
        content_type: str = "application/json",
    ) -> dict[str, Any]:
        """Send a single request and return the parsed JSON response, or ``{}`` if it is empty."""
        url = f"{self.url.rstrip('/')}/{route}"
        headers = {"Content-Type": content_type}
        request = urllib.request.Request(
            url, body.encode() or None, headers, method=method
        )
        if self.auth_variable:
            request.add_unredirected_header(
                "Authorization", os.environ[self.auth_variable]
            )
        return json.loads(self.exchange(request) or "{}")

    def exchange(self, request: urllib.request.Request) -> bytes:
        """Send a request over HTTP and return the raw response body."""
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read()


def _is_retryable(error: Exception) -> bool:
    """Return whether the error is transient: a transport failure, HTTP 429 or HTTP 5xx."""
    if not isinstance(error, HTTPError):
        return True
    return error.code == HTTPStatus.TOO_MANY_REQUESTS or error.code >= 500
