"""Call the remote services from tasks, with bounded retries, a rate limit and no secrets in the results."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import quote, quote_plus


@dataclass(frozen=True)
class Request:
    """One HTTP request. It is a POST if it has a ``json`` body, else a GET."""

    url: str
    params: Mapping[str, object] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    json: Mapping[str, object] | None = None
    secrets: Sequence[str] = field(default=(), repr=False)


@dataclass(frozen=True)
class Reply:
    """What came back, and when in UTC. Status and content are missing if nothing did."""

    status_code: int | None = None
    content: bytes | None = None
    retry_after: float = 0.0
    at: datetime = field(default_factory=lambda: datetime.now(UTC).replace(tzinfo=None))

    @property
    def text(self) -> str | None:
        """The content as text."""
        return (
            None
            if self.content is None
            else self.content.decode("utf-8-sig", errors="replace")
        )

    def json_field(self, name: str, kind: type) -> object:
        """A field of the JSON object in the content, or None unless it is there and of the given type."""
        try:
            document = json.loads(self.text or "")
        except ValueError:
            return None
        value = document.get(name) if isinstance(document, dict) else None
        return value if type(value) is kind else None


Transport = Callable[[Request, float], Reply]


@dataclass(frozen=True)
class Endpoint:
    """A service's address, and the environment variables that hold its secret parameters and headers.

    Only the variables' names travel with a task. Their values are read on the executor that makes a request,
    so they appear in no plan, event log or table.
    """

    url: str
    secret_params: Mapping[str, str] = field(default_factory=dict)
    secret_headers: Mapping[str, str] = field(default_factory=dict)

    def request(
        self,
        params: Mapping[str, object] | None = None,
        body: Mapping[str, object] | None = None,
    ) -> Request:
        """An authenticated request that asks for JSON."""
        secret_params = {
            name: os.environ[variable] for name, variable in self.secret_params.items()
        }
        secret_headers = {
            name: os.environ[variable] for name, variable in self.secret_headers.items()
        }
        return Request(
            self.url,
            params={**(params or {}), **secret_params},
            headers={"Accept": "application/json", **secret_headers},
            json=body,
            secrets=[*secret_params.values(), *secret_headers.values()],
        )


def open_https() -> Transport:
    """A transport that keeps its connections open from request to request."""
    import requests

    session = requests.Session()

    def send(request: Request, timeout: float) -> Reply:
        method = "GET" if request.json is None else "POST"
        response = session.request(
            method,
            request.url,
            params=request.params,
            headers=request.headers,
            json=request.json,
            timeout=timeout,
            # A redirect would carry secret headers along to whichever host it names.
            allow_redirects=not request.secrets,
        )
        pause = response.headers.get("Retry-After", "")
        return Reply(
            response.status_code,
            response.content,
            float(pause) if pause.isdecimal() else 0.0,
        )

    return send


@dataclass(frozen=True)
class Client:
    """How hard a service may be pressed. ``requests_per_second`` is shared among ``connections`` tasks."""

    connections: int = 8
    requests_per_second: float = 4.0
    max_attempts: int = 4
    timeout_seconds: float = 60.0
    backoff_seconds: float = 1.0
    max_pause_seconds: float = 120.0
    open_transport: Callable[[], Transport] = open_https


class Connection:
    """One task's share of a client."""

    def __init__(self, client: Client) -> None:
        self._client = client
        self._send = client.open_transport()
        self._not_before = 0.0

    def fetch(
        self, request: Request, is_usable: Callable[[Reply], bool]
    ) -> list[Reply]:
        """The replies to all tries of a request, which end with a usable one, a refusal, or the last try."""
        replies = []
        for attempt in range(self._client.max_attempts):
            if replies:
                pause = max(
                    self._client.backoff_seconds * 2 ** (attempt - 1),
                    replies[-1].retry_after,
                )
                time.sleep(min(pause, self._client.max_pause_seconds))
            replies.append(self._try_once(request))
            if is_usable(replies[-1]) or _is_non_retryable(replies[-1]):
                break
        return replies

    def _try_once(self, request: Request) -> Reply:
        time.sleep(max(self._not_before - time.monotonic(), 0))
        self._not_before = (
            time.monotonic()
            + self._client.connections / self._client.requests_per_second
        )
        try:
            reply = self._send(request, self._client.timeout_seconds)
        except OSError:
            # The text of a network error quotes the full address, secrets included, so it is not kept.
            return Reply()
        return replace(reply, content=_redact_secrets(reply.content, request.secrets))


def _is_non_retryable(reply: Reply) -> bool:
    """Whether asking again is pointless: a client error other than a timeout or a rate limit."""
    return reply.status_code in range(400, 500) and reply.status_code not in (408, 429)


def _redact_secrets(content: bytes | None, secrets: Sequence[str]) -> bytes | None:
    """The content without the secrets that a service may echo in plain, URL or JSON spelling."""
    if content is None:
        return None
    tokens = [secret.split()[-1] for secret in secrets if secret.strip()]
    for token in sorted(tokens, key=len, reverse=True):
        for spelling in {
            token,
            quote(token),
            quote_plus(token),
            json.dumps(token)[1:-1].replace("/", "\\/"),
        }:
            content = content.replace(spelling.encode(), b"[redacted]")
    return content
