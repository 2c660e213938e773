"""HTTP GET client that reuses a keep-alive connection across pages."""

from __future__ import annotations

import gzip
import json
import math
import re
import time
import zlib
from dataclasses import dataclass
from email.message import Message
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from typing import Self
from urllib.parse import SplitResult, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

from maltlake.sources.paging import (
    FIRST_ERROR_STATUS,
    RETRYABLE_STATUSES,
    RETRY_AFTER_STATUSES,
)

_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "maltlake",
}
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10


@dataclass(frozen=True)
class HttpResponse:
    """The response to a single request. ``status`` is None if the connection failed."""

    status: int | None = None
    body: str | None = None
    retry_after: int | None = None

    def is_retryable(self) -> bool:
        if self.status in RETRY_AFTER_STATUSES:
            return self.retry_after is not None
        return self.status is None or self.status in RETRYABLE_STATUSES

    def has_records(self) -> bool:
        if self.status is None or self.status >= FIRST_ERROR_STATUS:
            return False
        try:
            page = json.loads(self.body or "")
        except ValueError:
            return False
        return (
            isinstance(page, list)
            and bool(page)
            and all(isinstance(r, dict) for r in page)
        )


class HttpSession:
    """A persistent connection for one lane. Sends any custom ``headers`` in the lane's row."""

    def __init__(self, lane: dict) -> None:
        self._home = urlsplit(lane["url"])[:2]
        self._own_headers = dict(lane.get("headers") or ())
        self._origin = self._connection = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._close()

    def __call__(self, url: str, timeout: float) -> HttpResponse:
        """Send a GET request. HTTP and connection errors are returned as responses, not raised."""
        try:
            for _ in range(_MAX_REDIRECTS):
                status, headers, content = self._exchange(urlsplit(url), timeout)
                if status not in _REDIRECTS or "Location" not in headers:
                    return HttpResponse(
                        status,
                        _decode_body(content, headers),
                        _parse_retry_after(headers),
                    )
                url = urljoin(url, headers["Location"])
        except (OSError, HTTPException):
            self._close()
        return HttpResponse()

    def _exchange(self, url: SplitResult, timeout: float) -> tuple[int, Message, bytes]:
        is_reused = url[:2] == self._origin
        proxy = _get_proxy(url)
        if not is_reused:
            self._close()
            conn_cls = HTTPSConnection if url.scheme == "https" else HTTPConnection
            self._origin, self._connection = url[:2], conn_cls(
                proxy or url.netloc, timeout=timeout
            )
            if proxy and url.scheme == "https":
                self._connection.set_tunnel(url.netloc)
        target = url._replace(path=url.path or "/", fragment="")
        if not proxy or url.scheme == "https":
            target = target._replace(scheme="", netloc="")
        # Custom headers may contain credentials, so drop them on cross-origin redirects.
        headers = _HEADERS | (self._own_headers if url[:2] == self._home else {})
        try:
            self._connection.request("GET", target.geturl(), headers=headers)
            response = self._connection.getresponse()
        except ConnectionError:
            # Servers may close idle connections at any time; reconnect without counting a retry.
            if not is_reused:
                raise
            self._close()
            return self._exchange(url, timeout)
        return response.status, response.headers, response.read()

    def _close(self) -> None:
        if self._connection:
            self._connection.close()
        self._origin = self._connection = None


def _get_proxy(url: SplitResult) -> str | None:
    """Return the proxy host and port configured in the environment for a URL, if any."""
    proxy = None if proxy_bypass(url.netloc) else getproxies().get(url.scheme)
    return proxy and proxy.rpartition("://")[2].rstrip("/")


def _decode_body(content: bytes, headers: Message) -> str | None:
    try:
        if headers.get("Content-Encoding", "").lower() == "gzip":
            content = gzip.decompress(content)
        text = content.decode(headers.get_content_charset("utf-8"))
    except (UnicodeDecodeError, LookupError, EOFError, gzip.BadGzipFile, zlib.error):
        return None
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _parse_retry_after(headers: Message) -> int | None:
    """Parse Retry-After into seconds. Accepts an HTTP date or an integer that fits in 64 bits."""
    header = headers.get("Retry-After", "").strip()
    if re.fullmatch("[0-9]{1,18}", header):
        return int(header)
    if retry_at := parsedate_tz(header):
        return max(0, math.ceil(mktime_tz(retry_at) - time.time()))
    return None
