"""Pagination settings for HTTP sources: page size, retries and rate limiting."""

from __future__ import annotations

from dataclasses import dataclass

# HTTP statuses that are always retried, and those retried only with a Retry-After header.
RETRYABLE_STATUSES = (500, 502, 504)
RETRY_AFTER_STATUSES = (413, 429, 503)
FIRST_ERROR_STATUS = 400


@dataclass(frozen=True)
class PagingPolicy:
    """Pagination and retry settings for a source. Durations are in seconds.

    Attributes:
        page_size: Records requested per page. A partial page does not end a scan.
        retries: Maximum retries per page after a connection error or a retryable status.
        backoff: Exponential backoff factor between attempts.
        delay: Delay after each non-empty page, to stay within the source's rate limit.
        timeout: Socket timeout after which an attempt counts as a connection error.
        max_wait: Maximum Retry-After that a live scan waits for. A longer value fails the scan
            rather than retrying earlier than the server allows.
    """

    page_size: int = 200
    retries: int = 3
    backoff: float = 0.3
    delay: float = 0.5
    timeout: float = 30.0
    max_wait: float = 6 * 3_600.0

    def backoff_before(self, retry_number: int) -> float:
        """Return the exponential backoff before a page's nth retry. The first is immediate."""
        return self.backoff * 2 ** (retry_number - 1) if retry_number > 1 else 0.0


DEFAULT_POLICY = PagingPolicy()
