"""Fetch paginated HTTP endpoints on the executors.

Fetching only logs requests and responses, in the format that ``sources.scans`` reads. That module
determines each scan's result, so live and recorded scans follow the same rules. The log also feeds
the source's health reports.

The page count is not known in advance, so each feed is split into N concurrent request sequences,
called lanes. Each lane requests every Nth page and stops at its first page without records. Pages
fetched past the end of the feed are ignored.
"""

from __future__ import annotations

import itertools
import logging
import math
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from maltlake.functions.text import join_sorted
from maltlake.operators.reuse import measure_and_store
from maltlake.session import distribute_package, get_task_slots
from maltlake.sources.http import HttpSession, HttpResponse
from maltlake.sources.paging import DEFAULT_POLICY, FIRST_ERROR_STATUS, PagingPolicy

log = logging.getLogger(__name__)

_RESPONSES_PER_BATCH = 64
_LOG_SCHEMA = pa.schema(
    {
        "scan_id": pa.int64(),
        "page": pa.int32(),
        "attempt": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "retry_after": pa.int64(),
        "latency_ms": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class Fetcher:
    """Fetches paginated feeds with retries and rate limiting.

    Attributes:
        policy: Page size, retry and rate limit settings.
        lanes: Concurrent requests per feed, used to hide response latency. Each lane's delay is
            multiplied by this number to keep the feed within the policy's request rate.
        lanes_per_task: Lanes that a task processes sequentially when lanes outnumber cores.
        connect: Opens a session for a lane's row. The session is called with a URL and a timeout.
        sleep: Sleeps for the given number of seconds.
    """

    policy: PagingPolicy = DEFAULT_POLICY
    lanes: int = 4
    lanes_per_task: int = 16
    connect: Callable[
        [dict], AbstractContextManager[Callable[[str, float], HttpResponse]]
    ] = HttpSession
    sleep: Callable[[float], None] = time.sleep

    def walk_lane(self, row: dict) -> Iterator[dict]:
        """Fetch the pages for a row of ``url, lane, lanes``, yielding a log entry per attempt."""
        url = row["url"]
        lane = row["lane"]
        num_lanes = row["lanes"]
        policy = self.policy
        self.sleep(policy.delay * lane)
        with self.connect(row) as get:
            for page in itertools.count(lane + 1, num_lanes):
                query = urlencode({"page": page, "per_page": policy.page_size})
                for attempt in itertools.count(1):
                    requested_at, start_time = datetime.now(UTC), time.monotonic()
                    response = get(
                        f"{url}{'&' if '?' in url else '?'}{query}", policy.timeout
                    )
                    latency_ms = round((time.monotonic() - start_time) * 1_000)
                    yield {
                        "page": page,
                        "attempt": attempt,
                        "requested_at": requested_at,
                        "latency_ms": None if response.status is None else latency_ms,
                        **vars(response),
                    }
                    retry_after = max(response.retry_after or 0, 0)
                    can_retry = (
                        attempt <= policy.retries and retry_after <= policy.max_wait
                    )
                    if not (can_retry and response.is_retryable()):
                        break
                    self.sleep(retry_after or policy.backoff_before(attempt))
                if not response.has_records():
                    return
                self.sleep(policy.delay * num_lanes)


DEFAULT_FETCHER = Fetcher()


def fetch_feeds(feeds: DataFrame, fetcher: Fetcher = DEFAULT_FETCHER) -> DataFrame:
    """Fetch every feed in a DataFrame of ``scan_id, url`` and return the response log.

    An optional ``lanes`` column sets each feed's concurrency. If ``lane`` is also present, each
    row is a single lane. Other columns, such as a ``headers`` map, are passed to the connection.

    The log is materialized before it is returned, so later actions do not repeat requests. A task's
    responses are persisted on completion, so losing an executor refetches its running tasks' lanes.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = (row | entry for row in rows for entry in fetcher.walk_lane(row))
        while chunk := list(itertools.islice(entries, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LOG_SCHEMA)

    spark = feeds.sparkSession
    distribute_package(spark)
    if "lanes" not in feeds.columns:
        feeds = feeds.withColumn("lanes", F.lit(fetcher.lanes))
    if "lane" not in feeds.columns:
        feeds = feeds.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
    num_lanes = feeds.count()
    num_tasks = max(
        min(num_lanes, get_task_slots(spark)),
        math.ceil(num_lanes / fetcher.lanes_per_task),
        1,
    )
    fetched = feeds.repartition(num_tasks).mapInArrow(
        fetch, from_arrow_schema(_LOG_SCHEMA)
    )
    status = F.col("status")
    error = F.when(status.isNull(), "no answer").when(
        status >= FIRST_ERROR_STATUS, status.cast("string")
    )
    responses, stats = measure_and_store(
        fetched.withColumn("response_id", F.monotonically_increasing_id()),
        errors=F.count(error),
        kinds=join_sorted(F.collect_set(error)),
        wait=F.max(F.when(error.isNotNull(), F.col("retry_after"))),
    )
    if stats["errors"]:
        log.warning(
            "%d of %d requests failed: %s",
            stats["errors"],
            stats["rows"],
            stats["kinds"],
        )
    if (stats["wait"] or 0) > fetcher.policy.max_wait:
        log.warning(
            "Gave up on a page: its source asked for a wait of %d seconds",
            stats["wait"],
        )
    return responses
