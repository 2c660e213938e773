"""Tests for fetching from a live endpoint, with HTTP responses and sleeps mocked."""

from __future__ import annotations

import gzip
import json
import time
from contextlib import nullcontext
from email.message import Message
from email.utils import formatdate
from http.client import IncompleteRead, RemoteDisconnected
from unittest.mock import Mock
from urllib.parse import parse_qs, urlsplit

import pytest

from maltlake.errors import ScanFailedError
from maltlake.monitoring.source import compute_hourly_health
from maltlake.plans.bronze import (
    IngestReport,
    ingest_feeds,
    read_bronze_scans,
    read_request_log,
)
from maltlake.plans.gold import read_gold
from maltlake.plans.refresh import RefreshReport, create_endpoint_source, refresh
from maltlake.sources import http
from maltlake.sources.endpoint import Fetcher, fetch_feeds
from maltlake.sources.http import HttpSession, HttpResponse
from tests.support import to_multiset, data_files

URL = "https://directory.invalid/listings"
PAGE = HttpResponse(200, '[{"id":1}]')
END = HttpResponse(200, "[]")


def run_fetch_worker(
    responses: list[HttpResponse], lanes: int = 1, lane: int = 0, url: str = URL
) -> tuple[list, list]:
    """Run one fetch worker against mock responses; return the requested URLs and nonzero delays."""
    response_iter = iter(responses)
    requested_urls = []
    delays = []

    def get(url: str, timeout: float) -> HttpResponse:
        requested_urls.append(url)
        return next(response_iter)

    connect = Mock(return_value=nullcontext(get))
    fetcher = Fetcher(connect=connect, sleep=delays.append)
    assert len(
        list(fetcher.walk_lane({"url": url, "lane": lane, "lanes": lanes}))
    ) == len(requested_urls)
    assert connect.call_count == 1
    return requested_urls, [delay for delay in delays if delay]


def make_fetcher(responses_by_page: dict[int, HttpResponse], lanes: int = 3) -> Fetcher:
    """Return a fetcher for a mock endpoint where all unspecified pages are empty."""

    def get(url: str, timeout: float) -> HttpResponse:
        return responses_by_page.get(int(parse_qs(urlsplit(url).query)["page"][0]), END)

    return Fetcher(
        lanes=lanes, connect=lambda lane: nullcontext(get), sleep=lambda seconds: None
    )


def make_page_reply(*states: str) -> HttpResponse:
    return HttpResponse(
        200, json.dumps([{"brewery_type": "micro", "state": state} for state in states])
    )


def test_pages_are_fetched_in_order_with_delay_between_requests():
    requested_urls, delays = run_fetch_worker([PAGE, PAGE, END])
    assert requested_urls == [f"{URL}?page={page}&per_page=200" for page in (1, 2, 3)]
    assert delays == [0.5, 0.5]


def test_workers_split_pages_and_share_rate_limit():
    requested_urls, delays = run_fetch_worker(
        [PAGE, END], lanes=4, lane=2, url=f"{URL}?sort=id"
    )
    assert requested_urls == [
        f"{URL}?sort=id&page={page}&per_page=200" for page in (3, 7)
    ]
    assert delays == [1.0, 2.0]


@pytest.mark.parametrize(
    ("replies", "requests", "waits"),
    [
        ([HttpResponse(500), HttpResponse(), HttpResponse(502), END], 4, [0.6, 1.2]),
        ([HttpResponse(504)] * 9, 4, [0.6, 1.2]),
        ([HttpResponse(429, retry_after=7), END], 2, [7]),
        ([HttpResponse(503), END], 1, []),
        ([HttpResponse(404, PAGE.body), END], 1, []),
        ([HttpResponse(200, "<html>"), END], 1, []),
    ],
)
def test_retries_only_retryable_responses(replies, requests, waits):
    requested_urls, delays = run_fetch_worker(replies)
    assert (len(requested_urls), delays) == (requests, waits)


@pytest.mark.parametrize("lanes", [1, 3, 16])
def test_ingestion_matches_serial_scan_for_any_worker_count(spark, lake, lanes):
    pages = {page: make_page_reply("a", "b") for page in (1, 2, 3, 4, 5, 7)} | {
        8: HttpResponse(404)
    }
    feeds_df = spark.createDataFrame([(1, URL), (2, URL)], "scan_id bigint, url string")

    assert ingest_feeds(
        feeds_df, lake.bronze, make_fetcher(pages, lanes)
    ) == IngestReport(2, 0, 20)
    assert to_multiset(
        read_bronze_scans(spark, lake.bronze).drop("payload")
    ) == to_multiset(
        [
            (scan_id, page, pos)
            for scan_id in (1, 2)
            for page in range(1, 6)
            for pos in (0, 1)
        ]
    )


def test_health_report_aggregates_request_log(spark):
    feeds_df = spark.createDataFrame([(1, URL)], "scan_id bigint, url string")
    log_df = fetch_feeds(
        feeds_df, make_fetcher({1: PAGE, 2: HttpResponse(500)}, lanes=1)
    )
    totals = (
        compute_hourly_health(log_df)
        .groupBy()
        .sum("requests", "errors", "retries")
        .first()
    )
    assert tuple(totals) == (5, 4, 3)


def test_failed_live_scan_leaves_lake_unchanged(spark, lake):
    pages = {1: make_page_reply("Ohio", "Utah"), 2: make_page_reply("Ohio")}
    healthy_source = create_endpoint_source(spark, URL, make_fetcher(pages))
    assert refresh(spark, lake, healthy_source) == RefreshReport(3, 3, 3)
    bronze_files = data_files(lake.bronze)

    failing_source = create_endpoint_source(
        spark, URL, make_fetcher({1: make_page_reply("Iowa"), 2: HttpResponse(504)})
    )
    with pytest.raises(ScanFailedError):
        refresh(spark, lake, failing_source, retries=0)
    assert data_files(lake.bronze) == bronze_files
    assert to_multiset(read_gold(spark, lake.gold)) == to_multiset(
        [("micro", "Ohio", 2), ("micro", "Utah", 1)]
    )


def test_failed_live_scan_logs_page_and_status(spark, lake, caplog):
    feeds_df = spark.createDataFrame([(7, URL)], "scan_id bigint, url string")
    ingest_feeds(
        feeds_df, lake.bronze, make_fetcher({1: PAGE, 2: HttpResponse(403)}, lanes=1)
    )
    assert (
        "1 of 2 requests failed: 403" in caplog.text
        and "scan 7 at page 2" in caplog.text
    )
    assert (
        compute_hourly_health(read_request_log(spark, lake.bronze))
        .where("errors = 1")
        .count()
        == 1
    )


def test_retry_after_above_limit_is_logged_uncapped_and_fails_scan(spark, lake, caplog):
    feeds_df = spark.createDataFrame([(7, URL)], "scan_id bigint, url string")
    fetcher = make_fetcher({1: HttpResponse(429, retry_after=10**10)}, lanes=1)
    assert ingest_feeds(feeds_df, lake.bronze, fetcher) == IngestReport(0, 1, 0)
    assert to_multiset(
        read_request_log(spark, lake.bronze).select("retry_after")
    ) == to_multiset([(10**10,)])
    assert f"a wait of {10**10} seconds" in caplog.text


def test_many_fetch_workers_are_split_into_small_tasks(spark):
    feeds_df = spark.range(100).selectExpr("id AS scan_id", f"'{URL}' AS url")
    assert (
        len(fetch_feeds(feeds_df, make_fetcher({}, lanes=4)).inputFiles()) >= 400 / 16
    )


def mock_response(
    status: int, content: bytes = b"", headers: dict[str, str] | None = None
) -> Mock:
    message = Message()
    for name, value in (headers or {}).items():
        message[name] = value
    return Mock(status=status, headers=message, read=lambda: content)


@pytest.fixture
def connections(monkeypatch) -> Mock:
    """Mock the ``HTTPSConnection`` class; tests configure what ``getresponse`` returns."""
    monkeypatch.setattr(http, "HTTPSConnection", Mock())
    monkeypatch.setattr(http, "getproxies", dict)
    return http.HTTPSConnection


def fetch_replies(
    connections: Mock, side_effects: list, requests: int = 1
) -> list[HttpResponse]:
    connections.return_value.getresponse.side_effect = side_effects
    with HttpSession({"url": URL, "headers": [("X-Team", "lake")]}) as get:
        return [get(f"{URL}?page={page}", 5) for page in range(1, requests + 1)]


@pytest.mark.parametrize(
    ("status", "content", "headers", "reply"),
    [
        (200, "\ufeffé".encode(), {}, HttpResponse(200, "é")),
        (
            200,
            b"\xe9",
            {"Content-Type": "application/json; charset=latin-1"},
            HttpResponse(200, "é"),
        ),
        (200, b"\xe9", {}, HttpResponse(200, None)),
        (200, gzip.compress(b"[]", mtime=0), {"Content-Encoding": "gzip"}, END),
        (200, b"[]", {"Content-Encoding": "gzip"}, HttpResponse(200, None)),
        (429, b"", {"Retry-After": "86400"}, HttpResponse(429, "", 86_400)),
        (429, b"slow down", {"Retry-After": " 7 "}, HttpResponse(429, "slow down", 7)),
        (
            503,
            b"",
            {"Retry-After": formatdate(0, usegmt=True)},
            HttpResponse(503, "", 0),
        ),
        (503, b"", {"Retry-After": "soon"}, HttpResponse(503, "")),
    ],
)
def test_session_parses_raw_http_responses(
    connections, status, content, headers, reply
):
    assert fetch_replies(connections, [mock_response(status, content, headers)]) == [
        reply
    ]


def test_retry_after_date_is_converted_to_seconds(connections):
    retry_date = formatdate(time.time() + 60, usegmt=True)
    (response,) = fetch_replies(
        connections, [mock_response(503, headers={"Retry-After": retry_date})]
    )
    assert 55 <= response.retry_after <= 60


@pytest.mark.parametrize(
    "failure", [ConnectionError(), TimeoutError(), IncompleteRead(b"[")]
)
def test_connection_failure_returns_response_without_status(connections, failure):
    assert fetch_replies(connections, [failure]) == [HttpResponse()]


def test_connection_is_reused_and_reopened_after_idle_disconnect(connections):
    side_effects = [
        mock_response(200),
        mock_response(200),
        RemoteDisconnected(),
        mock_response(200),
    ]
    assert (
        fetch_replies(connections, side_effects, requests=3)
        == [HttpResponse(200, "")] * 3
    )
    assert connections.call_count == connections.return_value.close.call_count == 2
    connections.assert_called_with("directory.invalid", timeout=5)
    request = connections.return_value.request.call_args
    assert request.args == ("GET", "/listings?page=3")
    assert request.kwargs["headers"]["Accept-Encoding"] == "gzip"


def test_redirect_is_followed_without_custom_feed_headers(connections):
    redirect = mock_response(302, headers={"Location": "https://mirror.invalid/all"})
    assert fetch_replies(connections, [redirect, mock_response(200, b"[]")]) == [END]
    sent_headers = [
        call.kwargs["headers"]
        for call in connections.return_value.request.call_args_list
    ]
    assert ["X-Team" in headers for headers in sent_headers] == [True, False]


def test_https_request_tunnels_through_proxy(connections, monkeypatch):
    monkeypatch.setattr(
        http, "getproxies", lambda: {"https": "http://proxy.invalid:3128/"}
    )
    fetch_replies(connections, [mock_response(200)])
    connections.assert_called_with("proxy.invalid:3128", timeout=5)
    connections.return_value.set_tunnel.assert_called_with("directory.invalid")
