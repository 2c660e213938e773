"""Tests for pagination and bronze ingestion of recorded responses. All bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from maltlake.plans.bronze import (
    IngestReport,
    ingest_scans,
    read_bronze_scans,
    read_scan_log,
)
from maltlake.sources.paging import PagingPolicy
from maltlake.sources.scans import (
    PAGES_PER_BLOCK,
    extract_completed_records,
    compute_scan_outcomes,
)
from tests.support import to_multiset, data_files, inject_rename_failures, folders

RESPONSES_SCHEMA = (
    "response_id bigint, scan_id bigint, page int, attempt int, status int, body string, "
    "retry_after int"
)
EMPTY_PAGE_RESPONSE = (200, "[]", None)


def records(*ids: int) -> tuple:
    return (200, json.dumps([{"id": record_id} for record_id in ids]), None)


def error(status: int | None, retry_after: int | None = None) -> tuple:
    return (status, "[]", retry_after)


def create_response_log(spark, scans: dict[int, list[list[tuple]]]):
    """Build a response log from each scan's pages, where a page lists one response per attempt."""
    rows = [
        (scan_id, page, attempt, *response)
        for scan_id, pages in scans.items()
        for page, responses in enumerate(pages, 1)
        for attempt, response in enumerate(responses, 1)
    ]
    return spark.createDataFrame(
        [(response_id, *row) for response_id, row in enumerate(rows)], RESPONSES_SCHEMA
    )


def landed_ids(spark, bronze_path: str) -> list[tuple[int, int]]:
    rows = read_bronze_scans(spark, bronze_path).collect()
    return sorted((row.scan_id, json.loads(row.payload)["id"]) for row in rows)


# Input pages and expected outcome: (completed, last page, requests, retries, records, wait in ms).
CASES = {
    "a short page ends nothing": (
        [[records(1, 2)], [records(3)], [records(4, 5)], [EMPTY_PAGE_RESPONSE]],
        (True, 4, 4, 0, 5, 1500),
    ),
    "the first page is empty": ([[(200, "{}", None)]], (True, 1, 1, 0, 0, 0)),
    "pages after the end are ignored": (
        [[EMPTY_PAGE_RESPONSE], [records(1)], [error(404)]],
        (True, 1, 1, 0, 0, 0),
    ),
    "three retries back off": (
        [
            [error(500), error(None), error(502), records(1), records(2)],
            [EMPTY_PAGE_RESPONSE],
        ],
        (True, 2, 5, 3, 1, 2300),
    ),
    "a fourth retry is not made": (
        [[*[error(504)] * 4, EMPTY_PAGE_RESPONSE]],
        (False, 1, 4, 3, 0, 1800),
    ),
    "the source sets the wait": (
        [[error(429, 7), error(503, 0), EMPTY_PAGE_RESPONSE]],
        (True, 1, 3, 2, 0, 7600),
    ),
    "an overload without a wait is final": (
        [[error(503), EMPTY_PAGE_RESPONSE]],
        (False, 1, 1, 0, 0, 0),
    ),
    "a missing retry is not waited for": ([[error(429, 7)]], (False, 1, 1, 0, 0, 0)),
    "a page is missing": (
        [[records(1)], [], [EMPTY_PAGE_RESPONSE]],
        (False, 2, 1, 0, 1, 500),
    ),
    "a cut body is not retried": (
        [[(200, '[{"id":1},', None), EMPTY_PAGE_RESPONSE]],
        (False, 1, 1, 0, 0, 0),
    ),
}


def test_scan_outcomes_report_completion_and_request_metrics(spark):
    names = list(CASES)
    outcomes_df = compute_scan_outcomes(
        create_response_log(spark, {n: CASES[name][0] for n, name in enumerate(names)})
    )
    actual = {names[row.scan_id]: tuple(row[1:]) for row in outcomes_df.collect()}
    assert actual == {name: outcome for name, (_, outcome) in CASES.items()}


def test_paging_policy_controls_retries_and_delays(spark):
    responses_df = create_response_log(
        spark, {1: [[*[error(500)] * 4, records(1)], [EMPTY_PAGE_RESPONSE]]}
    )
    outcome = compute_scan_outcomes(
        responses_df, PagingPolicy(retries=4, backoff=1, delay=0.1)
    ).first()
    assert (outcome.completed, outcome.wait_ms) == (True, 2_000 + 4_000 + 8_000 + 100)


def test_handles_scans_spanning_multiple_page_blocks(spark):
    block = [[records(1)]] * PAGES_PER_BLOCK
    scans = {
        1: [*block, *block, [records(1)], [EMPTY_PAGE_RESPONSE]],
        2: [*block, [EMPTY_PAGE_RESPONSE]],
        3: [*block[1:], [EMPTY_PAGE_RESPONSE], *block],
        4: [*block, *[[]] * PAGES_PER_BLOCK, [EMPTY_PAGE_RESPONSE]],
    }
    responses_df = create_response_log(spark, scans)
    outcomes_df = compute_scan_outcomes(responses_df)
    data_page_counts = {
        1: 2 * PAGES_PER_BLOCK + 1,
        2: PAGES_PER_BLOCK,
        3: PAGES_PER_BLOCK - 1,
    }

    assert to_multiset(
        outcomes_df.select("scan_id", "completed", "last_page")
    ) == to_multiset(
        [
            *((scan_id, True, n + 1) for scan_id, n in data_page_counts.items()),
            (4, False, PAGES_PER_BLOCK + 1),
        ]
    )
    record_counts_df = (
        extract_completed_records(responses_df, outcomes_df).groupBy("scan_id").count()
    )
    assert dict(record_counts_df.collect()) == data_page_counts


def test_ingest_preserves_raw_payload(spark, lake):
    record = '{"id": 1, "name": "Bräu 🍺", "fax": null, "rating": 4.50}'
    ingest_scans(
        create_response_log(
            spark, {9: [[(200, f"[{record}]", None)], [EMPTY_PAGE_RESPONSE]]}
        ),
        lake.bronze,
    )
    bronze_text = "".join(file.read_text("utf-8") for file in data_files(lake.bronze))
    assert bronze_text == f'{{"scan_id":9,"page":1,"pos":0,"record":{record}}}\n'
    assert read_bronze_scans(spark, lake.bronze).first().payload == record


def test_only_completed_scans_overwrite_existing_records(spark, lake):
    ingest_scans(
        create_response_log(
            spark, {n: [[records(n)], [EMPTY_PAGE_RESPONSE]] for n in (1, 2, 3, 4)}
        ),
        lake.bronze,
    )
    rescans = {
        1: [[records(10)], [EMPTY_PAGE_RESPONSE]],
        2: [[records(20)], [error(404)]],
        3: [[EMPTY_PAGE_RESPONSE]],
    }

    assert ingest_scans(
        create_response_log(spark, rescans), lake.bronze
    ) == IngestReport(2, 1, 1)
    assert landed_ids(spark, lake.bronze) == [(1, 10), (2, 2), (4, 4)]
    failed_scans_df = read_scan_log(spark, lake.bronze).where("NOT completed")
    assert to_multiset(failed_scans_df.select("scan_id")) == to_multiset([(2,)])


def test_new_scans_do_not_rewrite_earlier_loads(spark, lake):
    ingest_scans(
        create_response_log(spark, {1: [[records(1)], [EMPTY_PAGE_RESPONSE]]}),
        lake.bronze,
    )
    files_before = data_files(lake.bronze)
    ingest_scans(
        create_response_log(spark, {2: [[records(2)], [EMPTY_PAGE_RESPONSE]]}),
        lake.bronze,
    )
    assert files_before < data_files(lake.bronze)


def test_fully_superseded_load_is_removed_from_bronze(spark, lake):
    ingest_scans(
        create_response_log(spark, {1: [[records(1)], [EMPTY_PAGE_RESPONSE]]}),
        lake.bronze,
    )
    ingest_scans(
        create_response_log(spark, {2: [[records(2)], [EMPTY_PAGE_RESPONSE]]}),
        lake.bronze,
    )
    ingest_scans(
        create_response_log(spark, {1: [[records(10)], [EMPTY_PAGE_RESPONSE]]}),
        lake.bronze,
    )
    assert landed_ids(spark, lake.bronze) == [(1, 10), (2, 2)]
    assert len(folders(lake.bronze)) == 2


def test_bronze_is_empty_when_all_scans_fail(spark, lake):
    assert ingest_scans(
        create_response_log(spark, {1: [[error(404)]]}), lake.bronze
    ) == IngestReport(0, 1, 0)
    assert landed_ids(spark, lake.bronze) == []


@pytest.mark.parametrize("move", [2, 3, 4, 5])
def test_retrying_interrupted_load_creates_no_duplicates(spark, lake, move):
    ingest_scans(
        create_response_log(
            spark, {n: [[records(n)], [EMPTY_PAGE_RESPONSE]] for n in (1, 2)}
        ),
        lake.bronze,
    )
    rescan_df = create_response_log(spark, {1: [[records(10)], [EMPTY_PAGE_RESPONSE]]})
    with inject_rename_failures(range(move, 99)), pytest.raises(
        OSError, match="refused"
    ):
        ingest_scans(rescan_df, lake.bronze)
    ingest_scans(rescan_df, lake.bronze)
    assert landed_ids(spark, lake.bronze) == [(1, 10), (2, 2)]
