"""Derive the outcome and records of each scan of the paginated API from a response log.

A scan reads pages in order, starting at 1. It advances after a page with records, completes on an
empty page, and fails on anything else or when a page has no response left to try. Although this is
sequential, a page is reached if and only if ``page - 1`` earlier pages have records. A running
count can check that, so all pages are evaluated in parallel without shuffling response bodies.

The log has the columns ``response_id, scan_id, page, attempt, status, retry_after, body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.json_text import count_records, is_empty_object
from maltlake.operators.groups import top_per_group
from maltlake.operators.reuse import broadcast_if_small
from maltlake.sources.paging import (
    DEFAULT_POLICY,
    FIRST_ERROR_STATUS,
    RETRYABLE_STATUSES,
    RETRY_AFTER_STATUSES,
    PagingPolicy,
)
from maltlake.sources.records import explode_records, with_fields, with_record_count

# Running counts are computed over the pages of a block, then over the blocks of a scan. Page
# numbers are 32-bit, so no window partition can exceed about half a million rows.
PAGES_PER_BLOCK = 4_096

_COST_COLUMNS = ("requests", "retries", "records", "wait_ms")


def compute_scan_outcomes(
    responses: DataFrame, policy: PagingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per scan with its ``completed`` flag, ``last_page`` and cost metrics.

    The metrics are ``requests`` made, ``retries`` among them, ``records`` received (even if the
    scan later failed) and ``wait_ms``, the policy's total inter-page delay and retry backoff.
    """
    pages = _compute_page_outcomes(responses, policy).withColumn(
        "block", _page_block_index("page")
    )
    offset_in_block = F.when(F.col("page") >= 1, (F.col("page") - 1) % PAGES_PER_BLOCK)
    blocks = _sum_reachable_parts(pages, ["scan_id", "block"], "page", offset_in_block)
    scans = _sum_reachable_parts(
        blocks, ["scan_id"], "block", F.col("block") * PAGES_PER_BLOCK
    )
    return scans.select(
        "scan_id",
        (F.col("empty_pages") > 0).alias("completed"),
        (F.col("full_pages") + 1).cast("int").alias("last_page"),
        *_COST_COLUMNS,
    )


def extract_completed_records(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return ``scan_id, page, pos, payload`` for every record of the completed scans.

    In a completed scan, each page's records come from its first successful response. Those
    responses are selected using only narrow columns and joined by block to avoid skew from long
    scans.
    """
    block = F.explode(F.sequence(F.lit(0), _page_block_index("last_page")))
    blocks = outcomes.where("completed").select(
        "scan_id", "last_page", block.alias("block")
    )
    selected = (
        _first_response_per_page(responses.where(_is_successful_response()))
        .withColumn("block", _page_block_index("page"))
        .join(blocks, ["scan_id", "block"])
        .where((F.col("page") >= 1) & (F.col("page") < F.col("last_page")))
    )
    return _extract_records(responses, selected)


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose body is a JSON array of objects."""
    return with_record_count(responses.where(_is_successful_response()), "body").where(
        "records IS NOT NULL"
    )


def filter_selected_responses(responses: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the successful responses whose ``response_id`` is in ``selected``.

    Nearly all are selected, so this anti-joins against the excluded ids. If those are small enough
    to broadcast, bodies are filtered without a shuffle. Otherwise they are shuffled by unique id.
    """
    successful = responses.where(_is_successful_response())
    excluded_ids = successful.select("response_id").join(
        selected, "response_id", "anti"
    )
    return successful.join(broadcast_if_small(excluded_ids), "response_id", "anti")


def find_duplicate_records(responses: DataFrame) -> DataFrame:
    """Find the ids duplicated within a scan, with their number of ``copies`` and page range.

    Duplicates occur when the source changes during a scan and its pages shift. Each page's first
    valid response is used, regardless of the scan's outcome.
    """
    records = _extract_records(
        responses, _first_response_per_page(filter_valid_responses(responses))
    )
    return (
        with_fields(records, fields=[])
        .where(F.col("id").isNotNull())
        .groupBy("scan_id", "id")
        .agg(
            F.count("*").alias("copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .where(F.col("copies") > 1)
    )


def _compute_page_outcomes(responses: DataFrame, policy: PagingPolicy) -> DataFrame:
    """Apply the retry policy to each recorded page independently, assuming the scan reached it."""
    status = F.col("status")
    body = F.col("body")
    records = F.col("records")
    retryable = (
        status.isNull()
        | status.isin(*RETRYABLE_STATUSES)
        | (status.isin(*RETRY_AFTER_STATUSES) & F.col("retry_after").isNotNull())
    )
    record_count = F.when(
        _is_successful_response(),
        F.when(is_empty_object(body), 0).otherwise(count_records(body)),
    )
    classified = responses.withColumns(
        {"retryable": retryable, "records": record_count}
    )

    page_keys = ["scan_id", "page"]
    order_cols = ["attempt", "response_id"]
    window = Window.partitionBy(*page_keys).orderBy(*order_cols)
    is_tried = F.bool_and("retryable").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    retry_after_ms = F.lag("retry_after").over(window).cast("bigint") * 1_000
    backoff_ms = F.lit(
        [round(policy.backoff_before(n) * 1_000) for n in range(policy.retries + 1)]
    )
    wait_ms = F.when(retry_after_ms > 0, retry_after_ms).otherwise(
        F.element_at(backoff_ms, F.col("try_no"))
    )
    full_pages = F.count_if(records > 0)
    return (
        top_per_group(classified, page_keys, order_cols, policy.retries + 1, "try_no")
        .withColumns(
            {"is_tried": F.coalesce(is_tried, F.lit(True)), "wait_ms": wait_ms}
        )
        .where("is_tried")
        .groupBy(*page_keys)
        .agg(
            full_pages.alias("full_pages"),
            F.count_if(records == 0).alias("empty_pages"),
            F.count("*").alias("requests"),
            (F.count("*") - 1).alias("retries"),
            F.sum(records).alias("records"),
            (F.sum("wait_ms") + full_pages * round(policy.delay * 1_000)).alias(
                "wait_ms"
            ),
        )
    )


def _sum_reachable_parts(
    df: DataFrame, keys: list[str], order_col: str, pages_before: Column
) -> DataFrame:
    """Sum metrics per group over the pages or blocks whose ``pages_before`` all had records."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_reached = F.sum("full_pages").over(window) - F.col("full_pages") == pages_before
    sums = (
        F.expr(f"coalesce(sum({name}) FILTER (WHERE is_reached), 0) AS {name}")
        for name in ("full_pages", "empty_pages", *_COST_COLUMNS)
    )
    return df.withColumn("is_reached", is_reached).groupBy(*keys).agg(*sums)


def _first_response_per_page(responses: DataFrame) -> DataFrame:
    first_response_id = F.min_by("response_id", F.struct("attempt", "response_id"))
    return responses.groupBy("scan_id", "page").agg(
        first_response_id.alias("response_id")
    )


def _extract_records(responses: DataFrame, selected: DataFrame) -> DataFrame:
    return explode_records(
        filter_selected_responses(responses, selected), "body", keep=["scan_id", "page"]
    )


def _is_successful_response() -> Column:
    return F.col("status") < FIRST_ERROR_STATUS


def _page_block_index(page_col: str) -> Column:
    return F.floor((F.col(page_col).cast("bigint") - 1) / PAGES_PER_BLOCK)
