"""Ingest pages into bronze from a stream of API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.sinks.tables import publish_lines
from maltlake.sources.json_files import read_payloads
from maltlake.sources.records import build_envelope, explode_records
from maltlake.sources.scans import filter_selected_responses, filter_valid_responses
from maltlake.streaming.batches import (
    deduplicate_across_batches,
    at_least_batch_min,
    run_batches,
)

# Schema of the lineage columns that identify an ingested record's source.
PAGE_ORIGIN = "scan_id bigint, page int, pos int, response_id bigint"

_PAGE_KEYS = ["scan_id", "page"]


def land_pages(responses: DataFrame, bronze: str, checkpoint: str) -> None:
    """Append the records from each page's first valid response to bronze.

    The deduplication state holds only page identifiers, never response bodies. Pages are written
    without waiting for their scan to complete.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        min_response_id = F.min("response_id").alias("response_id")
        first_responses = (
            filter_valid_responses(batch).groupBy(*_PAGE_KEYS).agg(min_response_id)
        )
        state_path = f"{checkpoint}/landed_pages"
        new_pages = deduplicate_across_batches(
            first_responses,
            _PAGE_KEYS,
            state_path,
            batch_id,
            at_least_batch_min(batch, "scan_id"),
        )
        new_responses = filter_selected_responses(batch, new_pages)
        records = explode_records(
            new_responses, "body", keep=[*_PAGE_KEYS, "response_id"]
        )
        envelope = build_envelope([*_PAGE_KEYS, "pos", "response_id"])
        publish_lines(records, envelope, f"{bronze}/batch={batch_id}")

    run_batches(responses, ingest_batch, checkpoint, bronze)


def read_bronze_pages(spark: SparkSession, bronze: str) -> DataFrame:
    """Read the output of :func:`land_pages` as ``scan_id, page, pos, response_id, payload``."""
    return read_payloads(spark, bronze, PAGE_ORIGIN).drop("batch")
