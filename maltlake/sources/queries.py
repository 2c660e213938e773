"""Queries over the recorded API responses and the lake's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.plans.lake import Lake
from maltlake.plans.silver import publish_silver
from maltlake.session import new_scratch_path
from maltlake.sinks.tables import publish_partitioned, publish_table
from maltlake.sources.records import with_fields
from maltlake.sources.scans import (
    extract_completed_records,
    find_duplicate_records,
    compute_scan_outcomes,
)
from maltlake.sources.tables import read_partitioned, read_partitions, read_table
from maltlake.sql import SCAN_REPLAY_CTE, SILVER, fields_sql, records_sql

# Covers a large state, the default value, a code with a leading zero, a partition value that is
# escaped on disk and a state that does not exist.
_SELECTED_STATES = ("Velmarrow", "Unknown", "01", "zone=7%b", "Nowhere")
_ADDRESS_FIELDS = ("street", "city", "postal_code", "country")


def page_scan_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome and cost metrics of each recorded scan under the paging policy."""
    return compute_scan_outcomes(read_table(spark, sf_dir, "api_responses"))


SCAN_OUTCOMES_SQL = f"""{SCAN_REPLAY_CTE}
SELECT scan_id, count(*) FILTER (effect = 'end') > 0 AS completed, max(page) AS last_page,
       count(effect) AS requests, count(effect) FILTER (try_no > 1) AS retries,
       coalesce(sum(len(records)) FILTER (effect = 'records'), 0)::BIGINT AS records,
       (coalesce(sum(waited_ms) FILTER (effect IS NOT NULL), 0)
        + 500 * count(*) FILTER (effect = 'records'))::BIGINT AS wait_ms
FROM tried GROUP BY scan_id"""


def page_overlap_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids duplicated within a scan, which inflate the gold counts."""
    return find_duplicate_records(read_table(spark, sf_dir, "api_responses"))


PAGE_OVERLAPS_SQL = f"""
WITH pages AS (
    SELECT scan_id, page, {records_sql("body")} AS records FROM api_responses
    WHERE status < 400 AND records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, page ORDER BY attempt, response_id) = 1
)
SELECT scan_id, id, count(*) AS copies, min(page) AS first_page, max(page) AS last_page
FROM (SELECT scan_id, page, {fields_sql()}
      FROM (SELECT scan_id, page, unnest(records) AS record FROM pages))
WHERE id IS NOT NULL GROUP BY ALL HAVING copies > 1"""


def paged_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's address directly from the response bodies of completed scans."""
    responses = read_table(spark, sf_dir, "api_responses")
    records = with_fields(
        extract_completed_records(responses, compute_scan_outcomes(responses)),
        _ADDRESS_FIELDS,
    )
    return records.select("scan_id", "page", "pos", "id", *_ADDRESS_FIELDS)


PAGED_ADDRESSES_SQL = f"""{SCAN_REPLAY_CTE}
SELECT scan_id, page, pos, {fields_sql(*_ADDRESS_FIELDS)} FROM landed"""


def read_silver_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the selected states' listings from silver, pruning all other partitions."""
    silver_path = Lake.scratch(spark).silver
    publish_silver(read_table(spark, sf_dir, "breweries"), silver_path)
    listings = read_partitions(spark, silver_path, "state", _SELECTED_STATES)
    return listings.select("id", "name", "brewery_type", "city", "state")


SELECTED_STATES_SQL = f"""
SELECT id, name, brewery_type, city, state FROM {SILVER} WHERE state IN {_SELECTED_STATES}"""


def snapshots_from_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the snapshots partitioned by date and read them back with the date as a string."""
    path = new_scratch_path(spark, "snapshots")
    publish_partitioned(
        read_table(spark, sf_dir, "brewery_snapshots"), path, "snapshot_date"
    )
    return read_partitioned(spark, path)


SNAPSHOTS_FROM_PARTITIONS_SQL = """
SELECT * EXCLUDE (snapshot_date), snapshot_date::VARCHAR AS snapshot_date FROM brewery_snapshots"""


def snapshots_and_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read snapshots and changes as one table with a merged schema; missing columns are null."""
    path = new_scratch_path(spark, "sightings")
    for name in ("brewery_changes", "brewery_snapshots"):
        publish_table(read_table(spark, sf_dir, name), f"{path}/origin={name}")
    merged = read_partitioned(spark, path)
    return merged.select(
        "origin", "id", "name", "state", "snapshot_date", "change_id", "op"
    )


SNAPSHOTS_AND_CHANGES_SQL = """
SELECT origin, id, name, state, snapshot_date, change_id, op
FROM (SELECT 'brewery_changes' AS origin, * FROM brewery_changes
      UNION ALL BY NAME SELECT 'brewery_snapshots' AS origin, * FROM brewery_snapshots)"""
