"""Queries that replay input tables through the streaming jobs, restarting for each batch."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.plans.gold import read_gold
from maltlake.plans.lake import Lake
from maltlake.session import new_scratch_path
from maltlake.sources.json_files import read_fields
from maltlake.sources.records import LISTING_FIELDS
from maltlake.sources.tables import read_partitioned, read_table
from maltlake.sql import (
    LATEST_CHANGES,
    LINE_RECORDS,
    curated_sql,
    fields_sql,
    gold_sql,
    key_bytes_sql,
    records_sql,
)
from maltlake.streaming.activity import count_activity
from maltlake.streaming.alerts import raise_alerts, read_alerts
from maltlake.streaming.lines import append_to_silver, count_into_gold
from maltlake.streaming.listings import (
    count_listings_into_gold,
    merge_into_listings,
    read_listings,
)
from maltlake.streaming.pages import PAGE_ORIGIN, land_pages
from maltlake.streaming.replay import replay_in_batches

_CURATED_LINES = curated_sql(
    f"(SELECT line_id, landed_at, {fields_sql(*LISTING_FIELDS)} FROM {LINE_RECORDS})"
)
_LIVE_CHANGES = f"(SELECT * FROM {LATEST_CHANGES} WHERE op <> 'delete')"


def _iter_batches(
    spark: SparkSession, sf_dir: str, table: str, order_by: Column
) -> Iterator[DataFrame]:
    df = read_table(spark, sf_dir, table)
    return replay_in_batches(df, order_by, new_scratch_path(spark, "landing"))


def _iter_line_batches(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    return _iter_batches(spark, sf_dir, "bronze_lines", F.col("line_id"))


def _iter_change_batches(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    return _iter_batches(
        spark, sf_dir, "brewery_changes", F.unix_micros("published_at")
    )


def stream_page_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each page once from the response stream and return the bronze records."""
    bronze = Lake.scratch(spark).bronze
    checkpoint = new_scratch_path(spark, "checkpoint")
    for responses in _iter_batches(
        spark, sf_dir, "api_responses", F.col("response_id")
    ):
        land_pages(responses, bronze, checkpoint)
    return read_fields(spark, bronze, PAGE_ORIGIN, ("name", "brewery_type", "state"))


LANDED_PAGES_SQL = f"""
WITH pages AS (
    SELECT scan_id, page, response_id, {records_sql("body")} AS records FROM api_responses
    WHERE status < 400 AND records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, page ORDER BY response_id) = 1
)
SELECT scan_id, page, pos, response_id, {fields_sql("name", "brewery_type", "state")}
FROM (SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT - 1 AS pos,
             unnest(records) AS record FROM pages)"""


def stream_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate the stream of bronze lines and return the silver table."""
    lake = Lake.scratch(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    for lines in _iter_line_batches(spark, sf_dir):
        append_to_silver(lines, lake.silver, lake.quarantine, checkpoint)
    fields = ", ".join(f"{name} string" for name in LISTING_FIELDS)
    return read_partitioned(spark, lake.silver, f"line_id bigint, id bigint, {fields}")


ACCEPTED_LINES_SQL = f"""
SELECT * EXCLUDE (landed_at) FROM {_CURATED_LINES} WHERE {key_bytes_sql("state")} <= 249"""


def stream_gold_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate the stream of bronze lines and return the gold counts."""
    gold = Lake.scratch(spark).gold
    checkpoint = new_scratch_path(spark, "checkpoint")
    for lines in _iter_line_batches(spark, sf_dir):
        count_into_gold(lines, gold, checkpoint)
    return spark.read.parquet(gold)


GOLD_FROM_LINES_SQL = f"""
SELECT coalesce(brewery_type, 'unknown') AS brewery_type, state, count(*) AS brewery_count,
       max(landed_at) AS last_landed_at
FROM {_CURATED_LINES} GROUP BY ALL"""


def stream_upsert_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the change stream batch by batch and return the current listings."""
    table = new_scratch_path(spark, "listings")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for changes in _iter_change_batches(spark, sf_dir):
        merge_into_listings(changes, table, checkpoint)
    return read_listings(spark, table).select(
        "id", "change_id", *LISTING_FIELDS, "updated_at"
    )


CURRENT_LISTINGS_SQL = f"""
SELECT id, change_id, name, brewery_type, city, state, updated_at
FROM {curated_sql(_LIVE_CHANGES)}"""


def stream_gold_from_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stream of listing inserts, updates and deletes and return the gold counts."""
    gold = Lake.scratch(spark).gold
    checkpoint = new_scratch_path(spark, "checkpoint")
    for changes in _iter_change_batches(spark, sf_dir):
        count_listings_into_gold(changes, gold, checkpoint)
    return read_gold(spark, gold)


GOLD_FROM_CHANGES_SQL = f"SELECT * FROM {gold_sql(_LIVE_CHANGES)}"


def stream_change_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count on-time and late changes per event-time hour and return the stored counts."""
    root = new_scratch_path(spark, "activity")
    for changes in _iter_change_batches(spark, sf_dir):
        count_activity(changes, f"{root}/hourly", f"{root}/late", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/hourly")


HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, op,
       count(DISTINCT change_id) FILTER (published_at <= updated_at + INTERVAL 24 HOUR) AS on_time,
       count(DISTINCT change_id) FILTER (published_at > updated_at + INTERVAL 24 HOUR) AS too_late
FROM brewery_changes GROUP BY ALL"""


def stream_failure_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the task run log and return the open and resolved failure alerts."""
    root = new_scratch_path(spark, "alerts")
    for task_runs in _iter_batches(
        spark, sf_dir, "task_runs", F.unix_micros("started_at")
    ):
        raise_alerts(
            task_runs, f"{root}/alerts", f"{root}/notices", f"{root}/checkpoint"
        )
    return read_alerts(spark, f"{root}/alerts")


FAILURE_ALERTS_SQL = """
WITH tries AS (
    SELECT *, status IS DISTINCT FROM 'success' AS failed,
           row_number() OVER (ORDER BY started_at, task_run_id) AS place
    FROM task_runs
), failures AS (
    SELECT f.*, s.task_run_id AS ended_by, s.started_at AS resolved_at
    FROM (FROM tries WHERE failed) f ASOF LEFT JOIN (FROM tries WHERE NOT failed) s
         ON f.feed_id = s.feed_id AND f.task = s.task AND f.place < s.place
    QUALIFY bool_or(f.try_number >= 2) OVER (PARTITION BY f.feed_id, f.task, ended_by
                                             ORDER BY f.place)
)
SELECT min_by(task_run_id, place) AS task_run_id, feed_id, task,
       min_by(run_date, place) AS run_date, min(started_at) AS opened_at, resolved_at,
       count(*) AS failed_tries
FROM failures GROUP BY feed_id, task, ended_by, resolved_at"""
