"""Queries that run the incremental jobs on the listings change feed and snapshots."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.changes.backfill import backfill, read_history
from maltlake.changes.gold_update import update_gold
from maltlake.changes.history import build_listing_versions
from maltlake.changes.latest import get_latest_records
from maltlake.changes.marks import load_new_changes, read_loaded_changes
from maltlake.changes.partitions import refresh_partitions
from maltlake.changes.snapshots import (
    compute_daily_count_changes,
    diff_snapshots,
    compute_lifespans,
)
from maltlake.changes.upsert import merge_changes
from maltlake.errors import EmptyTableError
from maltlake.operators.calendar import get_latest_dates
from maltlake.plans.gold import count_raw_rows, publish_counts
from maltlake.plans.lake import Lake
from maltlake.plans.silver import curate, publish_silver
from maltlake.session import new_scratch_path
from maltlake.sinks.tables import publish_table
from maltlake.sources.records import LISTING_FIELDS
from maltlake.sources.tables import read_partitioned, read_table
from maltlake.sql import LATEST_CHANGES, curated_sql, gold_sql

_WEEKLY_CUTOFFS = [datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22)]

_EFFECTIVE_CHANGES = f"""(
    SELECT * FROM {LATEST_CHANGES} c
    WHERE NOT EXISTS (
        SELECT 1 FROM breweries b WHERE b.id = c.id AND b.updated_at > c.updated_at))"""
_SNAPSHOT_DATES = """(
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
           row_number() OVER (ORDER BY snapshot_date DESC) AS age
    FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots))"""


def dedupe_latest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the latest record for each id."""
    return get_latest_records(read_table(spark, sf_dir, "breweries"))


LATEST_RECORDS_SQL = """
SELECT id, name, brewery_type, city, state, updated_at, count(*) OVER (PARTITION BY id) AS copies
FROM breweries
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, name NULLS LAST,
                           brewery_type NULLS LAST, city NULLS LAST, state NULLS LAST) = 1"""


def upsert_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the snapshot, merge the full change feed into it and return the result."""
    silver_path = Lake.scratch(spark).silver
    listings = read_table(spark, sf_dir, "breweries").select(
        "id", *LISTING_FIELDS, "updated_at"
    )
    publish_silver(listings, silver_path)
    merge_changes(read_table(spark, sf_dir, "brewery_changes"), silver_path)
    return read_partitioned(spark, silver_path, listings.schema).select(
        *listings.columns
    )


MERGED_SILVER_SQL = f"""
WITH effective AS {_EFFECTIVE_CHANGES}, merged AS (
    SELECT * FROM breweries WHERE id NOT IN (SELECT id FROM effective)
    UNION ALL BY NAME SELECT * FROM effective WHERE op <> 'delete'
)
SELECT id, name, brewery_type, city, state, updated_at FROM {curated_sql("merged")}"""


def incremental_load_by_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the change feed by watermark in three weekly runs, a catch-up run and an empty run."""
    changes = read_table(spark, sf_dir, "brewery_changes")
    target_path = new_scratch_path(spark, "changes")
    for cutoff in (*_WEEKLY_CUTOFFS, None, None):
        load_new_changes(changes, target_path, cutoff)
    loaded_changes = read_loaded_changes(spark, target_path)
    return loaded_changes.select(
        "change_id", "id", "op", "updated_at", "published_at", "run_no", "late"
    )


LOADED_CHANGES_SQL = f"""
WITH loaded AS (
    SELECT DISTINCT change_id, id, op, updated_at, published_at,
           1 + {" + ".join(f"(published_at > TIMESTAMPTZ '{c}')::INT" for c in _WEEKLY_CUTOFFS)}
           AS run_no
    FROM brewery_changes
)
SELECT *, coalesce(updated_at <= (SELECT max(published_at) FROM loaded WHERE run_no < l.run_no),
                   false) AS late
FROM loaded l"""


def incremental_gold_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the change feed to the snapshot's gold counts and return the deltas per group."""
    gold_path = Lake.scratch(spark).gold
    listings = read_table(spark, sf_dir, "breweries")
    publish_counts(count_raw_rows(listings), gold_path)
    changes = read_table(spark, sf_dir, "brewery_changes")
    return update_gold(curate(listings), changes, gold_path, batch_id="whole-feed")


GOLD_DELTAS_SQL = f"""
WITH effective AS {_EFFECTIVE_CHANGES}, movements AS (
    SELECT brewery_type, state, true AS is_old, id IN (SELECT id FROM effective) AS is_removed
    FROM breweries
    UNION ALL SELECT brewery_type, state, false, false FROM effective WHERE op <> 'delete'
)
SELECT coalesce(brewery_type, 'unknown') AS brewery_type, state,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (is_removed) AS removed,
       count(*) FILTER (NOT is_old) AS added, count(*) FILTER (NOT is_removed) AS brewery_count
FROM {curated_sql("movements")} GROUP BY ALL"""


def brewery_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history, with one validity period per listing version."""
    versions = build_listing_versions(read_table(spark, sf_dir, "brewery_changes"))
    return publish_table(versions, new_scratch_path(spark, "history"))


LISTING_VERSIONS_SQL = """
WITH edits AS (
    SELECT *,
           CASE WHEN op <> 'delete' THEN to_json([name, brewery_type, city, state]) END AS content
    FROM brewery_changes
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM edits
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY updated_at))::INT AS version,
       name, brewery_type, city, state, updated_at AS valid_from, valid_to
FROM (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM turns)
WHERE op <> 'delete'"""


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings added, removed or changed between consecutive snapshots."""
    return diff_snapshots(read_table(spark, sf_dir, "brewery_snapshots"))


SNAPSHOT_DIFFERENCES_SQL = f"""
WITH contents AS (
    SELECT snapshot_date, id,
           list_sort(list(DISTINCT to_json([name, brewery_type, city, state])::VARCHAR)) AS content
    FROM brewery_snapshots GROUP BY ALL
), newer AS (
    SELECT snapshot_date, id, previous_date, content
    FROM contents JOIN {_SNAPSHOT_DATES} USING (snapshot_date) WHERE previous_date IS NOT NULL
), older AS (
    SELECT d.snapshot_date, id, previous_date, content
    FROM contents c JOIN {_SNAPSHOT_DATES} d ON c.snapshot_date = d.previous_date
)
SELECT snapshot_date, id, previous_date,
       CASE WHEN older.content IS NULL THEN 'added' WHEN newer.content IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM newer FULL JOIN older USING (snapshot_date, id, previous_date)
WHERE newer.content IS DISTINCT FROM older.content"""


def refresh_changed_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh silver from the latest snapshot and return the action taken per state partition."""
    silver_path = Lake.scratch(spark).silver
    snapshots = read_table(spark, sf_dir, "brewery_snapshots")
    latest_snapshots = [
        snapshots.where(F.col("snapshot_date") == day).drop("snapshot_date")
        for day in get_latest_dates(snapshots, "snapshot_date", 2)
    ]
    if not latest_snapshots:
        raise EmptyTableError("There is no snapshot to refresh from")
    for previous_snapshot in latest_snapshots[1:]:
        publish_silver(previous_snapshot, silver_path)
    return refresh_partitions(latest_snapshots[0], silver_path)


PARTITION_ACTIONS_SQL = f"""
SELECT state,
       CASE WHEN min(age) = 2 THEN 'drop' WHEN max(age) = 1 THEN 'create'
            WHEN list_sort(list(content) FILTER (age = 1))
                 = list_sort(list(content) FILTER (age = 2))
            THEN 'keep' ELSE 'rewrite' END AS action,
       count(*) FILTER (age = 2) AS old_rows, count(*) FILTER (age = 1) AS new_rows
FROM (SELECT *, to_json([id::VARCHAR, name, brewery_type, city])::VARCHAR AS content
      FROM {curated_sql("brewery_snapshots")})
JOIN {_SNAPSHOT_DATES} USING (snapshot_date) WHERE age <= 2 GROUP BY state"""


def backfill_gold_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the gold history table from all retained snapshots and return it."""
    history_path = new_scratch_path(spark, "gold-history")
    backfill(read_table(spark, sf_dir, "brewery_snapshots"), history_path)
    return read_history(spark, history_path)


GOLD_HISTORY_SQL = f"SELECT * FROM {gold_sql('brewery_snapshots', 'snapshot_date')}"


def gold_daily_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold counts that changed between consecutive snapshots."""
    snapshots = read_table(spark, sf_dir, "brewery_snapshots")
    return compute_daily_count_changes(count_raw_rows(snapshots, by=["snapshot_date"]))


DAILY_COUNT_CHANGES_SQL = f"""
WITH history AS ({GOLD_HISTORY_SQL}), older AS (
    SELECT d.snapshot_date, brewery_type, state, brewery_count AS earlier
    FROM history h JOIN {_SNAPSHOT_DATES} d ON h.snapshot_date = d.previous_date
)
SELECT snapshot_date, brewery_type, state, coalesce(earlier, 0) AS previous_count,
       coalesce(brewery_count, 0) AS brewery_count,
       coalesce(brewery_count, 0) - coalesce(earlier, 0) AS delta
FROM history FULL JOIN older USING (snapshot_date, brewery_type, state)
WHERE delta <> 0 AND snapshot_date > (SELECT min(snapshot_date) FROM history)"""


def listing_lifespans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's lifespan and gaps, to distinguish removals from incomplete scans."""
    return compute_lifespans(read_table(spark, sf_dir, "brewery_snapshots"))


LIFESPANS_SQL = f"""
SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS seen,
       coalesce(sum(skipped), 0)::BIGINT AS missed, count(*) FILTER (skipped > 0) AS gaps,
       min(age) = 1 AS still_listed
FROM (SELECT *, age - lag(age) OVER (PARTITION BY id ORDER BY age) - 1 AS skipped
      FROM (SELECT DISTINCT id, snapshot_date FROM brewery_snapshots)
      JOIN {_SNAPSHOT_DATES} USING (snapshot_date))
GROUP BY id"""
