"""Operational reports over the source and daily job logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.monitoring.runs import (
    flag_slow_attempts,
    compute_freshness,
    reconcile_counts,
    find_restart_points,
    compute_stage_metrics,
)
from maltlake.monitoring.source import (
    estimate_changed_ids,
    estimate_daily_latency,
    compute_hourly_health,
    sketch_changed_ids,
)
from maltlake.plans.journal import read_run_log
from maltlake.plans.lake import Lake
from maltlake.plans.refresh import refresh, create_snapshot_source
from maltlake.session import new_scratch_path
from maltlake.sinks.tables import publish_table
from maltlake.sources.tables import read_table

_TIMED_ATTEMPTS = """(
    SELECT *, CASE WHEN status = 'success' AND ended_at >= started_at
                   THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds
    FROM task_runs)"""


def api_health_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the source API's hourly request volume, error rate, throttling and latency."""
    return compute_hourly_health(read_table(spark, sf_dir, "api_responses"))


HOURLY_HEALTH_SQL = """
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS requests, count(DISTINCT scan_id) AS scans,
       count(*) FILTER (status IS DISTINCT FROM 200) AS errors,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (attempt > 1) AS retries,
       errors / requests AS error_rate, avg(latency_ms) AS mean_latency_ms,
       list_extract(list_sort(list(latency_ms) FILTER (latency_ms IS NOT NULL)),
                    (count(latency_ms) * 95 + 99) // 100)
       AS p95_latency_ms
FROM api_responses GROUP BY hour_start"""


def approx_latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the source API's daily median and tail latency."""
    return estimate_daily_latency(read_table(spark, sf_dir, "api_responses"))


def approx_weekly_changed_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct listings changed per day and per trailing week from stored sketches."""
    sketches = sketch_changed_ids(read_table(spark, sf_dir, "brewery_changes"))
    return estimate_changed_ids(
        publish_table(sketches, new_scratch_path(spark, "changed-ids"))
    )


def refresh_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh a scratch lake from the snapshot and return the job's per-stage run log."""
    lake = Lake.scratch(spark)
    refresh(spark, lake, create_snapshot_source(read_table(spark, sf_dir, "breweries")))
    return read_run_log(spark, lake.runs).select(
        "task", "try_number", "status", "record_count"
    )


BASELINE_RUN_SQL = """
SELECT unnest(['ingest_bronze', 'transform_silver', 'aggregate_gold']) AS task, 1 AS try_number,
       'success' AS status, (SELECT count(*) FROM breweries) AS record_count"""


def task_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duration, record count and error rate per stage and day, across all feeds."""
    return compute_stage_metrics(read_table(spark, sf_dir, "task_runs"))


STAGE_METRICS_SQL = f"""
SELECT run_date, task, count(*) AS tries, count(DISTINCT feed_id) AS feeds,
       count(*) FILTER (status IS DISTINCT FROM 'success') AS errors, errors / tries AS error_rate,
       coalesce(sum(record_count) FILTER (status = 'success'), 0)::BIGINT AS records,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM {_TIMED_ATTEMPTS} GROUP BY run_date, task"""


def run_restart_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List incomplete daily runs and the stage each must restart from."""
    return find_restart_points(read_table(spark, sf_dir, "task_runs"))


RESTART_POINTS_SQL = """
WITH stages AS (
    SELECT feed_id, run_date, unnest([1, 2, 3]) AS step,
           unnest(['ingest_bronze', 'transform_silver', 'aggregate_gold']) AS task
    FROM (SELECT DISTINCT feed_id, run_date FROM task_runs)
)
SELECT feed_id, run_date, task AS restart_task, count(task_run_id) AS tries,
       tries >= 2 AS retries_used_up
FROM stages LEFT JOIN task_runs USING (feed_id, run_date, task)
GROUP BY feed_id, run_date, task, step
HAVING first(status ORDER BY try_number DESC, task_run_id DESC) IS DISTINCT FROM 'success'
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY step) = 1"""


def reconcile_layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each run's bronze, silver and gold counts and report the first mismatch."""
    return reconcile_counts(read_table(spark, sf_dir, "task_runs"))


LAYER_COUNTS_SQL = """
SELECT *, CASE WHEN bronze_rows IS NULL OR silver_rows IS NULL OR gold_total IS NULL
               THEN 'incomplete'
               WHEN silver_rows <> bronze_rows THEN 'silver_differs'
               WHEN gold_total <> silver_rows THEN 'gold_differs' ELSE 'balanced' END AS verdict
FROM (
    SELECT feed_id, run_date, max(covered) FILTER (task = 'ingest_bronze') AS bronze_rows,
           max(covered) FILTER (task = 'transform_silver') AS silver_rows,
           max(covered) FILTER (task = 'aggregate_gold') AS gold_total
    FROM (SELECT *, status IS NOT DISTINCT FROM 'success' AS succeeded,
                 CASE WHEN succeeded THEN record_count END AS covered
          FROM task_runs
          QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, task
                    ORDER BY succeeded DESC, try_number DESC, task_run_id DESC) = 1)
    GROUP BY feed_id, run_date)"""


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feed's gold table freshness and longest outage."""
    return compute_freshness(read_table(spark, sf_dir, "task_runs"))


FRESHNESS_SQL = """
WITH feed_days AS (
    SELECT feed_id, unnest((SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)
                            FROM task_runs))::DATE AS run_date
    FROM (SELECT DISTINCT feed_id FROM task_runs)
), marked AS (
    SELECT *, count(refreshed) OVER (PARTITION BY feed_id ORDER BY run_date) AS refreshes
    FROM feed_days LEFT JOIN (
        SELECT DISTINCT feed_id, run_date, run_date AS refreshed FROM task_runs
        WHERE task = 'aggregate_gold' AND status = 'success') USING (feed_id, run_date)
)
SELECT feed_id, max(refreshes)::INT AS refreshed_days, max(refreshed) AS last_refresh,
       arg_max(outage, refreshes)::INT AS days_behind, max(outage)::INT AS longest_outage
FROM (SELECT feed_id, refreshes, max(refreshed) AS refreshed, count(*) - count(refreshed) AS outage
      FROM marked GROUP BY feed_id, refreshes)
GROUP BY feed_id"""


def flag_slow_task_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each successful attempt's actual and expected duration, and flag slow attempts."""
    return flag_slow_attempts(read_table(spark, sf_dir, "task_runs"))


SLOW_ATTEMPTS_SQL = f"""
SELECT *, seconds > 3 * expected_seconds AS slow FROM (
    SELECT task_run_id, task, seconds,
           CASE WHEN min(record_count) OVER stage = max(record_count) OVER stage
                THEN avg(seconds) OVER stage
                ELSE regr_intercept(seconds, record_count) OVER stage
                     + regr_slope(seconds, record_count) OVER stage * record_count
                END AS expected_seconds
    FROM {_TIMED_ATTEMPTS} WHERE seconds IS NOT NULL AND record_count IS NOT NULL
    WINDOW stage AS (PARTITION BY task))"""
