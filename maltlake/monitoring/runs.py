"""Reports on the daily job's run log, which has one row per stage attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.instants import seconds_between
from maltlake.operators.quantiles import median, rank_values
from maltlake.operators.reuse import broadcast_if_small
from maltlake.plans.journal import AGGREGATE, STAGE_RETRIES, STAGES, SUCCESS

_RUN_KEYS = ("feed_id", "run_date")


def compute_stage_metrics(attempts: DataFrame) -> DataFrame:
    """Compute attempt, error and record counts and exact duration statistics per stage and day."""
    keys = ["run_date", "task"]
    error_count = F.count_if(~_succeeded())
    counts = attempts.groupBy(*keys).agg(
        F.count("*").alias("tries"),
        F.count_distinct("feed_id").alias("feeds"),
        error_count.alias("errors"),
        (error_count / F.count("*")).alias("error_rate"),
        F.coalesce(F.sum(F.when(_succeeded(), F.col("record_count"))), F.lit(0)).alias(
            "records"
        ),
    )
    durations = (
        rank_values(_get_successful_attempts(attempts), keys, F.col("seconds"))
        .groupBy(*keys)
        .agg(median().alias("median_seconds"), F.max("value").alias("max_seconds"))
    )
    return counts.join(durations, keys, "left")


def find_restart_points(
    attempts: DataFrame, max_retries: int = STAGE_RETRIES
) -> DataFrame:
    """List incomplete runs, each with the first stage whose latest attempt did not succeed."""

    def restart_point(stage: str) -> Column:
        is_stage = F.col("task") == stage
        is_complete = F.coalesce(
            _last_attempt_value(_succeeded(), is_stage), F.lit(False)
        )
        restart = F.struct(
            F.lit(stage).alias("restart_task"), F.count_if(is_stage).alias("tries")
        )
        return F.when(~is_complete, restart)

    runs = attempts.groupBy(*_RUN_KEYS).agg(
        F.coalesce(*map(restart_point, STAGES)).alias("restart")
    )
    incomplete_runs = runs.dropna(subset="restart").select(*_RUN_KEYS, "restart.*")
    return incomplete_runs.withColumn("retries_used_up", F.col("tries") > max_retries)


def reconcile_counts(attempts: DataFrame) -> DataFrame:
    """Compare record counts across each run's stages and report the first mismatch."""
    aliases = ("bronze_rows", "silver_rows", "gold_total")
    counts = (
        _last_attempt_value(
            F.col("record_count"), _succeeded() & (F.col("task") == stage)
        ).alias(name)
        for stage, name in zip(STAGES, aliases)
    )
    bronze, silver, gold = map(F.col, aliases)
    verdict = (
        F.when(bronze.isNull() | silver.isNull() | gold.isNull(), "incomplete")
        .when(silver != bronze, "silver_differs")
        .when(gold != silver, "gold_differs")
        .otherwise("balanced")
    )
    return attempts.groupBy(*_RUN_KEYS).agg(*counts).withColumn("verdict", verdict)


def compute_freshness(attempts: DataFrame) -> DataFrame:
    """Compute each feed's last gold refresh, days since that refresh, and longest outage.

    Days are counted within the date range of the whole log. Each feed's collected set has at most
    one entry per day.
    """
    refresh_date = F.when(
        _succeeded() & (F.col("task") == AGGREGATE), F.col("run_date")
    )
    feeds = attempts.groupBy("feed_id").agg(F.collect_set(refresh_date).alias("days"))
    # Add sentinel dates just outside the log's range so every outage lies between adjacent entries.
    sentinels = attempts.agg(
        F.array(F.min("run_date") - 1, F.max("run_date") + 1)
    ).scalar()
    bounds = F.col("bounds")
    outages = F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda day, i: F.datediff(day, bounds[i]) - 1,
    )
    return feeds.withColumn("bounds", F.sort_array(F.concat("days", sentinels))).select(
        "feed_id",
        F.size("days").alias("refreshed_days"),
        F.array_max("days").alias("last_refresh"),
        F.element_at(outages, -1).alias("days_behind"),
        F.array_max(outages).alias("longest_outage"),
    )


def flag_slow_attempts(attempts: DataFrame, factor: float = 3.0) -> DataFrame:
    """Flag successful attempts that took more than ``factor`` times their expected duration.

    The expected duration comes from a per-stage linear regression of duration on record count,
    falling back to the stage's mean duration if its record counts are constant.
    """
    valid_attempts = _get_successful_attempts(attempts).dropna(subset="record_count")
    regressions = valid_attempts.groupBy("task").agg(
        F.avg("seconds").alias("mean_seconds"),
        F.avg("record_count").alias("mean_records"),
        F.coalesce(F.regr_slope("seconds", "record_count"), F.lit(0.0)).alias("slope"),
    )
    centered_count = F.col("record_count") - F.col("mean_records")
    expected_seconds = F.col("mean_seconds") + F.col("slope") * centered_count
    return valid_attempts.join(broadcast_if_small(regressions), "task").select(
        "task_run_id",
        "task",
        "seconds",
        expected_seconds.alias("expected_seconds"),
        (F.col("seconds") > expected_seconds * factor).alias("slow"),
    )


def _succeeded() -> Column:
    return F.col("status").eqNullSafe(SUCCESS)


def _get_successful_attempts(attempts: DataFrame) -> DataFrame:
    timed = attempts.withColumn(
        "seconds", seconds_between(F.col("started_at"), F.col("ended_at"))
    )
    return timed.where((F.col("status") == SUCCESS) & (F.col("seconds") >= 0))


def _last_attempt_value(value: Column, condition: Column) -> Column:
    """Aggregate to ``value`` from the latest attempt matching ``condition``, or null if none."""
    return F.max_by(value, F.when(condition, F.struct("try_number", "task_run_id")))
