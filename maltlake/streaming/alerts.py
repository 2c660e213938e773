"""Open an alert when a stage fails with its retries exhausted, and resolve it on the next success.

The only state is the table of open alerts. Each batch prepends them to its own attempts as failure
events carrying their accumulated failure counts, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.ordered import order_groups
from maltlake.operators.reuse import store
from maltlake.plans.journal import STAGE_RETRIES, SUCCESS
from maltlake.sinks.publish import staged
from maltlake.sinks.tables import publish_table
from maltlake.sinks.writers import write_parquet
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage
from maltlake.streaming.batches import run_batches

_STAGE_KEYS = ["feed_id", "task"]
_OPEN_PARTITION = "part=open"


def raise_alerts(
    tries: DataFrame,
    alerts: str,
    notices: str,
    checkpoint: str,
    retries: int = STAGE_RETRIES,
) -> None:
    """Maintain the ``alerts`` table from task attempts, which must arrive in start-time order.

    Any status other than success is a failure. Each batch also appends to ``notices`` one row per
    alert opened and one per alert resolved, exactly once across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        resolved_dir = f"part=resolved-{batch_id}"
        storage = Storage(spark, alerts)
        is_open = F.col("resolved_at").isNull()
        with staged(spark, alerts) as staging:
            if storage.exists(f"{alerts}/{resolved_dir}"):
                return
            events = _attempts_to_events(batch_df, retries)
            if storage.exists(f"{alerts}/{_OPEN_PARTITION}"):
                events = events.unionByName(
                    _alerts_to_events(spark.read.parquet(f"{alerts}/{_OPEN_PARTITION}"))
                )
            current = store(_build_alerts(events))
            publish_table(_build_notifications(current), f"{notices}/batch={batch_id}")
            write_parquet(
                current.where(is_open).drop("is_new"),
                f"{staging.path}/{_OPEN_PARTITION}",
            )
            write_parquet(
                current.where(~is_open).drop("is_new"), f"{staging.path}/{resolved_dir}"
            )
            staging.replace_folders()

    run_batches(tries, process_batch, checkpoint, alerts)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Read each alert's triggering attempt, ``resolved_at`` (null if open) and ``failed_tries``."""
    return read_partitioned(spark, alerts).drop("part")


def _attempts_to_events(tries: DataFrame, retries: int) -> DataFrame:
    has_failed = ~F.col("status").eqNullSafe(SUCCESS)
    return tries.select(
        *(*_STAGE_KEYS, "started_at", "task_run_id", "run_date"),
        has_failed.cast("bigint").alias("failures"),
        (has_failed & (F.col("try_number") > retries)).alias("can_open"),
        F.lit(True).alias("is_new"),
    )


def _alerts_to_events(alerts: DataFrame) -> DataFrame:
    events = alerts.withColumnsRenamed(
        {"opened_at": "started_at", "failed_tries": "failures"}
    )
    return events.drop("resolved_at").withColumns(
        {"can_open": F.lit(True), "is_new": F.lit(False)}
    )


def _build_alerts(steps: DataFrame) -> DataFrame:
    """Split each stage's events into sessions ended by a success, with at most one alert each."""
    failures = F.col("failures")
    is_success = failures == 0
    totals = (
        order_groups(steps, _STAGE_KEYS, ["started_at", "task_run_id"])
        .with_running_total("successes", is_success.cast("bigint"))
        .with_running_total("failures_so_far", failures)
        .rows()
    )
    earlier_failures = (F.col("failures_so_far") - failures).alias("earlier_failures")
    event = F.struct(
        "started_at", "task_run_id", "run_date", "is_new", earlier_failures
    )
    sessions = totals.groupBy(
        *_STAGE_KEYS, F.col("successes") - is_success.cast("bigint")
    ).agg(
        F.min(F.when(F.col("can_open"), event)).alias("opener"),
        F.max(F.when(is_success, F.col("started_at"))).alias("resolved_at"),
        F.max("failures_so_far").alias("failures"),
    )
    return sessions.where(F.col("opener").isNotNull()).select(
        *("opener.task_run_id", *_STAGE_KEYS, "opener.run_date"),
        F.col("opener.started_at").alias("opened_at"),
        "resolved_at",
        (failures - F.col("opener.earlier_failures")).alias("failed_tries"),
        "opener.is_new",
    )


def _build_notifications(alerts: DataFrame) -> DataFrame:
    def to_notifications(df: DataFrame, event: str) -> DataFrame:
        event_time = F.col(f"{event}_at").alias("at")
        return df.select(
            "task_run_id", *_STAGE_KEYS, F.lit(event).alias("event"), event_time
        )

    resolved = alerts.where(F.col("resolved_at").isNotNull())
    return to_notifications(alerts.where("is_new"), "opened").union(
        to_notifications(resolved, "resolved")
    )
