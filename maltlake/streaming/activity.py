"""Count edits per hour from a change stream, and write late changes to a separate table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.instants import seconds_between, utc_hour
from maltlake.operators.counts import sum_by
from maltlake.sinks.tables import publish_table
from maltlake.storage import Storage
from maltlake.streaming.batches import (
    build_batch_metadata,
    deduplicate_across_batches,
    includes_batch,
    at_least_batch_min,
    run_batches,
)

ALLOWED_DELAY = timedelta(hours=24)


def count_activity(
    changes: DataFrame,
    hourly: str,
    late: str,
    checkpoint: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> None:
    """Maintain ``on_time`` and ``too_late`` counts in ``hourly``, per UTC edit hour and op.

    Changes are deduplicated, and late ones are also appended to the ``late`` table. Lateness is
    measured per change, as the delay from edit to publication. A watermark would make it depend
    on batch boundaries and would drop the late rows that need to be reported.
    """
    delay = seconds_between(F.col("updated_at"), F.col("published_at"))
    is_late = delay > allowed_delay.total_seconds()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if includes_batch(spark, hourly, batch_id):
            return
        # A redelivered change has the same publication time, so older entries cannot match.
        new_changes = deduplicate_across_batches(
            batch_df.dropDuplicates(["change_id"]),
            ["change_id"],
            f"{checkpoint}/counted_changes",
            batch_id,
            at_least_batch_min(batch_df, "published_at"),
        )
        publish_table(new_changes.where(is_late), f"{late}/batch={batch_id}")
        counts = new_changes.groupBy(
            utc_hour(F.col("updated_at")).alias("hour_start"), "op"
        ).agg(
            F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("too_late")
        )
        if Storage(spark, hourly).exists(hourly):
            existing = spark.read.schema(counts.schema).parquet(hourly)
            counts = sum_by(
                existing.union(counts), ["hour_start", "op"], "on_time", "too_late"
            )
        publish_table(counts, hourly, build_batch_metadata(batch_id))

    run_batches(changes, process_batch, checkpoint, hourly)
