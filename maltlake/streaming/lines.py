"""Incrementally update silver and gold from a stream of landed JSON Lines."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.counts import descending_sort_order
from maltlake.operators.defaults import fill_nulls
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.quarantine import write_sorted_lines
from maltlake.plans.silver import curate
from maltlake.session import settings
from maltlake.sinks.append import append_once
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import observed, write_sorted_file
from maltlake.sources.records import with_fields
from maltlake.streaming.batches import run_batches

log = logging.getLogger(__name__)

# Kept low: lines are pre-aggregated before the shuffle, and every state store partition writes
# files in each batch.
STATE_PARTITIONS = 8


def append_to_silver(
    lines: DataFrame, silver: str, quarantine: str, checkpoint: str
) -> None:
    """Append each line to its ``state`` partition in silver, or quarantine it with a reason.

    Both remain plain Parquet tables, so silver's small files can be compacted between runs.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"{checkpoint}/appended/{batch_id}.json"
        write = partial(write_sorted_lines, batch_df)
        append_once(batch_df.sparkSession, [silver, quarantine], commit_marker, write)

    run_batches(lines, append_batch, checkpoint, silver)


def count_into_gold(
    lines: DataFrame,
    gold: str,
    checkpoint: str,
    dimensions: Dimensions = BREWERIES,
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Publish cumulative line counts and their ``last_landed_at`` to gold after each batch.

    The state store holds one row per gold group, so no watermark is needed and late lines are never
    dropped. Lines that are not JSON objects are counted in a separate group, which is excluded from
    the rows and recorded in the table metadata as ``skipped_lines``. The number of
    ``state_partitions`` cannot change after the first run.
    """
    keys = dimensions.keys
    measure = dimensions.measure

    def publish_batch(groups: DataFrame, batch_id: int) -> None:
        is_object = F.col("is_object")
        groups, observation = observed(
            groups, skipped=F.max(F.when(~is_object, F.col(measure)))
        )
        with staged(groups.sparkSession, gold) as staging:
            counts = groups.where(is_object).drop("is_object")
            write_sorted_file(
                counts, staging.path, descending_sort_order(measure, keys)
            )
            skipped = observation.get["skipped"] or 0
            staging.attach_note({"skipped_lines": skipped})
            staging.replace_table()
        log.info(
            "Published %s after batch %d; %d lines skipped so far",
            gold,
            batch_id,
            skipped,
        )

    listings = fill_nulls(
        curate(with_fields(lines, keys), dimensions), dimensions.null_labels
    )
    totals = listings.groupBy("is_object", *keys).agg(
        F.count("*").alias(measure), F.max("landed_at").alias("last_landed_at")
    )
    with settings(
        lines.sparkSession, {"spark.sql.shuffle.partitions": state_partitions}
    ):
        run_batches(totals, publish_batch, checkpoint, gold, mode="complete")
