"""Curate JSON Lines into silver, quarantining lines that would fail the load."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.folders import fits_partition_dir_name
from maltlake.functions.text import partition_key
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_parquet, write_partitioned
from maltlake.sources.records import with_fields

log = logging.getLogger(__name__)

ACCEPTED = "silver"
MALFORMED = "malformed"
LONG_STATE = "long_state"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's listing fields, normalize the state and add an ``outcome`` column.

    A line is rejected if its ``payload`` is not a single valid JSON object, or if its state is too
    long for a partition directory name. The raw payload is retained so that no fields are lost.
    """
    is_object = F.col("is_object")
    state = F.col("state")
    outcome = (
        F.when(~is_object, MALFORMED)
        .when(fits_partition_dir_name("state", state), ACCEPTED)
        .otherwise(LONG_STATE)
    )
    cleaned = with_fields(lines).withColumn(
        "state", F.when(is_object, partition_key(state))
    )
    return cleaned.withColumn("outcome", outcome).drop("is_object")


def filter_accepted_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines accepted for silver."""
    return classified_df.where(F.col("outcome") == ACCEPTED).drop("outcome")


def filter_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their rejection ``reason``."""
    return classified_df.where(F.col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )


def write_sorted_lines(
    lines: DataFrame, silver: str, quarantine: str
) -> dict[str, int]:
    """Write accepted and rejected lines to two new paths and return the line count per outcome.

    The lines are parsed only once.
    """
    metrics = {
        name: F.count_if(F.col("reason") == name) for name in (MALFORMED, LONG_STATE)
    }
    classified_df = classify_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        accepted_count = write_partitioned(
            filter_accepted_lines(classified_df), silver, "state"
        )
        rejected_df = filter_rejected_lines(classified_df).hint("rebalance")
        rejected_counts = write_parquet(rejected_df, quarantine, **metrics)
    finally:
        classified_df.unpersist()
    outcome_counts = {ACCEPTED: accepted_count} | {
        name: rejected_counts[name] for name in metrics
    }
    log.info("Lines per outcome: %s", outcome_counts)
    return outcome_counts


def curate_lines(lines: DataFrame, silver: str, quarantine: str) -> dict[str, int]:
    """Overwrite the silver and quarantine tables and return the line count per outcome.

    Both tables are fully staged before either is published.
    """
    spark = lines.sparkSession
    with staged(spark, silver) as silver_staging, staged(
        spark, quarantine
    ) as quarantine_staging:
        outcome_counts = write_sorted_lines(
            lines, silver_staging.path, quarantine_staging.path
        )
        quarantine_staging.replace_table()
        silver_staging.replace_table()
    return outcome_counts
