"""Backfill a date-partitioned gold history table from retained snapshots."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions.folders import partition_dir_name
from maltlake.plans.gold import count_raw_rows
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.sinks.publish import recover, staged
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage

log = logging.getLogger(__name__)

_DATE_COLUMN = "snapshot_date"


def backfill(
    snapshots: DataFrame,
    history: str,
    redo: Collection[date] = (),
    dates_per_step: int = 31,
    dimensions: Dimensions = BREWERIES,
) -> list[date]:
    """Aggregate dates missing from ``history`` or listed in ``redo``, and return those dates.

    Each Spark job processes and publishes a batch of ``dates_per_step`` dates, so an interrupted
    run loses at most one batch.
    """
    spark = snapshots.sparkSession
    recover(spark, history)
    existing_partitions = set(Storage(spark, history).names(history))
    dates = sorted(
        row[0] for row in snapshots.select(_DATE_COLUMN).distinct().collect()
    )
    pending_dates = [
        day
        for day in dates
        if day in redo
        or partition_dir_name(_DATE_COLUMN, day) not in existing_partitions
    ]

    for start in range(0, len(pending_dates), dates_per_step):
        batch_df = snapshots.where(
            F.col(_DATE_COLUMN).isin(pending_dates[start : start + dates_per_step])
        )
        with staged(spark, history) as staging:
            write_partitioned(
                count_raw_rows(batch_df, [_DATE_COLUMN], dimensions),
                staging.path,
                _DATE_COLUMN,
            )
            staging.replace_folders()
    log.info(
        "Summarized %d of %d dates into %s", len(pending_dates), len(dates), history
    )
    return pending_dates


def read_history(
    spark: SparkSession, history: str, dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Read the gold counts for all backfilled dates."""
    history_df = read_partitioned(
        spark, history, f"{dimensions.gold_schema}, {_DATE_COLUMN} date"
    )
    return history_df.select(_DATE_COLUMN, *dimensions.keys, dimensions.measure)
