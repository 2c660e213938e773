"""Incrementally update the gold counts from a batch of changes."""

from __future__ import annotations

import logging
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.changes.latest import get_effective_changes, exclude_deletes
from maltlake.operators.counts import sum_by
from maltlake.operators.defaults import fill_nulls
from maltlake.operators.reuse import store
from maltlake.plans.gold import publish_counts, read_gold
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.silver import curate
from maltlake.session import new_timestamped_name
from maltlake.sinks.publish import read_table_metadata, recover
from maltlake.storage import Storage

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("old_count", "removed", "added")


def update_gold(
    listings: DataFrame,
    changes: DataFrame,
    gold_path: str,
    batch_id: str,
    dimensions: Dimensions = BREWERIES,
) -> DataFrame:
    """Apply a batch to gold, and return each group's ``old_count``, ``removed`` and ``added``.

    ``listings`` must be the silver rows currently reflected in gold, so call this before merging
    the batch into silver. Only rows with changed ids are counted. ``batch_id`` is published with
    the counts, then saved to a commit marker next to the gold table before the next batch
    overwrites it. Replaying a batch applied since the last full recompute is a no-op.
    """
    spark = changes.sparkSession
    recover(spark, gold_path)
    storage = Storage(spark, gold_path)
    metadata = read_table_metadata(spark, gold_path)
    series_id = metadata.get("series") or new_timestamped_name()
    last_batch_id = metadata.get("batch")

    def get_marker_path(batch: str) -> str:
        return f"{gold_path.rstrip('/')}_batches/{series_id}/{sha256(batch.encode()).hexdigest()}.json"

    already_applied = batch_id == last_batch_id or storage.exists(
        get_marker_path(batch_id)
    )
    if already_applied:
        log.warning("Batch %s is already part of %s", batch_id, gold_path)
        changes = changes.limit(0)

    projected_changes = changes.select(
        "id", "change_id", "op", "updated_at", *dimensions.keys
    )
    effective_changes = get_effective_changes(listings, projected_changes)
    removed_df = listings.join(effective_changes, "id", "semi")
    added_df = curate(exclude_deletes(effective_changes), dimensions)
    updated_counts = store(
        apply_count_deltas(
            read_gold(spark, gold_path, dimensions), removed_df, added_df, dimensions
        )
    )
    if not already_applied:
        if last_batch_id is not None and not storage.exists(
            get_marker_path(last_batch_id)
        ):
            storage.write_note(get_marker_path(last_batch_id), {"batch": last_batch_id})
        publish_counts(
            updated_counts,
            gold_path,
            {"series": series_id, "batch": batch_id},
            dimensions,
        )
    return updated_counts


def apply_count_deltas(
    counts: DataFrame,
    removed_df: DataFrame,
    added_df: DataFrame,
    dimensions: Dimensions = BREWERIES,
) -> DataFrame:
    """Decrement the gold ``counts`` for removed rows and increment them for added rows."""
    keys = dimensions.keys
    measure = dimensions.measure
    dfs = (
        counts.select(*keys, F.col(measure).alias("old_count")),
        removed_df.select(*keys, F.lit(1).alias("removed")),
        added_df.select(*keys, F.lit(1).alias("added")),
    )
    combined_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    totals = sum_by(
        fill_nulls(combined_df, dimensions.null_labels).fillna(0), keys, *_COUNT_COLUMNS
    )
    return totals.withColumn(
        measure, F.col("old_count") - F.col("removed") + F.col("added")
    )
