"""Deduplicate records and changes, keeping the latest for each listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.groups import latest_per_key
from maltlake.operators.reuse import store
from maltlake.sources.records import LISTING_FIELDS

DELETE = "delete"


def get_latest_records(
    listings: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Return the latest record for each id, with the id's row count as ``copies``.

    A null ``updated_at`` is treated as oldest. Ties are broken by ``fields`` in ascending order,
    nulls last, so the result does not depend on input order.
    """
    negated_timestamp = -F.unix_micros("updated_at")
    sort_keys = [negated_timestamp.isNull(), negated_timestamp]
    for name in fields:
        sort_keys += [F.col(name).isNull(), F.col(name)]
    latest_record = F.min(F.struct(*sort_keys, "updated_at")).alias("newest")
    return (
        listings.groupBy("id")
        .agg(latest_record, F.count("*").alias("copies"))
        .select("id", *(f"newest.{name}" for name in [*fields, "updated_at"]), "copies")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each id's latest change by event time, regardless of delivery order or redelivery."""
    return latest_per_key(changes, ["id"], ["updated_at", "change_id"])


def exclude_deletes(changes: DataFrame) -> DataFrame:
    """Filter out delete operations."""
    return changes.where(F.col("op") != DELETE)


def get_effective_changes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change for each id, unless ``listings`` has a newer row for that id.

    The result is materialized so that downstream joins broadcast it if it is small. Otherwise,
    adaptive query execution (AQE) can split the partitions of skewed ids.
    """
    # Catalyst pushes this join below the aggregate only if the id set is small enough to broadcast.
    # Otherwise the aggregate runs first, so a skewed id's rows are never shuffled to a single task.
    last_update_times = (
        listings.groupBy("id")
        .agg(F.max("updated_at").alias("stored_at"))
        .join(changes.select("id").distinct(), "id", "semi")
    )
    is_current = F.col("stored_at").isNull() | (
        F.col("stored_at") <= F.col("updated_at")
    )
    joined_df = get_latest_changes(changes).join(last_update_times, "id", "left")
    return store(joined_df.where(is_current).drop("stored_at"))
