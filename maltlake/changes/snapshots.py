"""Detect listing changes between consecutive daily snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.calendar import build_calendar, pair_with_previous_date
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.sources.records import LISTING_FIELDS

# A block of 62 date-to-date transitions spans 63 dates, one per bit in the bitmask.
_STEPS_PER_BLOCK = 62


def diff_snapshots(
    snapshots: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Return the ids added, removed or changed in each snapshot relative to the previous one.

    An id's content is its set of distinct ``fields`` tuples. Each tuple is aggregated into a
    bitmask of the dates it appears on, and a change is detected wherever adjacent bits differ in
    any of the id's bitmasks. Values are shuffled once and never collected or hashed, so the result
    is exact regardless of how many rows an id has.
    """
    calendar = build_calendar(snapshots, "snapshot_date")
    step = F.col("step")
    # Adjacent blocks overlap: the last date of one block is the first date of the next.
    block_bounds = (
        F.expr(f"(date_index - {offset}) div {_STEPS_PER_BLOCK}") for offset in (1, 0)
    )
    value_masks = (
        snapshots.join(calendar, "snapshot_date")
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
        .withColumn("block_start", F.col("block") * _STEPS_PER_BLOCK)
        .groupBy("id", "block_start", *fields)
        .agg(F.expr("bit_or(shiftleft(1L, int(date_index - block_start))) AS dates"))
    )
    listing_masks = value_masks.groupBy("id", "block_start").agg(
        F.bit_or("dates").alias("listed"),
        F.expr("bit_or(dates ^ shiftleft(dates, 1)) AS differs"),
    )
    change_kind = (
        F.when(F.bit_get("listed", step - 1) == 0, "added")
        .when(F.bit_get("listed", step) == 0, "removed")
        .otherwise("changed")
    )
    return (
        listing_masks.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_STEPS_PER_BLOCK)))
        )
        .where(F.bit_get("differs", step) == 1)
        .withColumn("date_index", F.col("block_start") + step)
        .join(calendar, "date_index")
        .select(
            "snapshot_date", "id", "previous_date", change_kind.alias("change_kind")
        )
    )


def compute_daily_count_changes(
    history_df: DataFrame, dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Return the gold groups whose count changed since the previous snapshot date."""
    keys = dimensions.keys
    measure = dimensions.measure
    previous_count = F.col("before")
    current_count = F.col("after")
    paired_counts = pair_with_previous_date(
        history_df, "snapshot_date", keys, F.col(measure)
    )
    return paired_counts.where(previous_count != current_count).select(
        "snapshot_date",
        *keys,
        previous_count.alias("previous_count"),
        current_count.alias(measure),
        (current_count - previous_count).alias("delta"),
    )


def compute_lifespans(snapshots: DataFrame) -> DataFrame:
    """Return each id's first and last seen dates, with counts of missed snapshots and gaps.

    A listing that reappears was missed by a scan; one that is not ``still_listed`` may have been
    removed. The set collected for each id holds at most one entry per snapshot date.
    """
    indexed_snapshots = snapshots.join(
        build_calendar(snapshots, "snapshot_date"), "snapshot_date"
    )
    listing_stats = indexed_snapshots.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.collect_set("date_index").alias("indexes"),
        F.bool_or(F.col("next_date").isNull()).alias("still_listed"),
    )
    indexes = F.col("indexes")
    seen_count = F.size(indexes).cast("bigint")
    island_count = F.size(
        F.array_except(F.transform(indexes, lambda index: index + 1), indexes)
    )
    return listing_stats.select(
        "id",
        "first_seen",
        "last_seen",
        seen_count.alias("seen"),
        (F.array_max(indexes) - F.array_min(indexes) + 1 - seen_count).alias("missed"),
        (island_count - 1).cast("bigint").alias("gaps"),
        "still_listed",
    )
