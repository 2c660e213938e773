"""Refresh silver from a new snapshot by overwriting only the changed partitions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.folders import partition_dir_name
from maltlake.operators.checks import nested_columns, require_count, require_same_types
from maltlake.operators.counts import sum_by
from maltlake.operators.reuse import broadcast_if_small, measure_and_store, store
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.silver import curate
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage

log = logging.getLogger(__name__)

CREATE = "create"
DROP = "drop"
KEEP = "keep"
REWRITE = "rewrite"

_ROW_COUNT_COLUMNS = ("old_rows", "new_rows")


def compare_partitions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``action``, ``old_rows`` and ``new_rows`` for each partition.

    A checksum detects most changed partitions without shuffling the rows. Checksums can collide,
    so partitions that appear unchanged are then verified by comparing row values and their counts.
    """
    combined_df = old_df.withColumns(
        {"old_rows": F.lit(1), "new_rows": F.lit(0)}
    ).unionByName(
        new_df.withColumns({"old_rows": F.lit(0), "new_rows": F.lit(1)}),
        allowMissingColumns=True,
    )
    content_df = combined_df.drop(*_ROW_COUNT_COLUMNS)
    checksum = F.bit_xor(
        F.xxhash64(*content_df.drop(*nested_columns(content_df)).columns)
    )
    count_exprs = (F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS)
    partition_stats = store(
        combined_df.groupBy(key).agg(*count_exprs, checksum.alias("checksum"))
    )

    old_rows, new_rows = map(F.col, _ROW_COUNT_COLUMNS)
    stats_match = (old_rows == new_rows) & (F.col("checksum") == 0)
    keys_to_verify = broadcast_if_small(partition_stats.where(stats_match).select(key))
    row_counts = sum_by(
        combined_df.join(keys_to_verify, key, "semi"),
        content_df.columns,
        *_ROW_COUNT_COLUMNS,
    )
    equality_df = row_counts.groupBy(key).agg(
        F.bool_and(old_rows == new_rows).alias("is_equal")
    )
    action = (
        F.when(old_rows == 0, CREATE)
        .when(new_rows == 0, DROP)
        .when(F.col("is_equal"), KEEP)
        .otherwise(REWRITE)
    )
    return partition_stats.join(equality_df, key, "left").select(
        key, action.alias("action"), *_ROW_COUNT_COLUMNS
    )


def refresh_partitions(
    snapshot_df: DataFrame, silver_path: str, dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Sync silver with the curated ``snapshot_df`` and return the action taken for each partition.

    The snapshot is compared with the stored table, so rerunning after an interruption applies only
    the remaining changes.
    """
    spark = snapshot_df.sparkSession
    partition_key = dimensions.location
    new_df = curate(snapshot_df, dimensions)
    with staged(spark, silver_path) as staging:
        has_partitions = bool(Storage(spark, silver_path).names(silver_path))
        old_df = (
            read_partitioned(spark, silver_path) if has_partitions else new_df.limit(0)
        )
        require_same_types(old_df, new_df, silver_path)
        partition_diff = compare_partitions(old_df, new_df, partition_key)
        action = F.col("action")
        actions, metrics = measure_and_store(
            partition_diff, new=F.sum("new_rows"), stale=F.count_if(action != KEEP)
        )
        require_count(metrics["new"], None, silver_path)

        if metrics["stale"]:
            changed_partitions = broadcast_if_small(
                actions.where(action != KEEP).select(partition_key)
            )
            write_partitioned(
                new_df.join(changed_partitions, partition_key, "semi"),
                staging.path,
                partition_key,
            )
            partitions_to_drop = actions.where(action == DROP).toLocalIterator()
            staging.replace_folders(
                drop=(
                    partition_dir_name(partition_key, row[partition_key])
                    for row in partitions_to_drop
                )
            )
    log.info(
        "Changed %d of %d folders in %s", metrics["stale"], metrics["rows"], silver_path
    )
    return actions
