"""Merge a batch of changes into the silver table."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.changes.latest import get_effective_changes, exclude_deletes
from maltlake.errors import EmptyTableError
from maltlake.operators.checks import require_columns, require_same_types
from maltlake.operators.reuse import broadcast_if_small, store
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.silver import curate
from maltlake.session import releasing_scratch
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned

log = logging.getLogger(__name__)

_FEED_COLUMNS = ("change_id", "op", "published_at", "merged_into")
_FILE_COLUMN = "_file"


def merge_changes(
    changes: DataFrame, silver_path: str, dimensions: Dimensions = BREWERIES
) -> list[str]:
    """Apply inserts, updates and deletes to silver, and return the affected partition values.

    The latest change for an id replaces all of its existing rows unless one of them is newer, so
    the merge is idempotent. Columns missing from the change feed are null in the upserted row.

    A single scan of ids and update timestamps finds the existing rows that match the batch. Only
    files containing updated or deleted rows are then read in full and rewritten (copy-on-write).
    """
    spark = changes.sparkSession
    partition_key = dimensions.location
    with releasing_scratch(spark), staged(spark, silver_path) as staging:
        listings = _read_listings_with_file_paths(silver_path, changes)
        require_columns(listings, ["id", "updated_at"], silver_path)
        require_same_types(listings, curate(changes, dimensions), silver_path)
        changed_ids = broadcast_if_small(changes.select("id").distinct())
        matched_df = store(
            listings.select("id", "updated_at", partition_key, _FILE_COLUMN).join(
                changed_ids, "id", "semi"
            )
        )
        effective_changes = get_effective_changes(matched_df, changes)
        shared_columns = [name for name in listings.columns if name in changes.columns]
        upserts = curate(
            exclude_deletes(effective_changes).select(*shared_columns), dimensions
        )

        # Safe to collect: only the paths to rename, fewer than Spark listed to plan the scan.
        stale_files_df = matched_df.join(effective_changes, "id", "semi").select(
            partition_key, _FILE_COLUMN
        )
        partition_file_pairs = (
            stale_files_df.union(upserts.select(partition_key, F.lit(None)))
            .distinct()
            .collect()
        )
        if partition_file_pairs:
            files_to_rewrite = [file for _, file in partition_file_pairs if file]
            unchanged_df = listings.where(
                F.col(_FILE_COLUMN).isin(files_to_rewrite)
            ).join(effective_changes, "id", "anti")
            merged_df = unchanged_df.unionByName(
                upserts, allowMissingColumns=True
            ).drop(_FILE_COLUMN)
            write_partitioned(merged_df, staging.path, partition_key)
            staging.replace_files(drop=map(_split_file_uri, files_to_rewrite))
    changed_partitions = sorted({partition for partition, _ in partition_file_pairs})
    log.info(
        "Merged changes into %d folders of %s", len(changed_partitions), silver_path
    )
    return changed_partitions


def _read_listings_with_file_paths(silver_path: str, changes: DataFrame) -> DataFrame:
    """Read silver with file paths. If deletes left no files, derive the schema from ``changes``."""
    try:
        listings = read_partitioned(changes.sparkSession, silver_path)
    except EmptyTableError:
        return changes.drop(*_FEED_COLUMNS).withColumn(_FILE_COLUMN, F.lit("")).limit(0)
    return listings.withColumn(_FILE_COLUMN, F.col("_metadata.file_path"))


def _split_file_uri(file_uri: str) -> tuple[str, str]:
    *_, partition_dir, file_name = file_uri.split("/")
    return unquote(partition_dir), unquote(file_name)
