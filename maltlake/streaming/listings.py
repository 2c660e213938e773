"""Maintain the current listings and their gold counts from a change data capture (CDC) stream.

The table is plain Parquet with one row per live listing, partitioned by id hash bucket. A batch
reads and rewrites only the partitions that contain its ids. Each id's latest delete is stored in a
separate tombstone table, so that an older, late-arriving change cannot restore a deleted listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.changes.gold_update import apply_count_deltas
from maltlake.changes.latest import DELETE, get_latest_changes, exclude_deletes
from maltlake.functions.folders import partition_dir_name
from maltlake.operators.reuse import measure_and_store
from maltlake.plans.gold import publish_counts, read_gold
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.silver import curate
from maltlake.sinks.publish import recover, staged
from maltlake.sinks.writers import write_parquet, write_partitioned
from maltlake.sources.tables import read_partitioned, read_partitions
from maltlake.storage import Storage
from maltlake.streaming.batches import build_batch_metadata, includes_batch, run_batches

ID_BUCKETS = 16

_BUCKET_COLUMN = "id_hash"


def merge_into_listings(
    changes: DataFrame,
    table: str,
    checkpoint: str,
    dimensions: Dimensions = BREWERIES,
    id_folders: int = ID_BUCKETS,
) -> None:
    """Merge each micro-batch into the table. Changes may be late, out of order or duplicated.

    ``id_folders`` is the number of hash buckets and is fixed by the first run. More buckets mean
    that a small batch rewrites less data.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        _Merge(batch, table, checkpoint, dimensions, id_folders).publish()

    run_batches(changes, merge_batch, checkpoint, table)


def read_listings(spark: SparkSession, table: str) -> DataFrame:
    """Read one row per live listing, with the values from its latest change."""
    return read_partitioned(spark, table).drop(_BUCKET_COLUMN)


def count_listings_into_gold(
    changes: DataFrame,
    gold: str,
    checkpoint: str,
    dimensions: Dimensions = BREWERIES,
    id_folders: int = ID_BUCKETS,
) -> None:
    """Incrementally update the gold counts of live listings after each micro-batch.

    Deltas come from the before and after states of the batch's ids only. Gold is published before
    the batch is merged, so a retried batch either finds gold already updated or can still read the
    pre-merge listings.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge = _Merge(
            batch, f"{checkpoint}/listings", checkpoint, dimensions, id_folders
        )
        if not includes_batch(spark, gold, batch_id):
            if Storage(spark, gold).exists(gold):
                counts = read_gold(spark, gold, dimensions)
            else:
                counts = spark.createDataFrame([], dimensions.gold_schema).limit(0)
            counts = apply_count_deltas(counts, *merge.before_and_after(), dimensions)
            publish_counts(counts, gold, build_batch_metadata(batch_id), dimensions)
        merge.publish()

    projected_changes = changes.select(
        "id", "change_id", "op", "updated_at", *dimensions.keys
    )
    run_batches(projected_changes, process_batch, checkpoint, gold)


class _Merge:
    """Merge a batch's latest change per id into the affected listing and tombstone partitions."""

    def __init__(
        self,
        batch: DataFrame,
        table: str,
        checkpoint: str,
        dimensions: Dimensions,
        id_folders: int,
    ) -> None:
        self._spark = batch.sparkSession
        self._storage = Storage(self._spark, table)
        self._live = table
        self._deleted = f"{table.rstrip('/')}_deleted"
        for path in (self._live, self._deleted):
            recover(self._spark, path)
        bucket = F.pmod(
            F.xxhash64("id"), F.lit(self._fixed(id_folders, checkpoint))
        ).cast("string")
        latest = curate(get_latest_changes(batch), dimensions).withColumn(
            _BUCKET_COLUMN, bucket
        )
        self._changes, self._touched = measure_and_store(
            latest,
            folders=F.collect_set(_BUCKET_COLUMN),
            folders_with_deletes=F.collect_set(
                F.when(F.col("op") == DELETE, F.col(_BUCKET_COLUMN))
            ),
        )

    def before_and_after(self) -> tuple[DataFrame, DataFrame]:
        """Return the live listings for the batch's ids before and after the merge."""
        before = self._known().join(self._changes, "id", "semi")
        after = get_latest_changes(before.unionByName(self._changes))
        return exclude_deletes(before), exclude_deletes(after)

    def publish(self) -> None:
        """Write tombstones before listings, so that a retry after any failure is idempotent."""
        if buckets := self._touched["folders_with_deletes"]:
            deletes = self._changes.where(F.col("op") == DELETE)
            tombstones = get_latest_changes(
                self._read(self._deleted, buckets).unionByName(deletes)
            )
            self._replace(self._deleted, tombstones, buckets)
        merged = get_latest_changes(self._known().unionByName(self._changes))
        self._replace(self._live, exclude_deletes(merged), self._touched["folders"])

    def _known(self) -> DataFrame:
        buckets = self._touched["folders"]
        return self._read(self._live, buckets).unionByName(
            self._read(self._deleted, buckets)
        )

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        if not self._storage.exists(table):
            return self._changes.limit(0)
        return read_partitions(
            self._spark, table, _BUCKET_COLUMN, folders, self._changes.schema
        )

    def _replace(self, table: str, rows: DataFrame, folders: list[str]) -> None:
        partition_dirs = {
            partition_dir_name(_BUCKET_COLUMN, bucket) for bucket in folders
        }
        with staged(self._spark, table) as staging:
            written = write_partitioned(rows, staging.path, _BUCKET_COLUMN)
            if not written and partition_dirs.issuperset(self._storage.names(table)):
                # Keep one file in an empty table so that readers can infer its schema.
                empty_df = rows.drop(_BUCKET_COLUMN).limit(0)
                write_parquet(
                    empty_df, f"{staging.path}/{partition_dir_name(_BUCKET_COLUMN, 0)}"
                )
            staging.replace_folders(drop=partition_dirs)

    def _fixed(self, id_folders: int, checkpoint: str) -> int:
        """Return the checkpointed bucket count, saving ``id_folders`` on the first batch."""
        storage = Storage(self._spark, checkpoint)
        path = f"{checkpoint}/layout.json"
        if not storage.exists(path):
            storage.write_note(path, {"id_folders": id_folders})
        return storage.read_note(path)["id_folders"]
