"""Only complete, validated table versions are published; interrupted publishes are recoverable."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from maltlake.errors import EmptyTableError, PartitionKeyError
from maltlake.session import settings
from maltlake.sinks.append import append_once
from maltlake.sinks.publish import (
    read_table_metadata,
    list_expired_versions,
    recover,
    restore_previous,
    staged,
)
from maltlake.sinks.tables import publish_partitioned, publish_table
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage
from tests.support import (
    to_multiset,
    data_files,
    inject_rename_failures,
    folders,
    staging_folders,
)

OLD_ROWS = [(1, "a"), (2, "b"), (3, "c")]
NEW_ROWS = [(4, "b"), (5, "d")]
SCHEMA = "id int, k string"


@pytest.fixture
def table(spark, tmp_path) -> str:
    path = str(tmp_path / "missing" / "parents" / "table")
    publish_partitioned(spark.createDataFrame(OLD_ROWS, SCHEMA), path, "k")
    return path


def replace_some_partitions(spark, table: str) -> None:
    with staged(spark, table) as staging:
        write_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), staging.path, "k")
        staging.replace_folders(drop=["k=c"])


def assert_untouched(spark, table: str) -> None:
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(OLD_ROWS)
    assert staging_folders(Path(table).parent) == []


def test_publish_leaves_no_stale_partitions_or_staging_dirs(spark, table):
    assert publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k") == 2
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(NEW_ROWS)
    assert folders(table) == {"k=b", "k=d"}
    assert staging_folders(Path(table).parent) == []


def test_previous_version_is_retained_and_can_be_restored(spark, table):
    with pytest.raises(FileNotFoundError):
        restore_previous(spark, table)
    publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k")
    restore_previous(spark, table)
    assert_untouched(spark, table)


def test_expired_versions_are_listed_but_not_deleted(spark, table):
    for _ in range(2):
        publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k")
    (oldest_version,) = list_expired_versions(spark, table, keep=1)
    assert to_multiset(
        read_partitioned(spark, f"{oldest_version}/data")
    ) == to_multiset(OLD_ROWS)
    assert len(list_expired_versions(spark, table, keep=0)) == 2


def test_partition_swap_leaves_other_partitions_unchanged(spark, table):
    original_files = data_files(f"{table}/k=a")
    replace_some_partitions(spark, table)
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(
        [(1, "a"), *NEW_ROWS]
    )
    assert data_files(f"{table}/k=a") == original_files


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_key = F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise("z")
    with pytest.raises(Exception, match="disk full"), staged(spark, table) as staging:
        write_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), staging.path, "k")
        write_partitioned(
            spark.range(100).withColumn("k", failing_key),
            staging.path,
            "k",
            append=True,
        )
        staging.replace_table()
    assert_untouched(spark, table)


@pytest.mark.parametrize(
    ("rows", "error"),
    [([], EmptyTableError), ([(1, "x" * 254)], PartitionKeyError)],
    ids=["empty", "long key"],
)
def test_invalid_version_leaves_table_unchanged(spark, table, rows, error):
    with pytest.raises(error):
        publish_partitioned(spark.createDataFrame(rows, SCHEMA), table, "k")
    assert_untouched(spark, table)


@pytest.mark.parametrize("move", range(1, 5))
def test_failed_table_swap_is_rolled_back(spark, table, move):
    with inject_rename_failures({move}), pytest.raises(OSError, match="refused"):
        publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k")
    assert_untouched(spark, table)


@pytest.mark.parametrize("move", range(1, 7))
def test_failed_partition_swap_is_rolled_back(spark, table, move):
    with inject_rename_failures({move}), pytest.raises(OSError, match="refused"):
        replace_some_partitions(spark, table)
    assert_untouched(spark, table)


def test_recover_restores_missing_table_after_crash(spark, table):
    # The first rename records the swap intent; the second moves the live table to its backup path.
    with inject_rename_failures(range(3, 99)), pytest.raises(OSError, match="refused"):
        publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k")
    assert not Path(table).exists()
    recover(spark, table)
    assert_untouched(spark, table)


@pytest.mark.parametrize("move", range(1, 7))
def test_interrupted_partition_swap_succeeds_on_retry(spark, table, move):
    with inject_rename_failures(range(move, 99)), pytest.raises(
        OSError, match="refused"
    ):
        replace_some_partitions(spark, table)
    replace_some_partitions(spark, table)
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(
        [(1, "a"), *NEW_ROWS]
    )


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_swap_is_rolled_back_when_failed_recovery_is_retried(
    spark, table, move
):
    with inject_rename_failures(range(6, 99)), pytest.raises(OSError, match="refused"):
        replace_some_partitions(spark, table)
    with inject_rename_failures(range(move, 99)), pytest.raises(
        OSError, match="refused"
    ):
        recover(spark, table)
    recover(spark, table)
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(OLD_ROWS)


def test_recover_preserves_rows_appended_after_interrupted_swap(spark, table, tmp_path):
    with inject_rename_failures(range(6, 99)), pytest.raises(OSError, match="refused"):
        replace_some_partitions(spark, table)
    write = partial(
        write_partitioned, spark.createDataFrame([(6, "b")], SCHEMA), key="k"
    )
    for _ in range(2):
        append_once(spark, [table], str(tmp_path / "receipt.json"), write)
    recover(spark, table)
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(
        [*OLD_ROWS, (6, "b")]
    )


def test_failed_restore_preserves_both_versions(spark, table):
    publish_partitioned(spark.createDataFrame(NEW_ROWS, SCHEMA), table, "k")
    with inject_rename_failures({4}), pytest.raises(OSError, match="refused"):
        restore_previous(spark, table)
    assert to_multiset(read_partitioned(spark, table)) == to_multiset(NEW_ROWS)
    restore_previous(spark, table)
    assert_untouched(spark, table)


def test_table_metadata_is_scoped_to_its_version(spark, tmp_path):
    path = f"file:{tmp_path}/noted/"
    assert publish_table(spark.range(3), path, {"batch": 4}).count() == 3
    assert read_table_metadata(spark, path) == {"batch": 4}
    publish_table(spark.range(3), path)
    assert read_table_metadata(spark, path) == {}


def test_move_to_existing_directory_fails_instead_of_nesting(spark, table):
    with pytest.raises(FileExistsError):
        Storage(spark, table).move(f"{table}/k=a", f"{table}/k=b")


def test_write_splits_only_skewed_partition_across_tasks(spark, tmp_path):
    partition_key = F.when(F.col("id") == 0, "small").otherwise("hot")
    df = spark.range(200_000, numPartitions=8).withColumn("k", partition_key)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        assert write_partitioned(df, str(tmp_path / "t"), "k") == 200_000
    assert len(data_files(tmp_path / "t/k=hot")) >= 4
    assert len(data_files(tmp_path / "t/k=small")) == 1
