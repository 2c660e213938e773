"""Compaction preserves all rows and minimizes the file count within the rows-per-file limit."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from maltlake.plans.compaction import compact, compute_partition_stats
from maltlake.session import settings
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.tables import read_partitioned
from tests.support import to_multiset, data_files, inject_rename_failures, final_plan

PARTITION_SIZES = {
    "one": 1,
    "01": 9,
    "a=b é": 10,
    "just over": 11,
    "full files": 40,
    "hot": 333,
}
MAX_ROWS_PER_FILE = 10


@pytest.fixture
def fragmented(spark, lake) -> str:
    for part in range(4):
        rows = [
            (n % 7, [None], key)
            for key, size in PARTITION_SIZES.items()
            for n in range(part, size, 4)
        ]
        df = spark.createDataFrame(
            rows, f"id int, tags_{part % 2} array<string>, state string"
        )
        write_partitioned(df, lake.silver, "state", append=True)
    return lake.silver


def write_ids(partition_dir: Path, *ids_per_file: list[int | None]) -> None:
    partition_dir.mkdir(parents=True)
    for file_index, ids in enumerate(ids_per_file):
        table = pa.table({"id": pa.array(ids, pa.int64())})
        pq.write_table(
            table, partition_dir / f"part-{file_index}.parquet", row_group_size=100
        )


def test_compaction_minimizes_files_per_partition_and_preserves_rows(spark, fragmented):
    columns = ("id", "tags_0", "tags_1", "state")
    rows_before = to_multiset(read_partitioned(spark, fragmented).select(*columns))
    file_counts_before = dict(
        compact(spark, fragmented, "state", MAX_ROWS_PER_FILE).collect()
    )
    compacted_df = read_partitioned(spark, fragmented)

    assert file_counts_before == {
        key: min(size, 4) for key, size in PARTITION_SIZES.items()
    }
    assert to_multiset(compacted_df.select(*columns)) == rows_before
    assert to_multiset(compute_partition_stats(compacted_df, "state")) == to_multiset(
        [
            (key, size, min(size, 7), math.ceil(size / MAX_ROWS_PER_FILE))
            for key, size in PARTITION_SIZES.items()
        ]
    )
    assert (
        max(pq.ParquetFile(file).metadata.num_rows for file in data_files(fragmented))
        == MAX_ROWS_PER_FILE
    )


def test_already_compacted_partitions_are_not_rewritten(spark, fragmented):
    single_row_files = data_files(f"{fragmented}/state=one")
    compact(spark, fragmented, "state", MAX_ROWS_PER_FILE)
    compacted_files = data_files(fragmented)
    compact(spark, fragmented, "state", MAX_ROWS_PER_FILE)
    assert single_row_files < compacted_files == data_files(fragmented)


def test_failed_compaction_preserves_original_files(spark, fragmented):
    files_before = data_files(fragmented)
    with inject_rename_failures({4}), pytest.raises(OSError, match="refused"):
        compact(spark, fragmented, "state", MAX_ROWS_PER_FILE)
    assert data_files(fragmented) == files_before


def test_partition_stats_use_single_scan_and_one_count_per_id(spark, fragmented):
    plan = final_plan(
        compute_partition_stats(read_partitioned(spark, fragmented), "state")
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "functions=[partial_count(1)]" in plan


def test_partition_stats_count_null_id_rows_but_skip_null_keys_and_empty_files(
    spark, lake
):
    write_ids(Path(lake.silver, "state=Ohio"), [1, 1, 2], [1], [None, 2], [])
    write_ids(Path(lake.silver, "state=Ohio%2F"), [None, None])
    write_ids(Path(lake.silver, "state=Utah"), [])
    write_ids(Path(lake.silver, "state=__HIVE_DEFAULT_PARTITION__"), [3])
    stats_df = compute_partition_stats(read_partitioned(spark, lake.silver), "state")
    assert to_multiset(stats_df) == to_multiset([("Ohio", 6, 2, 3), ("Ohio/", 2, 0, 1)])


def test_partition_stats_count_split_file_once_and_preserve_key_type(spark, lake):
    write_ids(Path(lake.silver, "year=2025"), list(range(2_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_partitioned(spark, lake.silver, "id bigint, year int")
        assert len(to_multiset(df.select(F.spark_partition_id()))) > 1
        assert to_multiset(compute_partition_stats(df, "year")) == to_multiset(
            [(2025, 2_000, 2_000, 1)]
        )
