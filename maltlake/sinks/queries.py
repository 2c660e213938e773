"""Round-trip queries that write the source tables in each file layout and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.changes.latest import get_latest_changes, exclude_deletes
from maltlake.operators.counts import count_by_cleaned, descending_sort_order
from maltlake.session import new_scratch_path
from maltlake.sinks.tables import publish_json_rows, publish_partitioned
from maltlake.sinks.writers import write_sorted_file
from maltlake.sources.json_files import read_json
from maltlake.sources.tables import read_in_file_order, read_partitioned, read_table
from maltlake.sql import LATEST_CHANGES, key_sql


def changes_as_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the change feed through JSON Lines, preserving nulls and non-ASCII text."""
    changes = read_table(spark, sf_dir, "brewery_changes")
    path = new_scratch_path(spark, "changes")
    publish_json_rows(changes, path)
    return read_json(spark, path, schema=changes.schema)


ALL_CHANGES_SQL = "SELECT * FROM brewery_changes"


def task_log_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily job's task log partitioned by run date, and read it back."""
    task_runs = read_table(spark, sf_dir, "task_runs")
    path = new_scratch_path(spark, "task-log")
    publish_partitioned(task_runs, path, "run_date")
    return read_partitioned(spark, path, task_runs.schema).select(*task_runs.columns)


ALL_TASK_RUNS_SQL = "SELECT * FROM task_runs"


def location_counts_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip listing counts by country and state via one sorted file, adding row positions."""
    keys = ["country", "state"]
    path = new_scratch_path(spark, "locations")
    counts = count_by_cleaned(read_table(spark, sf_dir, "breweries"), keys)
    write_sorted_file(counts, path, descending_sort_order("row_count", keys))
    return read_in_file_order(spark, path)


RANKED_LOCATION_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY row_count DESC, country, state) - 1 AS pos
FROM (SELECT {key_sql("country")} AS country, {key_sql("state")} AS state, count(*) AS row_count
      FROM breweries GROUP BY ALL)"""


def change_log_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a change log with the latest change per active listing, and read it back.

    The table is partitioned by ``op``. The new version has no deletes, so the overwrite must drop
    that partition.
    """
    changes = read_table(spark, sf_dir, "brewery_changes")
    path = new_scratch_path(spark, "changes")
    publish_partitioned(changes, path, "op")
    publish_partitioned(exclude_deletes(get_latest_changes(changes)), path, "op")
    return read_partitioned(spark, path, changes.schema).select(*changes.columns)


LIVE_CHANGES_SQL = f"SELECT * FROM {LATEST_CHANGES} WHERE op <> 'delete'"
