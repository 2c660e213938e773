"""Check candidate partition columns for key collisions, overlong directory names and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.folders import MAX_FOLDER_BYTES, folder_bytes
from maltlake.functions.text import partition_key
from maltlake.operators.counts import count_by, count_by_cleaned, sum_by
from maltlake.operators.ordered import MAX_WINDOW_ROWS, order_table
from maltlake.operators.reuse import measure_and_store
from maltlake.quality.profiles import count_rows_where, value_counts


def find_key_collisions(df: DataFrame, column: str) -> DataFrame:
    """Find normalized keys with multiple raw ``spellings`` or with case variants (``case_twins``).

    Keys that differ only by case are separate partitions, but would collide on case-insensitive
    storage.
    """
    raw_counts = count_by(df, [column]).withColumnRenamed(column, "raw")
    is_altered = ~F.col(column).eqNullSafe(F.col("raw").cast("string"))
    key_stats = (
        raw_counts.withColumn(column, partition_key(F.col("raw")))
        .groupBy(column)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("spellings"),
            count_rows_where(is_altered).alias("altered_rows"),
        )
    )
    case_variants = F.count("*").over(Window.partitionBy(F.lower(column))) - 1
    return key_stats.withColumn("case_twins", case_variants).where(
        "spellings > 1 OR case_twins > 0"
    )


def check_partition_name_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's partition keys with their directory name length (``folder_bytes``).

    ``fits`` indicates whether the name is within the length limit.
    """
    counts = value_counts(df, columns).withColumn(
        "partition_key", partition_key(F.col("value"))
    )
    return (
        sum_by(counts, ["column_name", "partition_key"], "row_count")
        .withColumn(
            "folder_bytes", folder_bytes(F.col("column_name"), F.col("partition_key"))
        )
        .withColumn("fits", F.col("folder_bytes") <= MAX_FOLDER_BYTES)
    )


def compute_key_skew(
    df: DataFrame, column: str, max_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Rank keys by row count, with each key's share of all rows and its ratio to the median count.

    The median aggregate stores one entry per distinct count, which is at most sqrt(2n) for n rows.
    """
    row_count = F.col("row_count")
    key_counts, stats = measure_and_store(
        count_by_cleaned(df, [column]).withColumn("smallness", -row_count),
        total=F.sum(row_count),
        median=F.median(row_count),
    )
    ranked = (
        order_table(key_counts, ["smallness", column], stats["rows"], max_rows)
        .with_running_total("size_rank", F.lit(1))
        .with_running_total("rows_so_far", row_count)
        .rows()
    )
    return ranked.select(
        column,
        "row_count",
        "size_rank",
        (row_count / stats["total"]).alias("share"),
        (F.col("rows_so_far") / stats["total"]).alias("running_share"),
        (row_count / stats["median"]).alias("times_median"),
    )
