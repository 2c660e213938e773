"""Compact each partition of a table into the fewest files allowed by a per-file row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltlake.operators.counts import count_by
from maltlake.operators.reuse import measure_and_store
from maltlake.session import get_task_slots
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import COMPRESSION
from maltlake.sources.tables import read_partitioned

MAX_FILE_ROWS = 500_000

_MAX_BROADCAST_FILES = 200_000
# Suffix of the grouping label used to count a partition's files.
_FILES = "/maltlake:files"


def compact(
    spark: SparkSession, path: str, key: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Compact the table at ``path`` and return ``files_before`` for each value of ``key``.

    A row's index within its partition is its file's offset plus its index in that file. This fills
    output files exactly to the limit without sorting rows, and a large partition is rewritten by
    one task per output file. Partitions that are already compact are skipped.
    """
    with staged(spark, path) as staging:
        table = read_partitioned(spark, path)
        df = table.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_place": F.col("_metadata.row_index"),
            }
        )
        file_plan, rewrite_stats = measure_and_store(
            _plan_files(df, key, max_rows),
            files=F.count_if("_due"),
            file_rows=F.sum(F.when(F.col("_due"), F.col("_rows"))),
        )
        if rewrite_stats["files"]:
            offsets = file_plan.where("_due").select("_file", "_offset")
            if rewrite_stats["files"] <= _MAX_BROADCAST_FILES:
                offsets = F.broadcast(offsets)
            file_number = F.expr(f"(_offset + _place) div {max_rows}")
            num_tasks = max(
                get_task_slots(spark), 2 * rewrite_stats["file_rows"] // max_rows
            )
            repartitioned = df.join(offsets, "_file").repartition(
                num_tasks, key, file_number
            )
            (
                repartitioned.drop("_file", "_place", "_offset")
                .write.option("maxRecordsPerFile", max_rows)
                .partitionBy(key)
                .parquet(staging.path, compression=COMPRESSION)
            )
            staging.replace_folders()
    return count_by(file_plan, [key], "files_before")


def compute_partition_stats(table: DataFrame, key: str) -> DataFrame:
    """Return ``row_count``, ``distinct_ids`` and ``files`` for each partition of a stored table.

    All three come from one scan of complete partitions. Files are counted by emitting each file's
    first row again under a separate label, because an extra aggregate would use memory for every
    id. Empty files and the null-key partition are excluded.
    """
    name = F.col(key).cast("string")
    key_type = table.select(key).schema[0].dataType
    is_first = F.col("_metadata.row_index") == 0
    labels = F.when(is_first, F.array(name, F.concat(name, F.lit(_FILES)))).otherwise(
        F.array(name)
    )
    labelled = table.where(name.isNotNull()).select(
        F.explode(labels).alias("_label"), "id"
    )
    counts = labelled.groupBy("_label").agg(
        F.count("*").alias("_count"), F.count_distinct("id").alias("_ids")
    )

    partition_value = F.replace("_label", F.lit(_FILES)).cast(key_type).alias(key)
    is_file_count = F.col("_label").endswith(_FILES)
    return counts.groupBy(partition_value).agg(
        F.sum(F.when(~is_file_count, F.col("_count"))).alias("row_count"),
        F.sum(F.when(~is_file_count, F.col("_ids"))).alias("distinct_ids"),
        F.sum(F.when(is_file_count, F.col("_count"))).alias("files"),
    )


def _plan_files(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return each file's row ``_offset`` in its partition, with ``_due`` set if it needs a rewrite."""
    window = Window.partitionBy(key)
    min_files = F.ceil(F.sum("_rows").over(window) / max_rows)
    rewrite = (F.count("*").over(window) > min_files) | (
        F.max("_rows").over(window) > max_rows
    )
    offset = F.sum("_rows").over(window.orderBy("_file")) - F.col("_rows")
    return count_by(df, [key, "_file"], "_rows").withColumns(
        {"_due": rewrite, "_offset": offset}
    )
