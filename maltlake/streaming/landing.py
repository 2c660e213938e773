"""Streaming file sources for the landing directories, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from maltlake.storage import Storage

RESPONSES_SCHEMA = (
    "response_id bigint, scan_id bigint, page int, attempt int, requested_at timestamp, "
    "status int, retry_after int, latency_ms int, body string"
)
CHANGES_SCHEMA = (
    "change_id bigint, id bigint, op string, updated_at timestamp, published_at timestamp, "
    "name string, brewery_type string, city string, state string, merged_into bigint"
)
ATTEMPTS_SCHEMA = (
    "task_run_id bigint, feed_id bigint, run_date date, task string, try_number int, "
    "started_at timestamp, status string"
)
# A backlog is processed in batches of this size, which limits reprocessing after a failure.
MAX_BATCH_BYTES = 256 * 1024**3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, including its subdirectories."""
    return _create_stream_reader(spark, path, max_bytes).schema(schema).parquet(path)


def read_lines_stream(
    spark: SparkSession, path: str, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the JSON Lines files that land under ``path`` as ``file_id, landed_at, payload``."""
    return (
        _create_stream_reader(spark, path, max_bytes)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("payload"),
        )
    )


def _create_stream_reader(
    spark: SparkSession, path: str, max_bytes: int
) -> DataStreamReader:
    Storage(spark, path).require(path)
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
