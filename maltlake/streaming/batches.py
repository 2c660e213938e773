"""Helpers that make micro-batches idempotent, since Spark replays them after a failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.session import releasing_scratch
from maltlake.sinks.publish import read_table_metadata, recover
from maltlake.sinks.tables import publish_table
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output: str,
    mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch of the available data, then stop.

    Batch ids identify what ``output`` already contains. A new checkpoint restarts them from 0,
    so it is rejected if the output already exists.
    """
    spark = stream.sparkSession
    if Storage(spark, output).exists(output) and not Storage(spark, checkpoint).exists(
        checkpoint
    ):
        raise FileExistsError(
            f"{output} was not written from the checkpoint {checkpoint}"
        )

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(process_and_clean_up).trigger(
        availableNow=True
    ).start().awaitTermination()


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Return table metadata recording the latest batch included in a running total."""
    return {"batch_id": batch_id}


def includes_batch(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Return whether the table's metadata records this batch or a later one as published."""
    recover(spark, table)
    return read_table_metadata(spark, table).get("batch_id", -1) >= batch_id


def deduplicate_across_batches(
    df: DataFrame,
    keys: Sequence[str],
    state_path: str,
    batch_id: int,
    state_filter: Column,
) -> DataFrame:
    """Return the rows whose keys appeared in no earlier batch, and record them in ``state_path``.

    Unlike streaming deduplication this needs no watermark, so late rows are never dropped, and the
    caller can reduce a hot key's duplicates before the shuffle. ``state_filter`` limits the state
    table to entries that could match, which lets Parquet statistics skip its old files.
    """
    spark = df.sparkSession
    if Storage(spark, state_path).names(state_path):
        state = read_partitioned(spark, state_path, df.schema)
        seen = state.where(F.col("batch").cast("bigint") < batch_id).where(state_filter)
        df = df.join(seen, list(keys), "anti")
    return publish_table(df, f"{state_path}/batch={batch_id}")


def at_least_batch_min(batch_df: DataFrame, column: str) -> Column:
    """Return a predicate that ``column`` is at least its minimum value in the batch."""
    return F.col(column) >= batch_df.agg(F.min(column)).scalar()
