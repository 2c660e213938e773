"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.storage import Storage
from maltlake.streaming.landing import read_parquet_stream


def replay_in_batches(
    df: DataFrame, order_by: Column, landing_dir: str, waves: int = 3
) -> Iterator[DataFrame]:
    """Replay ``df`` in up to ``waves`` batches of similar size, by ascending numeric ``order_by``.

    The table is written once to a staging directory, and the batches are then moved into the
    stream's source directory one at a time. A streaming DataFrame is yielded after each move, so a
    job run on each one stops after every batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    quantiles = [i / waves for i in range(1, waves + 1)]
    boundaries = df.agg(F.percentile_approx(order_by, quantiles)).first()[0]
    staging_dir = f"{landing_dir}/waiting"
    source_dir = f"{landing_dir}/landed"
    if boundaries:
        batch_col = sum(
            ((order_by > bound).cast("int") for bound in boundaries[:-1]), F.lit(0)
        )
        df.withColumn("wave", batch_col).write.partitionBy("wave").parquet(staging_dir)
    else:
        df.write.parquet(f"{staging_dir}/wave=0")

    storage = Storage(spark, landing_dir)
    for batch_index in range(waves):
        if storage.exists(f"{staging_dir}/wave={batch_index}"):
            storage.move(
                f"{staging_dir}/wave={batch_index}", f"{source_dir}/{batch_index}"
            )
            yield read_parquet_stream(spark, source_dir, df.schema)
