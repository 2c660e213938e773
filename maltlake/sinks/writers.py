"""Writers for the lake's file layouts. Each writes a new path in one pass and returns metrics.

Counts are observed in the write stage, after any shuffle, so recomputing a stage after executor
loss does not inflate them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from maltlake.errors import PartitionKeyError
from maltlake.functions.folders import MAX_FOLDER_BYTES, fits_partition_dir_name
from maltlake.session import settings

COMPRESSION = "snappy"

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_KEY_TOO_LONG_ERROR = (
    f"Partition key too long for a folder name of {MAX_FOLDER_BYTES} bytes: "
)
_UTF8_LOCALE_ERROR = "Keys beyond ASCII need a UTF-8 locale on local disks; start Spark with LC_ALL=C.UTF-8"
# For small tables, opening a file per output partition costs more than writing the rows, so stop
# AQE from coalescing small shuffle partitions into a single task.
_MIN_PARTITION_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (``rows``) and ``metrics`` in the next action, with no extra pass."""
    observation = Observation()
    exprs = (
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    )
    return df.observe(observation, *exprs), observation


def write_json_rows(df: DataFrame, path: str) -> int:
    """Write typed rows as JSON Lines, preserving null fields and microsecond precision."""
    observed_df, observation = observed(df)
    observed_df.write.json(
        path, ignoreNullFields=False, timestampFormat=_MICROSECOND_FORMAT
    )
    return observation.get["rows"]


def write_lines(df: DataFrame, line: Column, path: str) -> int:
    """Write one UTF-8 line of text per row."""
    observed_df, observation = observed(df.select(line))
    observed_df.write.text(path)
    return observation.get["rows"]


def write_parquet(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write unpartitioned Parquet and return the row count (``rows``) along with ``metrics``."""
    observed_df, observation = observed(df, **metrics)
    observed_df.write.parquet(path, compression=COMPRESSION)
    return observation.get


def write_sorted_file(
    df: DataFrame, path: str, sort_order: Sequence[Column], **metrics: Column
) -> dict[str, Any]:
    """Write an aggregated DataFrame as a single sorted Parquet file.

    The upstream aggregation stays parallel; only its result is shuffled to a single partition.
    """
    return write_parquet(
        df.repartition(1).sortWithinPartitions(*sort_order), path, **metrics
    )


def write_partitioned(df: DataFrame, path: str, key: str, append: bool = False) -> int:
    """Write Parquet partitioned by ``key`` and return the row count.

    The rebalance hint produces one file per small partition and splits skewed keys across tasks.
    With ``append``, the files are added to the existing data at ``path``.
    """
    if df.columns == [key]:
        raise PartitionKeyError(
            f"A table partitioned by {key} needs at least one other column"
        )
    observed_df, observation = observed(
        _reject_long_keys(df, key).hint("rebalance", key)
    )
    writer = observed_df.write.mode(
        "append" if append else "errorifexists"
    ).partitionBy(key)
    try:
        with settings(df.sparkSession, _MIN_PARTITION_SIZE_CONF):
            writer.parquet(path, compression=COMPRESSION)
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(f"{_KEY_TOO_LONG_ERROR}.*", str(error)):
            raise PartitionKeyError(
                error_match.group().partition(" SQLSTATE")[0]
            ) from error
        if "unmappable characters" in str(error):
            raise PartitionKeyError(_UTF8_LOCALE_ERROR) from error
        raise
    return observation.get["rows"]


def _reject_long_keys(df: DataFrame, key: str) -> DataFrame:
    """Fail on the first oversized partition value at read time, before opening any output file."""
    if not isinstance(df.select(key).schema[0].dataType, StringType):
        return df
    value = F.col(key)
    error = F.raise_error(F.concat(F.lit(f"{_KEY_TOO_LONG_ERROR}{key}="), value))
    return df.withColumn(
        key, F.when(fits_partition_dir_name(key, value), value).otherwise(error)
    )
