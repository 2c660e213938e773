"""Parquet readers for the input tables and the lake's layers."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.errors import EmptyTableError, SchemaConflictError
from maltlake.functions.folders import partition_dir_name
from maltlake.session import settings, get_task_slots
from maltlake.storage import Storage


def table_path(input_dir: str, name: str) -> str:
    """Return the path of the named table in ``input_dir``."""
    return f"{input_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table. A missing path raises ``FileNotFoundError``."""
    Storage(spark, path).require(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named table from ``input_dir`` using :func:`read_parquet`."""
    return read_parquet(spark, table_path(input_dir, name))


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Hive-style partitioned table.

    Without a ``schema``, file schemas are merged and missing columns are null. The partition
    column is then read as a string, so that ``01`` and ``1`` remain distinct.
    """
    Storage(spark, path).require(path)
    return _read_partition_dirs(spark, path, [path], schema)


def read_partitions(
    spark: SparkSession,
    path: str,
    key: str,
    values: Iterable[object],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read only the partitions for the given key values, without listing the others."""
    storage = Storage(spark, path)
    storage.require(path)
    requested_dirs = {f"{path}/{partition_dir_name(key, value)}" for value in values}
    existing_dirs = sorted(filter(storage.exists, requested_dirs))
    if not existing_dirs:
        return read_partitioned(spark, path, schema).limit(0)
    return _read_partition_dirs(spark, path, existing_dirs, schema)


def read_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-file table, adding the zero-based row index as ``pos``."""
    return spark.read.parquet(path).withColumn("pos", F.col("_metadata.row_index"))


def _read_partition_dirs(
    spark: SparkSession, root: str, paths: list[str], schema: StructType | str | None
) -> DataFrame:
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    discovery_conf = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": False,
        # By default Spark launches one task per directory, which costs far more than the listing.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_slots(
            spark
        ),
    }
    try:
        with settings(spark, discovery_conf):
            return reader.option("basePath", root).parquet(*paths)
    except (PySparkException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            raise EmptyTableError(f"{root} holds no data files") from error
        if "CANNOT_MERGE_" in str(error):
            raise SchemaConflictError(
                f"Files of {root} give one column different types"
            ) from error
        raise
