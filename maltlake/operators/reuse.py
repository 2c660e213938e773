"""Helpers for materializing intermediate results and avoiding recomputation."""

from __future__ import annotations

from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.session import new_scratch_path, settings, work_folder
from maltlake.sinks.writers import write_parquet

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Shuffle files are never read again once a table is materialized, so they can be deleted without
# waiting for garbage collection.
_DROP_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


class Workspace:
    """Context manager that holds a job's intermediate tables and deletes them on exit.

    The job's result must not depend on them: pass it to the module-level :func:`store` inside the
    ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._lifetime = work_folder(spark)

    def __enter__(self) -> Self:
        folder = self._lifetime.__enter__()
        self._paths = (f"{folder}/step-{step}" for step in count())
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._lifetime.__exit__(*exc_info)

    def measure_and_store(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` in this workspace; return it with a ``rows`` count and ``metrics``."""
        return _materialize(df, next(self._paths), metrics)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this workspace and return it with its lineage truncated."""
        return self.measure_and_store(df)[0]

    def broadcast_if_small(
        self, df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Materialize ``df`` in this workspace, with a broadcast hint if within ``max_bytes``."""
        return _materialize_for_join(df, next(self._paths), max_bytes)


def measure_and_store(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` in shared scratch storage; return it with a ``rows`` count and ``metrics``.

    A materialized table survives the loss of executors and of its inputs. Unlike a checkpoint, it
    also gives the optimizer accurate sizes, whereas estimates would compound across loop
    iterations.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, "step"), metrics)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and return it with its lineage truncated."""
    return measure_and_store(df)[0]


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join, with a broadcast hint if its size is within ``max_bytes``.

    Larger inputs use a shuffle join, where AQE handles skewed keys on the other side.
    """
    return _materialize_for_join(
        df, new_scratch_path(df.sparkSession, "step"), max_bytes
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the expression. It cannot push the
    filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _materialize_for_join(df: DataFrame, path: str, max_bytes: int) -> DataFrame:
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    stored, stats = _materialize(df, path, {"size": size_bytes})
    return F.broadcast(stored) if (stats["size"] or 0) <= max_bytes else stored


def _materialize(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    spark = df.sparkSession
    with settings(spark, _DROP_SHUFFLE_FILES):
        stats = write_parquet(df, path, **metrics)
    return spark.read.schema(df.schema).parquet(path), stats
