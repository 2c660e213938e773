"""Write, validate and publish in one call, for tables that need no custom validation."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from maltlake.errors import EmptyTableError
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import (
    write_json_rows,
    write_lines,
    write_parquet,
    write_partitioned,
)


def publish_table(
    df: DataFrame, target: str, metadata: dict[str, Any] | None = None
) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    with staged(spark, target) as staging:
        write_parquet(df, staging.path)
        if metadata:
            staging.attach_note(metadata)
        staging.replace_table()
    return spark.read.schema(df.schema).parquet(target)


def publish_partitioned(df: DataFrame, target: str, key: str) -> int:
    """Overwrite a table partitioned by ``key`` and return the row count. Rejects empty input."""
    with staged(df.sparkSession, target) as staging:
        row_count = write_partitioned(df, staging.path, key)
        if not row_count:
            raise EmptyTableError(f"The new version of {target} has no rows")
        staging.replace_table()
    return row_count


def publish_json_rows(df: DataFrame, target: str) -> int:
    """Overwrite a JSON Lines table with typed rows and return the row count. Allows empty input."""
    with staged(df.sparkSession, target) as staging:
        row_count = write_json_rows(df, staging.path)
        staging.replace_table()
    return row_count


def publish_lines(df: DataFrame, line: Column, target: str) -> int:
    """Overwrite a text table and return the row count. Allows empty input."""
    with staged(df.sparkSession, target) as staging:
        row_count = write_lines(df, line, staging.path)
        staging.replace_table()
    return row_count
