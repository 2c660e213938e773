"""Silver layer: all bronze rows and columns, as Parquet partitioned by normalized location."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.functions.text import partition_key
from maltlake.operators.checks import (
    require_count,
    require_rows,
    warn_on_nested_columns,
)
from maltlake.operators.defaults import ensure_columns
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.session import releasing_scratch
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_partitioned
from maltlake.sources.json_files import JsonLayout, explaining_json_errors, read_json

log = logging.getLogger(__name__)


def curate(df: DataFrame, dimensions: Dimensions = BREWERIES) -> DataFrame:
    """Normalize only the location column into a partition key, adding the column if missing."""
    location = dimensions.location
    unknown_label = dimensions.unknown_location
    with_location = ensure_columns(df, {location: unknown_label})
    return with_location.withColumn(
        location, partition_key(F.col(location), unknown_label)
    )


def publish_silver(
    df: DataFrame,
    silver: str,
    dimensions: Dimensions = BREWERIES,
    expected_rows: int | None = None,
) -> int:
    """Curate ``df``, overwrite silver with the result and return the row count.

    The input is read once: rows are counted during the write, and the count is validated before
    the existing table is replaced.
    """
    if len(df.columns) < 2:
        require_rows(df, "Bronze")
    warn_on_nested_columns(df, "Bronze")
    with staged(df.sparkSession, silver) as staging:
        row_count = write_partitioned(
            curate(df, dimensions), staging.path, dimensions.location
        )
        require_count(row_count, expected_rows, silver)
        staging.replace_table()
    log.info("Read %d rows and published them in %s", row_count, silver)
    return row_count


def build_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    layout: JsonLayout = JsonLayout.LINES,
    schema: StructType | None = None,
    dimensions: Dimensions = BREWERIES,
    expected_rows: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Overwrite silver with the records stored at ``bronze`` and return the row count.

    Pass a ``schema`` to skip schema inference. ``prepare`` may add or modify columns before the
    rows are curated.
    """
    with releasing_scratch(spark), explaining_json_errors(bronze):
        df = read_json(spark, bronze, layout, schema, text_columns=dimensions.keys)
        return publish_silver(
            prepare(df) if prepare else df, silver, dimensions, expected_rows
        )
