"""Gold layer: row counts by category and location, written as a single small sorted file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from maltlake.operators.checks import (
    require_columns,
    require_count,
    require_totals,
    warn_on_nested_columns,
)
from maltlake.operators.counts import (
    count_by,
    filter_groups_above,
    descending_sort_order,
    sum_by,
    total_metrics,
)
from maltlake.plans.lake import BREWERIES, Dimensions
from maltlake.plans.silver import curate
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_sorted_file
from maltlake.sources.tables import read_partitioned

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Summary of a published gold table. ``total`` equals the number of input rows aggregated."""

    groups: int
    total: int


def count_raw_rows(
    df: DataFrame, by: Sequence[str] = (), dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Compute gold counts from raw rows, with optional extra grouping columns in ``by``.

    Rows are pre-aggregated by raw location, so each variant is normalized once, not once per row.
    """
    keys = [*by, *dimensions.keys]
    raw_counts = count_by(df, keys, dimensions.measure, dimensions.null_labels)
    return sum_by(curate(raw_counts, dimensions), keys, dimensions.measure)


def build_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    dimensions: Dimensions = BREWERIES,
    expected_rows: int | None = None,
    min_groups: int = 1,
    min_total: int = 1,
) -> GoldReport:
    """Aggregate the stored silver table and overwrite gold if the counts pass validation.

    Silver is scanned once, reading only its category column. The totals are collected during the
    write.
    """
    silver_df = read_partitioned(spark, silver)
    require_columns(silver_df, dimensions.keys, silver)
    warn_on_nested_columns(silver_df, "Silver")
    counts = count_by(
        silver_df, dimensions.keys, dimensions.measure, dimensions.null_labels
    )
    with staged(spark, gold) as staging:
        totals = _write_counts(counts, staging.path, dimensions)
        require_count(totals["total"], expected_rows, gold)
        require_totals(totals, min_groups, min_total)
        staging.replace_table()
    report = GoldReport(totals["group_count"], totals["total"])
    log.info("Counted %d rows into %d groups in %s", report.total, report.groups, gold)
    return report


def publish_counts(
    counts: DataFrame,
    gold: str,
    metadata: dict[str, Any] | None = None,
    dimensions: Dimensions = BREWERIES,
) -> GoldReport:
    """Overwrite gold with externally maintained counts, dropping groups with a zero count.

    The result may be empty, since changes can delete every listing.
    """
    with staged(counts.sparkSession, gold) as staging:
        totals = _write_counts(counts, staging.path, dimensions)
        if metadata:
            staging.attach_note(metadata)
        staging.replace_table()
    return GoldReport(totals["group_count"], totals["total"])


def read_gold(
    spark: SparkSession, gold: str, dimensions: Dimensions = BREWERIES
) -> DataFrame:
    """Read the published counts."""
    return spark.read.schema(dimensions.gold_schema).parquet(gold)


def _write_counts(
    counts: DataFrame, path: str, dimensions: Dimensions
) -> dict[str, Any]:
    measure = dimensions.measure
    summary = filter_groups_above(counts.select(*dimensions.keys, measure), measure)
    sort_order = descending_sort_order(measure, dimensions.keys)
    return write_sorted_file(summary, path, sort_order, **total_metrics(measure))
