"""Grouped counts. With partial aggregation, a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import default_if_null, partition_key


def count_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str = "row_count",
    null_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows per combination of ``keys``, using exact, case-sensitive matching.

    Nulls in a key listed in ``null_labels`` are grouped with any rows that already have that label.
    """
    labels = null_labels or {}
    group_cols = (
        (
            default_if_null(F.col(key), labels[key]).alias(key)
            if key in labels
            else F.col(key)
        )
        for key in keys
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias(measure))


def sum_by(counts: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Sum each measure by ``keys``, preserving its column name."""
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def count_by_cleaned(
    df: DataFrame, keys: Sequence[str], measure: str = "row_count"
) -> DataFrame:
    """Count rows per combination of ``keys`` after normalizing each into a partition key.

    Raw values are aggregated first, so normalization runs once per group instead of once per row.
    """
    normalized_keys = {key: partition_key(F.col(key)) for key in keys}
    return sum_by(
        count_by(df, keys, measure).withColumns(normalized_keys), keys, measure
    )


def filter_groups_above(
    summary: DataFrame, measure: str, threshold: int = 0
) -> DataFrame:
    """Keep the groups whose measure exceeds ``threshold``."""
    return summary.where(F.col(measure) > threshold)


def descending_sort_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``measure`` descending, breaking ties by ``keys`` ascending."""
    return [F.desc(measure), *map(F.asc, keys)]


def total_metrics(measure: str) -> dict[str, Column]:
    """Return aggregate expressions for a summary's ``group_count`` and ``total``."""
    return {"group_count": F.count("*"), "total": F.coalesce(F.sum(measure), F.lit(0))}


def compute_summary_totals(summary: DataFrame, measure: str) -> DataFrame:
    """Aggregate a summary to one row with its ``group_count`` and ``total``."""
    return summary.agg(
        *(expr.alias(name) for name, expr in total_metrics(measure).items())
    )
