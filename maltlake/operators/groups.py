"""Per-group deduplication, top-N selection and totals that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 1_024


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` value.

    This uses an aggregate instead of a window, so each task shuffles only one candidate per key.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 in every task before the shuffle, so no task sorts a
    whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def with_group_totals(
    df: DataFrame, key: str, member: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    The join back is salted by the ``member`` column. A group's aggregates are replicated only to
    the salts that its members use, so small groups add no overhead. Rows with null keys are dropped.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(member), F.lit(SALT_BUCKETS)))
    groups = salted.groupBy(key).agg(
        F.collect_set("_salt").alias("_salt"),
        *(v.alias(name) for name, v in aggregates.items()),
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")
