"""Profile multiple columns in a single scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from maltlake.functions.names import column
from maltlake.functions.text import is_filled
from maltlake.operators.counts import count_by
from maltlake.operators.groups import top_per_group

# A frequent-items sketch of this size has an error below 0.04 percent of the row count.
_TRACKED_VALUES = 10_000
_TASKS_PER_MERGE = 1_000


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``column_name`` and ``value``, casting to string and including nulls."""
    string_df = df.select(*by, *(column(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot(
        list(by), list(map(column, columns)), "column_name", "value"
    )
    return count_by(unpivoted, [*by, "column_name", "value"])


def count_rows_where(condition: Column) -> Column:
    """Aggregate :func:`value_counts` into the number of rows whose value meets a condition."""
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def profile_text(df: DataFrame) -> DataFrame:
    """Return each string column's null, blank and distinct counts, length range and mode.

    Values are pre-aggregated, so each distinct value is evaluated once.
    """
    columns = get_string_columns(df)
    value = F.col("value")
    count = F.col("row_count")
    # Zero-count placeholder rows ensure that an empty table still gets a profile.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        value_counts(df, columns)
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value.isNotNull() & ~is_filled(value)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Estimate which values occur in at least ``min_share`` of the rows, using bounded memory.

    All such values are returned, and none below half that threshold. Each task builds one sketch
    per column. The sketches are merged in two stages, so no single task receives all of them.
    """
    top_k = math.ceil(2 / min_share) + 1
    sketch_size = max(_TRACKED_VALUES, 20 * top_k)

    def build_aggs(sql_template: str) -> list[Column]:
        return [
            F.expr(sql_template.format(f"`{name}`")).alias(name) for name in columns
        ]

    sketches = df.groupBy(F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)).agg(
        F.count("*").alias("_rows"),
        *build_aggs(f"approx_top_k_accumulate(cast({{}} AS string), {sketch_size})"),
    )
    # Group by a constant so that an empty table, which has no sketch to read, yields no rows.
    top_values = sketches.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *build_aggs(
            f"approx_top_k_estimate(approx_top_k_combine({{}}, {sketch_size}), {top_k})"
        ),
    )
    candidates = top_values.unpivot(
        "_rows", list(columns), "column_name", "top"
    ).select("column_name", "_rows", F.inline("top").alias("hot_value", "approx_count"))
    is_frequent = F.col("approx_count") >= F.col("_rows") * min_share * 0.75
    return candidates.where(is_frequent & F.col("hot_value").isNotNull()).drop("_rows")


def compute_completeness(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Score each key by the fraction of values in ``fields`` that are neither null nor blank."""
    populated_count = sum(is_filled(F.col(name)).cast("int") for name in fields)
    return (
        df.select(key, populated_count.alias("filled"))
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("filled") == len(fields)).alias("complete_rows"),
            (F.sum("filled") / (F.count("*") * len(fields))).alias("score"),
        )
    )


def draw_audit_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` ids per key, each with its rank (``pick``) and sampling ``weight``.

    Selects the ids whose decimal strings have the lowest SHA-256 digests, so the sample is
    reproducible without a seed.
    """
    ids = df.select(key, "id").distinct()
    sample = top_per_group(
        ids, [key], [F.sha2(F.col("id").cast("string"), 256)], size, "pick"
    )
    population = F.count("*")
    weights = ids.groupBy(key).agg(
        (population / F.least(population, F.lit(size))).alias("weight")
    )
    return sample.join(weights, key)
