"""Exact quantiles that never hold a group's values in one task's memory.

Spark's exact ``percentile`` collects every distinct value of a group in one buffer. Here values are
counted, ranked by a running total and selected by rank. Use :func:`rank_values`, group its result
by the same keys, and aggregate with :func:`median` or :func:`percentile`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.operators.counts import count_by
from maltlake.operators.ordered import MAX_WINDOW_ROWS, order_groups


def rank_values(
    df: DataFrame, keys: Sequence[str], value: Column, max_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return each group's distinct non-null values with their ranks.

    ``last_rank`` is the cumulative count through each value; ``size`` is the group's non-null count.
    """
    values = df.select(*keys, value.alias("value")).where(F.col("value").isNotNull())
    return (
        order_groups(
            count_by(values, [*keys, "value"], "copies"), keys, ["value"], max_rows
        )
        .with_running_total("last_rank", F.col("copies"))
        .with_group_total("size", F.col("copies"))
        .rows()
    )


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile for ``percent``, on a scale of 0 to 100."""
    return _min_value_where(F.col("last_rank") * 100 >= F.col("size") * percent)


def median() -> Column:
    """Return the middle value, or the mean of the middle two."""
    return (
        percentile(50) + _min_value_where(F.col("last_rank") * 2 > F.col("size"))
    ) / 2


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
