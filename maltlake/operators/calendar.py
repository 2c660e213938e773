"""List a table's distinct dates and compare each date with the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.operators.counts import sum_by


def get_latest_dates(df: DataFrame, date_column: str, limit: int) -> list[date]:
    """Return up to ``limit`` of a table's latest distinct dates, in descending order."""
    dates = df.select(date_column).dropna().distinct()
    return [row[0] for row in dates.orderBy(F.desc(date_column)).take(limit)]


def build_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build a broadcast lookup of a table's distinct dates.

    Each row has a zero-based ``date_index`` and the nearest ``previous_date`` and ``next_date``
    present in the table. The calendar has at most one row per day regardless of table size, which
    bounds both the collected set and the broadcast.
    """
    dates = F.col("dates")

    def build_calendar_row(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias(date_column),
            index.alias("date_index"),
            F.get(dates, index - 1).alias("previous_date"),
            F.get(dates, index + 1).alias("next_date"),
        )

    all_dates = df.agg(F.sort_array(F.collect_set(date_column)).alias("dates"))
    return F.broadcast(
        all_dates.select(F.inline(F.transform(dates, build_calendar_row)))
    )


def pair_with_previous_date(
    df: DataFrame, date_column: str, keys: Sequence[str], measure: Column
) -> DataFrame:
    """Sum ``measure`` per key for each date (``after``) and the previous date (``before``).

    A key missing on either date gets 0 for that date, and the earliest date has no comparison.
    Each row is exploded into the two comparisons it contributes to, which needs one shuffle
    instead of the two required by a full outer self-join.
    """
    day, zero = F.col(date_column), F.lit(0)

    def build_pair_row(
        previous: Column, current: Column, before: Column, after: Column
    ) -> Column:
        return F.struct(
            previous.alias("previous_date"),
            current.alias(date_column),
            before.alias("before"),
            after.alias("after"),
        )

    after_row = build_pair_row(F.col("previous_date"), day, zero, measure)
    before_row = build_pair_row(day, F.col("next_date"), measure, zero)
    with_calendar = df.join(build_calendar(df, date_column), date_column)
    exploded = with_calendar.select(*keys, F.inline(F.array(after_row, before_row)))
    date_keys = [date_column, "previous_date"]
    return sum_by(
        exploded.dropna(subset=date_keys), [*date_keys, *keys], "before", "after"
    )
