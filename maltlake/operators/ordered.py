"""Lag, lead and running totals over groups of any size.

A window processes each group in one task. Here, groups above a size limit are range-partitioned
into slices. Windows run within each slice, and a one-row summary per slice carries values across
slice boundaries. Groups within the limit use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from maltlake.operators.counts import count_by, filter_groups_above
from maltlake.operators.groups import latest_per_key
from maltlake.operators.reuse import broadcast_if_small, measure_and_store, store

MAX_WINDOW_ROWS = 250_000

_SLICE = "_slice"
_EDGE = "_edge"
_LOCAL = "_local"
_CARRIED = "_carried"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys`` in ascending ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``. Later operations see only the matching rows."""
        return self._each(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add the previous row's value (lag), or null on a group's first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedRows:
        """Add the next row's value (lead), or null on a group's last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> OrderedRows:
        """Add the per-group cumulative sum of a non-null value, including the current row."""
        return self._with(
            name,
            local=lambda window: F.sum(value).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            edge=F.sum(value),
            carried=lambda window: F.sum(_EDGE).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
        )

    def with_group_total(self, name: str, value: Column) -> OrderedRows:
        """Add the sum of a non-null value over the whole group."""
        return self._with(
            name,
            local=lambda window: F.sum(value).over(window.rowsBetween(*_FULL_FRAME)),
            edge=F.sum(value),
            carried=lambda window: F.sum(_EDGE).over(window.rowsBetween(*_FULL_FRAME)),
            combine=lambda local, carried: F.coalesce(carried, local),
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedRows:
        # The struct distinguishes an adjacent row with a null value from a missing row.
        wrapped = F.struct(value.alias("value"))
        return self._with(
            name,
            local=lambda window: offset_fn(wrapped).over(window),
            edge=boundary_agg(wrapped, F.struct(*self.order)),
            carried=lambda window: offset_fn(_EDGE).over(window),
            combine=lambda local, carried: F.coalesce(local, carried)["value"],
        )

    def _with(
        self,
        name: str,
        local: Callable[[WindowSpec], Column],
        edge: Column,
        carried: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        """Add ``combine(local, carried)``, where ``carried`` reads per-slice ``edge`` aggregates."""

        def apply_unsliced(df: DataFrame) -> DataFrame:
            row_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumn(name, combine(local(row_window), F.lit(None)))

        def apply_sliced(df: DataFrame) -> DataFrame:
            slice_keys = [*self.keys, _SLICE]
            row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
            slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
            summary = df.groupBy(*slice_keys).agg(edge.alias(_EDGE))
            carry_df = broadcast_if_small(
                summary.select(*slice_keys, carried(slice_window).alias(_CARRIED))
            )
            joined = _join_null_safe(
                df.withColumn(_LOCAL, local(row_window)), carry_df, slice_keys, "inner"
            )
            value = combine(F.col(_LOCAL), F.col(_CARRIED))
            return joined.withColumn(name, value).drop(_LOCAL, _CARRIED)

        return self._each(apply_unsliced, apply_sliced)

    def _each(self, unsliced_fn: _Transform, sliced_fn: _Transform) -> OrderedRows:
        return replace(
            self,
            whole=None if self.whole is None else unsliced_fn(self.whole),
            sliced=None if self.sliced is None else sliced_fn(self.sliced),
        )


def order_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rows: int = MAX_WINDOW_ROWS,
    tie_break: Sequence[str] = (),
) -> OrderedRows:
    """Order each group of ``keys``, after one scan of the key columns to detect oversized groups.

    If ``tie_break`` is given, rows of a group that tie on ``order_by`` are deduplicated, keeping
    the one with the highest ``tie_break`` value.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        return (
            latest_per_key(rows, [*keys, *order_by], tie_break) if tie_break else rows
        )

    def prepare_unsliced(rows: DataFrame) -> DataFrame:
        # Repartition by key so that deduplication and the windows share one shuffle.
        return deduplicate(rows.repartition(*keys))

    oversized, stats = measure_and_store(
        filter_groups_above(count_by(df, keys, "_rows"), "_rows", max_rows),
        total=F.sum("_rows"),
    )
    if not stats["rows"]:
        return OrderedRows(keys, order_by, whole=prepare_unsliced(df), sliced=None)
    hot_keys = broadcast_if_small(oversized.select(*keys))
    hot_rows = deduplicate(_join_null_safe(df, hot_keys, keys, "left_semi"))
    return OrderedRows(
        keys,
        order_by,
        whole=prepare_unsliced(_join_null_safe(df, hot_keys, keys, "left_anti")),
        sliced=_slice(
            hot_rows, [*keys, *order_by], math.ceil(stats["total"] / max_rows)
        ),
    )


def order_table(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    max_rows: int = MAX_WINDOW_ROWS,
) -> OrderedRows:
    """Order a table with a known ``row_count`` as a single group."""
    if row_count <= max_rows:
        return OrderedRows([], order_by, whole=df, sliced=None)
    sliced = _slice(df, order_by, math.ceil(row_count / max_rows))
    return OrderedRows([], order_by, whole=None, sliced=sliced)


def _slice(df: DataFrame, order_by: Sequence[str], num_slices: int) -> DataFrame:
    # Range bounds are sampled, so materialize the slice ids to keep them stable for later steps.
    return store(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(keyed_right, "_key", how).drop("_key")
