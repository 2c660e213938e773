"""Group large numbers of small entries by block, packing thousands into each Spark row.

A sender only has enough entries to fill arrays for a limited number of receivers, and an entry
common to all senders would skew its block. With many blocks, the grouping therefore uses a tree
aggregation: each step shuffles entries to a narrower range of blocks and merges duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from maltlake.llm.batches import to_list_array

FAN_OUT = 2**15


def compute_step_spans(n_blocks: int, fan_out: int = FAN_OUT) -> list[int]:
    """Return the blocks per range after each step, with at most ``fan_out`` receivers per sender."""
    if fan_out < 2:
        raise ValueError("A step must split a range in two at least")
    n_steps = next(depth for depth in count(1) if fan_out**depth >= n_blocks)
    balanced_fan_out = min(math.ceil(n_blocks ** (1 / n_steps)), fan_out)
    return [
        balanced_fan_out**remaining_steps
        for remaining_steps in reversed(range(n_steps))
    ]


@dataclass(frozen=True)
class PackedEntries:
    """Entries stored as parallel arrays: block ids in ascending order, followed by ``fields``.

    ``merge`` takes these arrays unsorted and returns them sorted, with duplicate entries combined.
    """

    fields: Mapping[str, str]
    merge: Callable[..., Sequence[np.ndarray]]
    spans: Sequence[int]

    def schema(self, step: int = 0) -> str:
        """Return the output schema of :meth:`pack`. In the last step, ``group`` is the block id."""
        element_types = (
            dict(self.fields)
            if self.spans[step] == 1
            else {"blocks": "long", **self.fields}
        )
        return ", ".join(
            [
                "group long",
                *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
            ]
        )

    def pack(
        self, salt: int, entries: Sequence[np.ndarray], step: int = 0
    ) -> list[pa.Array]:
        """Pack entries into one row of arrays per block range.

        Each range has as many groups as blocks, and the sender's ``salt`` selects one. The salt
        must be stable across task retries, regardless of input row order.
        """
        span, (block_ids, *fields) = self.spans[step], entries
        range_ids = block_ids // span
        offsets = run_offsets(range_ids)
        group_ids = pa.array(range_ids[offsets[:-1]] * span + salt % span)
        return [
            group_ids,
            *(
                to_list_array(offsets, array)
                for array in (fields if span == 1 else entries)
            ),
        ]

    def per_block(self, packed: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each block's id and fields. Its output must match ``schema``."""
        for step in range(1, len(self.spans)):
            packed = _apply_per_group(
                packed, partial(self._relay, step), self.schema(step)
            )
        return _apply_per_group(packed, func, schema)

    def _relay(self, step: int, group_id: int, *entries: np.ndarray) -> list[pa.Array]:
        return self.pack(group_id, self.merge(*entries), step)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _apply_per_group(packed: DataFrame, func: Callable, schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names

    def unpack_and_apply(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        arrays = (pc.list_flatten(column).to_numpy() for column in table.columns[1:])
        return pa.table(list(func(key[0].as_py(), *arrays)), names=column_names)

    return packed.groupBy("group").applyInArrow(unpack_and_apply, schema)
