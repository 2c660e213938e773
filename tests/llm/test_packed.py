"""Test that packed entries reach their blocks intact and that hot keys are pre-aggregated."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from maltlake.llm.batches import map_slices
from maltlake.llm.packed import PackedEntries, compute_step_spans
from tests.support import to_multiset


@given(st.integers(1, 2**32), st.integers(2, 2**15))
def test_step_spans_respect_fan_out_limit(n_blocks, fan_out):
    spans = compute_step_spans(n_blocks, fan_out)
    assert spans[-1] == 1
    assert all(
        span <= next_span * fan_out for span, next_span in pairwise([n_blocks, *spans])
    )


def test_entries_are_pre_aggregated_per_sender_group(spark):
    def merge_counts(blocks, counts):
        blocks, block_indices = np.unique(blocks, return_inverse=True)
        return blocks, np.bincount(block_indices, counts).astype(np.int64)

    entries = PackedEntries(
        {"counts": "long"}, merge_counts, compute_step_spans(n_blocks=9, fan_out=3)
    )
    packed = map_slices(
        spark.range(12, numPartitions=12),
        lambda senders: entries.pack(
            senders[0].as_py(), (np.arange(9), np.ones(9, np.int64))
        ),
        entries.schema(),
    )
    totals = entries.per_block(
        packed,
        lambda block, counts: ([block], [len(counts)], [counts.sum()]),
        "block long, entries long, total long",
    )
    assert to_multiset(totals) == to_multiset([(block, 3, 12) for block in range(9)])
