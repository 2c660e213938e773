"""Test bin completion against exhaustive search, and that sequence packing round-trips."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from maltlake.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from maltlake.llm.packing import build_sequences, split_into_pieces, pack_pieces
from maltlake.llm.queries import packing_plan
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: frozenset[int]) -> tuple[int, int]:
        """Return the minimum bin count for ``remaining`` and the minimum load of the last bin."""
        candidates = []
        for last_item in remaining:
            (n_bins, load), size = solve(remaining - {last_item}), sizes[last_item]
            candidates.append(
                (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


def split_into_chunks(
    doc_id: int | None, token_ids: list[int], capacity: int
) -> list[tuple]:
    ends = range(len(token_ids), 0, -capacity)[::-1]
    return [
        (
            doc_id,
            piece_index,
            start,
            end - start,
            np.array(token_ids[start:end], "<u4").tobytes(),
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def sequence_lengths(packed_rows: list) -> list[int]:
    """Return each sequence's token count, asserting that its offsets are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10))
def test_unbounded_search_is_optimal(sizes):
    bins = pack(sizes, 30, steps_per_item=10**9)
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[index] for index in indices) <= 30 for indices in bins)
    assert lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_search_finds_perfect_packings_missed_by_best_fit():
    rng, n_improved = Random(5), 0
    for _ in range(40):
        pairs = [(rng.randint(25, 45), rng.randint(20, 35)) for _ in range(6)]
        sizes = [size for a, b in pairs for size in (a, b, 100 - a - b)]
        assert len(pack(sizes, 100, steps_per_item=10**9)) == 6
        assert len(pack(sizes, 100, steps_per_item=0)) == len(
            best_fit_decreasing(sizes, 100)
        )
        n_improved += len(best_fit_decreasing(sizes, 100)) > 6
    assert n_improved > 20


def test_default_budget_beats_best_fit_on_large_hard_instance():
    sizes = Random(6).choices(range(300, 900), k=3_000)
    assert len(pack(sizes, 2_048)) < 0.98 * len(best_fit_decreasing(sizes, 2_048))


def test_packing_round_trips_all_documents(spark, encode):
    rng = Random(7)
    rows = [(n, generate_text(rng, rng.randint(1, 40))) for n in range(200)]
    rows += [(200, None), (201, ""), (None, "no id"), (202, generate_text(rng, 20_000))]
    rows += [(203, "twice <|endoftext|>")] * 2 + [(204, " a" * 63), (205, " a" * 64)]
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    packed = pack_pieces(pieces, capacity=64, group_pieces=300)

    expected = [
        piece
        for n, text in rows
        for piece in split_into_chunks(n, [*encode(text), 0], 64)
    ]
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(expected)
    assert max(sequence_lengths(packed.collect())) == 64
    unpacked = [
        (doc_id, row.ids[4 * start : end and 4 * end])
        for row in build_sequences(packed).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        [(piece[0], piece[-1]) for piece in expected]
    )


def test_distributes_identical_pieces_and_preserves_columns(spark):
    pieces = with_conflicting_columns(spark.range(600).selectExpr("1 AS length"))
    packed = pack_pieces(pieces, capacity=1_000, group_pieces=100)
    assert max(sequence_lengths(packed.collect())) < 150
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(
        pieces.drop("offset")
    )


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PythonException, match="length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(length,)], "length bigint"), capacity=8
        ).collect()


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(pack_pieces(split_into_pieces(documents(spark, [])))).count()
        == 0
    )


def test_packing_plan_is_complete_and_near_optimal_on_sample_data(
    spark, sample_tables, encode
):
    plan = packing_plan(spark, sample_tables).collect()
    expected = [
        (*piece, crc32(token_bytes))
        for doc_id, text in read_sample_rows(
            sample_tables, "documents", "doc_id", "text"
        )
        for *piece, token_bytes in split_into_chunks(doc_id, [*encode(text), 0], 2_048)
    ]
    assert to_multiset([row[:5] for row in plan]) == to_multiset(expected)
    lengths = sequence_lengths(plan)
    assert max(lengths) <= 2_048 and len(lengths) <= sum(lengths) / 2_048 + 2
