"""Banded bit-parallel edit distance as a column expression.

Only diagonals within ``limit`` of the main diagonal can hold a distance of at most ``limit``. Each
column of that band is encoded as bit vectors, which a few bitwise operations advance by one
character. See
Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltlake.functions.arrays import let, powers_of_two

MAX_LIMIT = 30


def bounded_edit_distance(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(
            f"The band must fit 64 bits, so the limit is from 0 to {MAX_LIMIT}"
        )

    def stripped_distance(affix_lengths: Column) -> Column:
        char_arrays = F.array(
            *(_split_chars(strip_affixes(text, affix_lengths)) for text in (a, b))
        )
        return let(char_arrays, lambda pair: _banded_distance(pair[0], pair[1], limit))

    affix_lengths = common_affix_lengths(a, b, a, b, F.least(F.length(a), F.length(b)))
    return F.when(F.abs(F.length(a) - F.length(b)) > limit, limit + 1).otherwise(
        let(affix_lengths, stripped_distance)
    )


def common_affix_lengths(
    head_a: Column, head_b: Column, tail_a: Column, tail_b: Column, max_length: Column
) -> Column:
    """Return the lengths of the heads' common prefix and the tails' common suffix, as an array.

    The lengths sum to at most ``max_length``. Stripping common affixes preserves edit distance.
    """

    def with_suffix_length(prefix_length: Column) -> Column:
        return F.array(
            prefix_length,
            _common_affix_length(F.right, tail_a, tail_b, max_length - prefix_length),
        )

    return let(
        _common_affix_length(F.left, head_a, head_b, max_length), with_suffix_length
    )


def strip_affixes(text: Column, affix_lengths: Column) -> Column:
    """Strip the prefix and suffix measured by :func:`common_affix_lengths`."""
    return F.substring(
        text, affix_lengths[0] + 1, F.length(text) - affix_lengths[0] - affix_lengths[1]
    )


def _common_affix_length(
    affix_fn: Callable, a: Column, b: Column, max_length: Column
) -> Column:
    """Binary search for the length of the common prefix or suffix, as selected by ``affix_fn``."""

    def binary_search(bound: Column) -> Column:
        def extend(matched_length: Column, step: Column) -> Column:
            candidate = matched_length + step
            is_match = (candidate <= bound) & (
                affix_fn(a, candidate) == affix_fn(b, candidate)
            )
            return F.when(is_match, candidate).otherwise(matched_length)

        return F.aggregate(F.reverse(powers_of_two(bound)), F.lit(0), extend)

    return let(max_length, binary_search)


def _split_chars(text: Column) -> Column:
    return let(
        text, lambda value: F.when(value == "", F.array()).otherwise(F.split(value, ""))
    )


def _banded_distance(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Compute the banded edit distance by folding over ``column_chars``.

    After ``done`` characters, bit ``t`` represents row ``done - limit + t``. ``up`` and ``down``
    mark the rows with a vertical delta of +1 and -1. ``distance`` tracks the diagonal that ends in
    the last cell, along which it never decreases.
    """
    width = 2 * limit + 1
    band_mask = F.lit(2**width - 1).cast("bigint")
    target_diagonal = F.size(row_chars) - F.size(column_chars)

    def make_state(up: Column, down: Column, distance: Column, done: Column) -> Column:
        fields = {"up": up, "down": down, "distance": distance, "done": done}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def advance(state: Column, char: Column) -> Column:
        up, down = state["up"], state["down"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
            return carried.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = down.bitwiseOR(
                diagonal_zero.bitwiseOR(up).bitwiseXOR(band_mask)
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return make_state(
                up=diagonal_zero.bitwiseAND(up).bitwiseOR(
                    shifted.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                ),
                down=shifted.bitwiseAND(horizontal_pos),
                distance=state["distance"]
                + 1
                - F.getbit(diagonal_zero, target_diagonal + limit),
                done=state["done"] + 1,
            )

        match_mask = sum(
            F.when(
                F.get(row_chars, state["done"] + (bit - limit)) == char, 2**bit
            ).otherwise(0)
            for bit in range(width)
        )
        next_state = let(
            let(match_mask.cast("bigint"), compute_diagonal_zero), compute_next_state
        )
        return F.when(state["distance"] > limit, state).otherwise(next_state)

    above_first_row = F.lit(2**limit - 1).cast("bigint")
    initial = make_state(
        band_mask - above_first_row, above_first_row, F.abs(target_diagonal), F.lit(0)
    )
    return F.aggregate(column_chars, initial, advance, lambda state: state["distance"])
