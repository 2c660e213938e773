"""Helpers for Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse the result throughout ``body``.

    Spark does not apply common subexpression elimination inside higher-order functions.
    """
    return F.transform(F.array(value), body)[0]


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two from 1 to the first one that exceeds ``limit``."""
    exponents = F.sequence(F.lit(0), F.ceil(F.log2(limit + 1)).cast("int"))
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def running_sums(numbers: Column) -> Column:
    """Return the prefix sums of an integer array in O(n log n) time.

    A fold that appended one sum at a time would copy the array for each element.
    """

    def add_shifted(sums: Column, offset: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset)))

    return let(
        numbers,
        lambda initial: F.aggregate(
            powers_of_two(F.size(initial)), initial, add_shifted
        ),
    )
