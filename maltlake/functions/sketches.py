"""Fixed-size data sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers take at most 16 KB and give a standard error of about 0.8 percent.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )
