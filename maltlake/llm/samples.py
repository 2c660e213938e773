"""Size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by row hash, independent of partitioning and row order.

    With a plain top-k, every task would send its own k rows to a single partition. Filtering on a
    hash threshold first limits the shuffle to about twice ``max_rows`` rows.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1) / 2.0**63
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return df.where(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
