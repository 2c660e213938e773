"""Fuzzy join on Levenshtein distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.operators.reuse import with_column_once


def fuzzy_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct pairs of rows within ``max_distance`` edits, with their ``distance``.

    Uses symmetric deletion: matching strings become equal after deleting at most that many code
    points from each. Joining on these deletion variants therefore finds every match while comparing
    only similar strings. A string of n code points has about n ** max_distance variants, so this
    suits short values such as keys and names. The two DataFrames must not share column names.
    """
    candidates = _explode_deletion_hashes(left, left_col, max_distance).join(
        _explode_deletion_hashes(right, right_col, max_distance), "_form"
    )
    distance = F.levenshtein(left_col, right_col, max_distance)
    scored = with_column_once(candidates.drop("_form").distinct(), "distance", distance)
    return scored.where(F.col("distance") >= 0)


def _explode_deletion_hashes(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Explode each row into hashes of its variants with up to ``max_deletions`` code points removed."""
    variant, start_pos = F.col("_form"), F.col("_cut")
    df = df.withColumns({"_form": F.col(text_col), "_cut": F.lit(1)})
    for _ in range(max_deletions):
        # Delete from left to right; the position past the end is a no-op.
        df = df.withColumn(
            "_place", F.explode(F.sequence(start_pos, F.length(variant) + 1))
        )
        pos = F.col("_place")
        # Any deletion in a run of equal code points gives the same variant, so keep only the first.
        starts_run = F.substring(variant, pos, 1) != F.substring(variant, pos - 1, 1)
        df = df.where((pos == start_pos) | starts_run)
        df = df.withColumns(
            {"_form": F.overlay(variant, F.lit(""), pos, 1), "_cut": pos}
        )
    return df.withColumn("_form", F.xxhash64(variant)).drop("_cut", "_place")
