"""Match cleaned state keys, given as ``state, row_count``, to canonical states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.text import UNKNOWN_KEY, partition_key
from maltlake.operators.groups import top_per_group
from maltlake.operators.spelling import fuzzy_join

_OFFICIAL_COLUMNS = ("state_code", "state_name", "country")


def match_official(state_counts: DataFrame, official_states: DataFrame) -> DataFrame:
    """Match keys to official states case-insensitively, preferring names over codes."""
    spellings = F.array(partition_key(F.col("state_name")), F.col("state_code"))
    candidates = official_states.select(
        F.posexplode(spellings).alias("preference", "spelling"), *_OFFICIAL_COLUMNS
    ).withColumn("spelling", F.lower("spelling"))
    lookup = top_per_group(
        candidates, ["spelling"], ["preference", "state_code"], 1, "place"
    )
    matched_by = F.coalesce(F.get(F.lit(["name", "code"]), "preference"), F.lit("none"))
    return state_counts.join(
        lookup, F.lower("state") == F.col("spelling"), "left"
    ).select("state", "row_count", matched_by.alias("matched_by"), *_OFFICIAL_COLUMNS)


def suggest_spellings(
    state_counts: DataFrame,
    max_distance: int = 2,
    min_ratio: int = 10,
    min_length: int = 5,
) -> DataFrame:
    """Suggest the closest key by edit distance with at least ``min_ratio`` times as many rows.

    Keys shorter than ``min_length`` are excluded, since any two codes are only a few edits apart.
    """
    state = F.col("state")
    row_count = F.col("row_count")
    eligible = state_counts.where(
        (F.length(state) >= min_length) & (state != UNKNOWN_KEY)
    )
    observed = eligible.select(state, row_count, F.lower(state).alias("typed"))
    frequent = observed.where(row_count >= min_ratio).toDF(
        "suggestion", "suggestion_rows", "meant"
    )
    candidates = fuzzy_join(observed, "typed", frequent, "meant", max_distance).where(
        F.col("suggestion_rows") >= row_count * min_ratio
    )
    order_by = ["distance", F.desc("suggestion_rows"), "suggestion"]
    return top_per_group(candidates, ["state"], order_by, 1, "place").select(
        "state", "row_count", "suggestion", "suggestion_rows", "distance"
    )
