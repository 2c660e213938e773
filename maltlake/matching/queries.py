"""Matching and prediction queries over the directory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.matching.listings import group_by_shared_contacts, resolve_merges
from maltlake.matching.predictions import predict_states, predict_types
from maltlake.matching.states import match_official, suggest_spellings
from maltlake.operators.counts import count_by_cleaned
from maltlake.operators.reuse import store
from maltlake.sources.tables import read_table
from maltlake.sql import LATEST_CHANGES, STATE_SIZES, key_sql


def standardize_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each silver state key to an official state by name or code."""
    state_counts = count_by_cleaned(read_table(spark, sf_dir, "breweries"), ["state"])
    return match_official(state_counts, read_table(spark, sf_dir, "state_codes"))


OFFICIAL_STATES_SQL = f"""
SELECT state, row_count,
       CASE WHEN lower(state) = name_key THEN 'name' WHEN state_code IS NULL THEN 'none'
            ELSE 'code' END AS matched_by,
       state_code, state_name, country
FROM {STATE_SIZES}
LEFT JOIN (SELECT *, lower({key_sql("state_name")}) AS name_key FROM state_codes)
       ON lower(state) IN (name_key, lower(state_code))
QUALIFY row_number() OVER (PARTITION BY state ORDER BY matched_by = 'code', state_code) = 1"""


def suggest_state_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a frequent state key as the correction for each rare, likely misspelled one."""
    state_counts = count_by_cleaned(read_table(spark, sf_dir, "breweries"), ["state"])
    return suggest_spellings(store(state_counts))


def resolve_merged_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each merged listing to its final id, following merges transitively."""
    return resolve_merges(read_table(spark, sf_dir, "brewery_changes"))


FINAL_IDS_SQL = f"""
WITH RECURSIVE merges AS (
    SELECT id, merged_into FROM {LATEST_CHANGES} WHERE op = 'delete' AND merged_into IS NOT NULL
), ends AS (
    SELECT id, merged_into AS final_id, 1::BIGINT AS hops FROM merges
    WHERE merged_into NOT IN (SELECT id FROM merges)
    UNION ALL
    SELECT merges.id, final_id, hops + 1 FROM merges JOIN ends ON merged_into = ends.id
)
SELECT id, final_id, hops, hops IS NULL AS looped FROM merges LEFT JOIN ends USING (id)"""


def linked_listing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group listings that share a phone number or website, directly or transitively."""
    return group_by_shared_contacts(read_table(spark, sf_dir, "breweries"))


def predict_missing_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a type for every listing from its name and tags."""
    listings = read_table(spark, sf_dir, "breweries")
    predictions = predict_types(listings, read_table(spark, sf_dir, "brewery_types"))
    return predictions.rows.withColumnRenamed("predicted", "predicted_type")


def predict_missing_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a state for every listing from its other address fields."""
    listings = read_table(spark, sf_dir, "breweries")
    predictions = predict_states(listings, read_table(spark, sf_dir, "state_codes"))
    return predictions.rows.withColumnRenamed("predicted", "predicted_state").drop(
        "confidence"
    )
