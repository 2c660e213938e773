"""Analyst report queries over the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.plans.gold import count_raw_rows
from maltlake.plans.silver import curate
from maltlake.reports.gold import (
    MAIN_TYPES,
    roll_up_by_country,
    pivot_by_type,
    compute_type_shares,
    with_subtotals,
)
from maltlake.reports.listings import estimate_distinct, overcount, get_top_cities
from maltlake.sources.tables import read_table
from maltlake.sql import GOLD, SILVER, key_sql

_MATRIX_TYPES = (*MAIN_TYPES, "unknown")


def gold_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold counts with subtotals per state and per type, and a grand total."""
    return with_subtotals(count_raw_rows(read_table(spark, sf_dir, "breweries")))


SUBTOTALS_SQL = f"""
SELECT ['type_state', 'type', 'state', 'total'][grouping(g.brewery_type, g.state) + 1] AS grain,
       coalesce(g.brewery_type, 'ALL') AS brewery_type, coalesce(g.state, 'ALL') AS state,
       coalesce(sum(brewery_count), 0)::BIGINT AS brewery_count, count(*) AS group_count
FROM {GOLD} g GROUP BY CUBE (g.brewery_type, g.state)"""


def gold_type_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brewery type's share and rank per state, and its lift over the overall share."""
    return compute_type_shares(count_raw_rows(read_table(spark, sf_dir, "breweries")))


TYPE_SHARES_SQL = f"""
SELECT *, brewery_count / sum(brewery_count) OVER (PARTITION BY state) AS state_share,
       state_share / (sum(brewery_count) OVER (PARTITION BY brewery_type)
                      / sum(brewery_count) OVER ()) AS lift,
       (rank() OVER (PARTITION BY state ORDER BY brewery_count DESC))::INT AS type_rank
FROM {GOLD}"""


def gold_type_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the gold counts to one row per state and one column per main type."""
    return pivot_by_type(count_raw_rows(read_table(spark, sf_dir, "breweries")))


TYPE_MATRIX_SQL = f"""
SELECT state, {", ".join(f"count(*) FILTER (kind = '{t}') AS n_{t}" for t in _MATRIX_TYPES)},
       count(*) FILTER (kind NOT IN {_MATRIX_TYPES}) AS n_other, count(*) AS total
FROM (SELECT state, coalesce(brewery_type, 'unknown') AS kind FROM {SILVER}) GROUP BY state"""


def gold_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the gold counts by country from ``state_codes``, split by operating status."""
    return roll_up_by_country(
        count_raw_rows(read_table(spark, sf_dir, "breweries")),
        read_table(spark, sf_dir, "state_codes"),
        read_table(spark, sf_dir, "brewery_types"),
    )


COUNTRY_COUNTS_SQL = f"""
WITH official AS (
    SELECT {key_sql("state_name")} AS state, arg_min(country, state_code) AS official_country
    FROM state_codes GROUP BY ALL
)
SELECT coalesce(official_country, 'Unknown') AS country, count(DISTINCT state) AS state_count,
       count(*) AS brewery_count, count(*) FILTER (t.operating) AS operating,
       count(*) FILTER (NOT t.operating) AS not_operating,
       count(*) FILTER (t.operating IS NULL) AS unlisted
FROM {SILVER} LEFT JOIN official USING (state) LEFT JOIN brewery_types t USING (brewery_type)
GROUP BY ALL"""


def gold_overcount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much each gold count is inflated by records ingested more than once."""
    return overcount(curate(read_table(spark, sf_dir, "breweries")))


OVERCOUNT_SQL = f"""
WITH listings AS (
    SELECT id, coalesce(brewery_type, 'unknown') AS brewery_type, state FROM {SILVER}),
shared AS (SELECT id FROM listings GROUP BY id HAVING count(DISTINCT (brewery_type, state)) > 1)
SELECT brewery_type, state, count(*) AS brewery_count, count(DISTINCT l.id) AS distinct_ids,
       brewery_count - distinct_ids AS overcount, count(DISTINCT s.id) AS shared_ids
FROM listings l LEFT JOIN shared s ON s.id = l.id GROUP BY brewery_type, state"""


def top_cities_per_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three cities per state by brewery count."""
    return get_top_cities(curate(read_table(spark, sf_dir, "breweries")))


TOP_CITIES_SQL = f"""
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city))::INT AS place,
       city, count(*) AS brewery_count
FROM (SELECT state, {key_sql("city")} AS city FROM {SILVER})
WHERE city <> 'Unknown' GROUP BY state, city QUALIFY place <= 3"""


def approx_distinct_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct listings and cities per state using fixed-memory HyperLogLog sketches."""
    listings = curate(read_table(spark, sf_dir, "breweries"))
    return estimate_distinct(listings, "state", approx_ids="id", approx_cities="city")
