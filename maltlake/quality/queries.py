"""Data profiling, quality rule and partition check queries over the tables in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.reuse import measure_and_store
from maltlake.plans.gold import count_raw_rows
from maltlake.plans.lake import BREWERIES
from maltlake.plans.silver import curate
from maltlake.quality.learned import apply_rules, learn_rules, compute_snapshot_metrics
from maltlake.quality.partitions import (
    check_partition_name_lengths,
    find_key_collisions,
    compute_key_skew,
)
from maltlake.quality.profiles import (
    draw_audit_sample,
    compute_completeness,
    estimate_frequent_values,
    profile_text,
)
from maltlake.quality.rules import check_daily_totals, check_listings
from maltlake.sources.tables import read_table
from maltlake.sql import (
    SILVER,
    STATE_SIZES,
    non_blank_sql,
    gold_sql,
    key_bytes_sql,
    key_sql,
)

_PARTITION_CANDIDATES = ("state", "city", "country")
_SCORED_FIELDS = ("name", "brewery_type", "street", "city", "phone", "website_url")


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each text column: null, blank and distinct counts, length range and mode."""
    return profile_text(read_table(spark, sf_dir, "breweries"))


COLUMN_PROFILES_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (id, geo, tags, updated_at) FROM breweries)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS row_count, sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(value IS NULL OR {non_blank_sql("value")}, 0, n))::BIGINT AS blank_count,
       count(value) AS distinct_count, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM counts GROUP BY column_name"""


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hot keys: values that occur in at least 0.5% of rows and would skew a group-by."""
    listings = read_table(spark, sf_dir, "breweries")
    return estimate_frequent_values(
        listings, ["state", "city", "postal_code", "website_url"]
    )


def check_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each quality rule's failed row count and pass/fail status for the raw snapshot."""
    return check_listings(
        read_table(spark, sf_dir, "breweries"),
        read_table(spark, sf_dir, "brewery_types"),
        read_table(spark, sf_dir, "state_codes"),
    )


RULE_OUTCOMES_SQL = f"""
WITH tested AS (
    SELECT id, count(*) OVER (PARTITION BY id) = 1 AS id_unique,
           {non_blank_sql("name")} AS name_filled,
           brewery_type IN (SELECT brewery_type FROM brewery_types) AS type_listed,
           state IN (SELECT state_name FROM state_codes) AS state_listed,
           (geo.lat IS NULL AND geo.lon IS NULL)
           OR (abs(geo.lat) <= 90 AND abs(geo.lon) <= 180) AS geo_valid
    FROM breweries
)
SELECT rule_name, count(*) AS row_count, count(*) FILTER (holds IS NOT true) AS failed_rows,
       min(id) FILTER (holds IS NOT true) AS example_id, failed_rows * 20 <= row_count AS passed
FROM tested UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY rule_name"""


def quality_score_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the completeness of each state's listings from 0 to 1."""
    return compute_completeness(
        curate(read_table(spark, sf_dir, "breweries")), "state", _SCORED_FIELDS
    )


STATE_COMPLETENESS_SQL = f"""
SELECT state, count(*) AS row_count, count(*) FILTER (filled = 6) AS complete_rows,
       sum(filled) / (6 * count(*)) AS score
FROM (SELECT state, {" + ".join(f"{non_blank_sql(name)}::INT" for name in _SCORED_FIELDS)} AS filled
      FROM {SILVER})
GROUP BY state"""


def audit_sample_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to 20 listings per state for manual review, deterministically by id."""
    return draw_audit_sample(
        curate(read_table(spark, sf_dir, "breweries")), "state", size=20
    )


AUDIT_SAMPLE_SQL = f"""
SELECT state, id,
       (row_number() OVER (PARTITION BY state ORDER BY sha256(id::VARCHAR)))::INT AS pick,
       greatest(count(*) OVER (PARTITION BY state) / 20, 1) AS weight
FROM (SELECT DISTINCT state, id FROM {SILVER}) QUALIFY pick <= 20"""


def gold_publish_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each daily gold summary is publishable and close to the prior week's median."""
    history = count_raw_rows(
        read_table(spark, sf_dir, "brewery_snapshots"), by=["snapshot_date"]
    )
    return check_daily_totals(history, BREWERIES.measure)


DAILY_TOTAL_CHECKS_SQL = f"""
WITH days AS (
    SELECT check_date, count(state) AS group_count, coalesce(sum(brewery_count), 0)::BIGINT AS total
    FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date),
                                        INTERVAL 1 DAY))::DATE
          AS check_date FROM brewery_snapshots)
    LEFT JOIN {gold_sql("brewery_snapshots", "snapshot_date")} ON snapshot_date = check_date
    GROUP BY check_date
)
SELECT *, total * 10 BETWEEN baseline * 8 AND baseline * 12 AS reasonable
FROM (SELECT *, group_count > 0 AND total > 0 AS passed,
             (SELECT median(total) FROM days
              WHERE total > 0 AND d.check_date - check_date BETWEEN 1 AND 7) AS baseline
      FROM days d)"""


def suggest_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn metric ranges from earlier snapshots and validate the latest snapshot against them."""
    snapshot_date = F.col("snapshot_date")
    metrics, stats = measure_and_store(
        compute_snapshot_metrics(read_table(spark, sf_dir, "brewery_snapshots")),
        newest=F.max(snapshot_date),
    )
    rules = learn_rules(metrics.where(snapshot_date < stats["newest"]))
    return apply_rules(rules, metrics.where(snapshot_date == stats["newest"]))


def partition_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find state partitions that merge multiple spellings or differ from another only in case."""
    return find_key_collisions(read_table(spark, sf_dir, "breweries"), "state")


KEY_COLLISIONS_SQL = f"""
SELECT state, count(*) AS row_count, count(DISTINCT [raw]) AS spellings,
       count(*) FILTER (raw IS DISTINCT FROM state) AS altered_rows,
       count(*) OVER (PARTITION BY lower(state)) - 1 AS case_twins
FROM (SELECT state AS raw, {key_sql("state")} AS state FROM breweries)
GROUP BY state QUALIFY spellings > 1 OR case_twins > 0"""


def partition_name_preflight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check state, city and country partition directory names against the length limit."""
    return check_partition_name_lengths(
        read_table(spark, sf_dir, "breweries"), _PARTITION_CANDIDATES
    )


FOLDER_NAME_LENGTHS_SQL = f"""
SELECT *, (strlen(column_name) + 1 + {key_bytes_sql("partition_key")})::INT AS folder_bytes,
       folder_bytes <= 255 AS fits
FROM (SELECT column_name, {key_sql("value")} AS partition_key, count(*) AS row_count
      FROM breweries UNPIVOT INCLUDE NULLS (value FOR column_name IN (state, city, country))
      GROUP BY ALL)"""


def partition_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data skew across the silver table's state partitions."""
    return compute_key_skew(read_table(spark, sf_dir, "breweries"), "state")


STATE_SKEW_SQL = f"""
SELECT *, row_number() OVER by_size AS size_rank, row_count / sum(row_count) OVER () AS share,
       sum(row_count) OVER by_size / sum(row_count) OVER () AS running_share,
       row_count / median(row_count) OVER () AS times_median
FROM {STATE_SIZES} WINDOW by_size AS (ORDER BY row_count DESC, state)"""
