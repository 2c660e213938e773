"""Queries that apply defaults, counts and data quality checks to the brewery directory tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.checks import (
    build_column_report,
    nested_columns,
    build_row_count_report,
    build_totals_report,
)
from maltlake.operators.counts import (
    count_by,
    filter_groups_above,
    descending_sort_order,
    compute_summary_totals,
)
from maltlake.operators.defaults import ensure_columns, fill_empty, fill_nulls
from maltlake.session import new_scratch_path
from maltlake.sinks.writers import write_sorted_file
from maltlake.sources.tables import read_in_file_order, read_table

_NULL_LABELS = {"country": "Unknown", "state": "Unknown", "brewery_type": "unknown"}
_LISTING_TABLES = ("breweries", "brewery_changes", "brewery_snapshots")


def fill_missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings with defaults for null states and types, empty cities and missing columns."""
    return (
        read_table(spark, sf_dir, "breweries")
        .transform(ensure_columns, {"district": "Unknown", "country": "Unknown"})
        .transform(fill_nulls, {"state": "Unknown", "brewery_type": "unknown"})
        .transform(fill_empty, {"city": "Unknown"})
        .select("id", "state", "brewery_type", "city", "district", "country")
    )


LISTINGS_WITH_DEFAULTS_SQL = """
SELECT id, coalesce(state, 'Unknown') AS state, coalesce(brewery_type, 'unknown') AS brewery_type,
       coalesce(nullif(city, ''), 'Unknown') AS city, 'Unknown' AS district, country
FROM breweries"""


def count_groups_over_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listings by raw country, state and type, keeping groups with more than five."""
    listings = read_table(spark, sf_dir, "breweries")
    counts = count_by(listings, list(_NULL_LABELS), "listing_count", _NULL_LABELS)
    return filter_groups_above(counts, "listing_count", 5)


LARGE_GROUPS_SQL = """
SELECT coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state,
       coalesce(brewery_type, 'unknown') AS brewery_type, count(*) AS listing_count
FROM breweries GROUP BY ALL HAVING count(*) > 5"""


def snapshots_with_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the missing ``country`` column to the snapshots, leaving ``state`` unchanged."""
    snapshots = read_table(spark, sf_dir, "brewery_snapshots")
    return ensure_columns(snapshots, {"state": "Unknown", "country": "Unknown"})


SNAPSHOTS_WITH_COUNTRY_SQL = "SELECT *, 'Unknown' AS country FROM brewery_snapshots"


def snapshots_with_states_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null states in the snapshots, leaving empty states and other columns unchanged."""
    return fill_nulls(
        read_table(spark, sf_dir, "brewery_snapshots"), {"state": "Unknown"}
    )


STATES_FILLED_SQL = (
    "SELECT * REPLACE (coalesce(state, 'Unknown') AS state) FROM brewery_snapshots"
)


def snapshots_without_empty_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null and empty states in the snapshots."""
    return fill_empty(
        read_table(spark, sf_dir, "brewery_snapshots"), {"state": "Unknown"}
    )


NO_EMPTY_STATES_SQL = """
SELECT * REPLACE (coalesce(nullif(state, ''), 'Unknown') AS state) FROM brewery_snapshots"""


def labelled_group_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's grouping keys, with nulls replaced by per-column defaults."""
    listings = read_table(spark, sf_dir, "breweries")
    return fill_nulls(listings.select("id", *_NULL_LABELS), _NULL_LABELS)


LABELLED_GROUP_KEYS_SQL = """
SELECT id, coalesce(country, 'Unknown') AS country, coalesce(state, 'Unknown') AS state,
       coalesce(brewery_type, 'unknown') AS brewery_type
FROM breweries"""


def deliveries_by_op(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count change feed rows by operation type, as ``deliveries``."""
    return count_by(read_table(spark, sf_dir, "brewery_changes"), ["op"], "deliveries")


DELIVERIES_BY_OP_SQL = (
    "SELECT op, count(*) AS deliveries FROM brewery_changes GROUP BY op"
)


def raw_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count listings by raw type and state, including nulls."""
    listings = read_table(spark, sf_dir, "breweries")
    return count_by(listings, ["brewery_type", "state"], "brewery_count")


RAW_COUNTS_SQL = (
    "SELECT brewery_type, state, count(*) AS brewery_count FROM breweries GROUP BY ALL"
)


def raw_counts_largest_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the raw counts descending, breaking ties by key, and add a zero-based position."""
    path = new_scratch_path(spark, "ranking")
    order_by = descending_sort_order("brewery_count", ["brewery_type", "state"])
    write_sorted_file(raw_counts(spark, sf_dir), path, order_by)
    return read_in_file_order(spark, path)


SORTED_RAW_COUNTS_SQL = f"""
SELECT *, row_number() OVER (
    ORDER BY brewery_count DESC, brewery_type NULLS FIRST, state NULLS FIRST) - 1 AS pos
FROM ({RAW_COUNTS_SQL})"""


def raw_count_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of raw groups and their grand total."""
    return compute_summary_totals(raw_counts(spark, sf_dir), "brewery_count")


RAW_COUNT_TOTALS_SQL = f"""
SELECT count(*) AS group_count, coalesce(sum(brewery_count), 0)::BIGINT AS total
FROM ({RAW_COUNTS_SQL})"""


def raw_count_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the raw counts are non-empty with a positive total, as publishing requires."""
    return build_totals_report(raw_counts(spark, sf_dir), "brewery_count")


RAW_COUNT_CHECK_SQL = f"""
SELECT *, group_count > 0 AND total > 0 AS passed FROM ({RAW_COUNT_TOTALS_SQL})"""


def repeated_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate ids in ``breweries`` with their row counts."""
    id_counts = count_by(read_table(spark, sf_dir, "breweries"), ["id"], "copies")
    return filter_groups_above(id_counts, "copies", 1)


DUPLICATE_IDS_SQL = (
    "SELECT id, count(*) AS copies FROM breweries GROUP BY id HAVING copies > 1"
)


def listing_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in ``breweries``."""
    return count_by(read_table(spark, sf_dir, "breweries"), [])


LISTING_COUNT_SQL = "SELECT count(*) AS row_count FROM breweries"


def non_empty_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each listing table's row count and whether it is non-empty."""
    reports = (
        build_row_count_report(read_table(spark, sf_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _LISTING_TABLES
    )
    return reduce(DataFrame.union, reports)


NON_EMPTY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {name}"
    for name in _LISTING_TABLES
)


def required_columns_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which grouping columns exist in the snapshots, with their non-null counts."""
    return build_column_report(
        read_table(spark, sf_dir, "brewery_snapshots"), list(_NULL_LABELS)
    )


REQUIRED_COLUMNS_SQL = """
SELECT 'country' AS column_name, false AS present, NULL::VARCHAR AS data_type, 0 AS filled_rows
UNION ALL SELECT 'state', true, 'string', count(state) FROM brewery_snapshots
UNION ALL SELECT 'brewery_type', true, 'string', count(brewery_type) FROM brewery_snapshots"""


def nested_columns_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the array, map and struct columns in ``breweries``, with their non-null counts."""
    listings = read_table(spark, sf_dir, "breweries")
    return build_column_report(listings, nested_columns(listings)).drop("present")


NESTED_COLUMNS_SQL = """
SELECT 'geo' AS column_name, 'struct<lat:double,lon:double>' AS data_type, count(geo) AS filled_rows
FROM breweries
UNION ALL SELECT 'tags', 'array<string>', count(tags) FROM breweries"""
