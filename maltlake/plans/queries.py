"""Run the layer jobs on the ``sf_dir`` tables in a scratch lake and return their stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.calendar import get_latest_dates
from maltlake.plans.bronze import SCAN_ORIGIN, ingest_scans, unpack_arrays
from maltlake.plans.gold import build_gold, read_gold
from maltlake.plans.lake import Dimensions, Lake
from maltlake.plans.quarantine import ACCEPTED, curate_lines
from maltlake.plans.refresh import (
    rebuild,
    create_scan_source,
    refresh,
    refresh_to_latest_snapshot,
    reprocess,
    create_snapshot_source,
)
from maltlake.plans.silver import build_silver, publish_silver
from maltlake.sinks.tables import publish_json_rows
from maltlake.sources.json_files import read_fields, read_payloads
from maltlake.sources.records import LISTING_FIELDS, with_fields
from maltlake.sources.tables import (
    read_in_file_order,
    read_partitioned,
    read_table,
    table_path,
)
from maltlake.sql import (
    FILE_RECORDS,
    GOLD,
    LINE_RECORDS,
    SCAN_REPLAY_CTE,
    SILVER,
    curated_sql,
    fields_sql,
    gold_sql,
    key_bytes_sql,
    key_sql,
)

_BY_COUNTRY = Dimensions(location="country", measure="listing_count")


def ingest_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every completed scan in the response log and return the bronze records."""
    bronze = Lake.scratch(spark).bronze
    ingest_scans(read_table(spark, sf_dir, "api_responses"), bronze)
    return read_fields(spark, bronze, SCAN_ORIGIN)


LANDED_RECORDS_SQL = f"""{SCAN_REPLAY_CTE}
SELECT scan_id, page, pos, {fields_sql(*LISTING_FIELDS)} FROM landed"""


def bronze_arrays_to_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the bronze JSON array files to JSON Lines and return their records."""
    bronze = Lake.scratch(spark).bronze
    unpack_arrays(read_table(spark, sf_dir, "bronze_files"), bronze)
    records = with_fields(read_payloads(spark, bronze, "file_id bigint, pos int"))
    field_count = F.size(F.array_distinct(F.json_object_keys("payload"))).alias(
        "field_count"
    )
    return records.select("file_id", "pos", field_count, "id", *LISTING_FIELDS)


UNPACKED_RECORDS_SQL = f"""
SELECT file_id, pos, len(list_distinct(json_keys(record)))::INT AS field_count,
       {fields_sql(*LISTING_FIELDS)}
FROM {FILE_RECORDS}"""


def bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver from the snapshot's bronze JSON and return it with nested columns flattened."""
    lake = Lake.scratch(spark)
    listings = read_table(spark, sf_dir, "breweries")
    publish_json_rows(listings, lake.bronze)
    build_silver(spark, lake.bronze, lake.silver, schema=listings.schema)
    return read_partitioned(spark, lake.silver, listings.schema).select(
        *(
            "id",
            "name",
            "brewery_type",
            "street",
            "address_2",
            "city",
            "state",
            "postal_code",
        ),
        *("country", "phone", "website_url", "geo.lat", "geo.lon"),
        F.array_size("tags").alias("tag_count"),
        "updated_at",
    )


FLAT_SILVER_SQL = f"""
SELECT * EXCLUDE (geo, tags, updated_at), geo.lat AS lat, geo.lon AS lon,
       len(tags)::INT AS tag_count, updated_at
FROM {SILVER}"""


def silver_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from the stored silver table and return each row with its position in the file."""
    lake = Lake.scratch(spark)
    row_count = publish_silver(read_table(spark, sf_dir, "breweries"), lake.silver)
    build_gold(spark, lake.silver, lake.gold, expected_rows=row_count)
    return read_in_file_order(spark, lake.gold)


RANKED_GOLD_SQL = f"""
SELECT *, row_number() OVER (ORDER BY brewery_count DESC, brewery_type, state) - 1 AS pos
FROM {GOLD}"""


def full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily job on the recorded scans and return the gold counts."""
    lake = Lake.scratch(spark)
    refresh(spark, lake, create_scan_source(read_table(spark, sf_dir, "api_responses")))
    return read_gold(spark, lake.gold)


GOLD_FROM_SCANS_SQL = f"""{SCAN_REPLAY_CTE}
SELECT * FROM {gold_sql(f"(SELECT {fields_sql('brewery_type', 'state')} FROM landed)")}"""


def reprocess_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the scans into bronze, rebuild silver and gold from it, and return the gold counts."""
    lake = Lake.scratch(spark)
    create_scan_source(read_table(spark, sf_dir, "api_responses")).land(lake.bronze)
    reprocess(spark, lake)
    return read_gold(spark, lake.gold)


def rebuild_from_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver and gold from the bronze JSON array files and return the gold counts."""
    lake = Lake.scratch(spark)
    rebuild(spark, table_path(sf_dir, "bronze_files"), lake, packed=True)
    return read_gold(spark, lake.gold)


GOLD_FROM_FILES_SQL = f"""
SELECT * FROM {gold_sql(f"(SELECT {fields_sql('brewery_type', 'state')} FROM {FILE_RECORDS})")}"""


def daily_snapshot_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the previous snapshot, overwrite it with the latest one, and return the gold counts."""
    lake = Lake.scratch(spark)
    snapshots = read_table(spark, sf_dir, "brewery_snapshots")
    for prev_date in get_latest_dates(snapshots, "snapshot_date", 2)[1:]:
        refresh(
            spark,
            lake,
            create_snapshot_source(
                snapshots.where(F.col("snapshot_date") == prev_date)
            ),
        )
    latest_date = refresh_to_latest_snapshot(snapshots, lake)
    return read_gold(spark, lake.gold).select(
        F.lit(latest_date).alias("snapshot_date"), "*"
    )


GOLD_FROM_LATEST_SNAPSHOT_SQL = f"""
SELECT * FROM {gold_sql("brewery_snapshots", "snapshot_date")}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)"""


def quarantine_bronze_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route bronze lines to silver or quarantine, then read each back with its ``outcome``."""
    lake = Lake.scratch(spark)
    lines = read_table(spark, sf_dir, "bronze_lines")
    counts = curate_lines(lines, lake.silver, lake.quarantine)
    result_df = spark.read.parquet(lake.quarantine).withColumnRenamed(
        "reason", "outcome"
    )
    if counts[ACCEPTED]:
        silver_df = read_partitioned(
            spark, lake.silver, result_df.drop("outcome").schema
        )
        result_df = result_df.unionByName(
            silver_df.withColumn("outcome", F.lit(ACCEPTED))
        )
    return result_df.select("line_id", "outcome", "id", "name", "brewery_type", "state")


LINE_OUTCOMES_SQL = f"""
WITH parsed AS (
    SELECT line_id, {fields_sql("name", "brewery_type", "state")} FROM {LINE_RECORDS}
)
SELECT line_id,
       CASE WHEN state IS NULL THEN 'malformed'
            WHEN {key_bytes_sql("state")} > 249 THEN 'long_state' ELSE 'silver' END AS outcome,
       id, name, brewery_type, state
FROM bronze_lines LEFT JOIN {curated_sql("parsed")} USING (line_id)"""


def silver_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and return silver partitioned by country, inferring the schema from bronze JSON."""
    lake = Lake.scratch(spark)
    publish_json_rows(read_table(spark, sf_dir, "breweries"), lake.bronze)
    build_silver(spark, lake.bronze, lake.silver, dimensions=_BY_COUNTRY)
    silver_df = read_partitioned(spark, lake.silver)
    return silver_df.select(
        "id", "name", "brewery_type", "state", "postal_code", "country"
    )


SILVER_BY_COUNTRY_SQL = f"""
SELECT id, name, brewery_type, state, postal_code, {key_sql("country")} AS country FROM breweries"""


def types_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from country-partitioned silver and return listing counts by type and country."""
    lake = Lake.scratch(spark)
    publish_silver(read_table(spark, sf_dir, "breweries"), lake.silver, _BY_COUNTRY)
    build_gold(spark, lake.silver, lake.gold, _BY_COUNTRY)
    return read_gold(spark, lake.gold, _BY_COUNTRY)


def _types_by_country_sql(relation: str) -> str:
    return f"""SELECT coalesce(brewery_type, 'unknown') AS brewery_type,
               {key_sql("country")} AS country, count(*) AS listing_count
               FROM {relation} GROUP BY ALL"""


TYPES_BY_COUNTRY_SQL = _types_by_country_sql("breweries")


def refresh_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full daily job with type and country as dimensions and return the gold counts."""
    lake = Lake.scratch(spark)
    responses = read_table(spark, sf_dir, "api_responses")
    refresh(spark, lake, create_scan_source(responses), dimensions=_BY_COUNTRY)
    return read_gold(spark, lake.gold, _BY_COUNTRY)


SCANNED_TYPES_BY_COUNTRY_SQL = f"""{SCAN_REPLAY_CTE}
{_types_by_country_sql(f"(SELECT {fields_sql('brewery_type', 'country')} FROM landed)")}"""
