"""Schema inference, validation and drift queries over the bronze files and lines."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.operators.reuse import store
from maltlake.plans.lake import BREWERIES
from maltlake.schemas.conform import publish_conformed
from maltlake.schemas.drift import count_field_types_by_day, detect_schema_versions
from maltlake.schemas.evolution import append_load, describe_fields
from maltlake.schemas.inference import infer_fields, validate_files
from maltlake.session import new_scratch_path
from maltlake.sinks.tables import publish_table
from maltlake.sources.tables import read_table
from maltlake.sql import FILE_RECORDS, LINE_RECORDS, fields_sql, records_sql

_LOAD_CUTOFFS = [datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22)]


def _members_sql(relation: str) -> str:
    return f"""(SELECT * EXCLUDE (record), unnest(json_keys(record)) AS field,
                       unnest(json_type(record, '$.*')) AS kind,
                       unnest(json_extract(record, '$.*'))::VARCHAR AS written FROM {relation})"""


def _field_types_sql(relation: str, group_keys: str) -> str:
    return f"""(
    SELECT *, CASE WHEN kinds = ['BOOLEAN'] THEN 'boolean' WHEN kinds = ['ARRAY'] THEN 'array'
                   WHEN kinds = ['OBJECT'] THEN 'struct'
                   WHEN kinds IS NULL THEN 'string'
                   WHEN NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'string'
                   WHEN has_fraction THEN 'double' WHEN has_wide THEN 'decimal'
                   ELSE 'long' END AS data_type
    FROM (SELECT {group_keys}, count(*) AS present, count(*) FILTER (kind <> 'NULL') AS filled,
                 list(DISTINCT kind) FILTER (kind <> 'NULL') AS kinds,
                 bool_or(regexp_matches(written, '[.eE]')) AS has_fraction,
                 bool_or(kind <> 'NULL' AND try_cast(written AS BIGINT) IS NULL) AS has_wide
          FROM {_members_sql(relation)} GROUP BY {group_keys}))"""


def infer_bronze_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a merged schema across all bronze files, with each field's non-null count."""
    return infer_fields(read_table(spark, sf_dir, "bronze_files"))


INFERRED_FIELDS_SQL = f"""
SELECT field, data_type, data_type IN ('array', 'struct') AS nested, present, filled
FROM {_field_types_sql(FILE_RECORDS, "field")}"""


def validate_bronze_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each bronze file is readable, is non-empty and has the columns gold requires."""
    return validate_files(read_table(spark, sf_dir, "bronze_files"), BREWERIES.keys)


FILE_VALIDATION_SQL = f"""
WITH files AS (
    SELECT file_id, len({records_sql("content")}) AS records, coalesce(names, []) AS names, nested
    FROM bronze_files LEFT JOIN (
        SELECT file_id, list(DISTINCT field) AS names,
               list_sort(list(DISTINCT field) FILTER (kind IN ('ARRAY', 'OBJECT'))) AS nested
        FROM {_members_sql(FILE_RECORDS)} GROUP BY file_id) USING (file_id)
)
SELECT file_id,
       CASE WHEN records IS NULL THEN 'unreadable' WHEN records = 0 THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict,
       records,
       CASE WHEN records >= 0 THEN coalesce(array_to_string(missing, ','), '')
            END AS missing_columns,
       CASE WHEN records >= 0 THEN coalesce(array_to_string(nested, ','), '') END AS nested_columns
FROM (SELECT *,
             list_filter(['brewery_type', 'state'], lambda c: NOT list_has(names, c)) AS missing
      FROM files)"""


def schema_drift_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily frequency of each (field, JSON type) pair, flagging its first appearance."""
    return count_field_types_by_day(read_table(spark, sf_dir, "bronze_lines"))


FIELD_TYPES_BY_DAY_SQL = f"""
WITH lines AS (
    SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_on, record,
           count(*) OVER (PARTITION BY landed_on) AS day_lines
    FROM {LINE_RECORDS}
), counts AS (
    SELECT landed_on, field,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           count(*) AS records, count(*) / max(day_lines) AS share
    FROM {_members_sql("lines")} GROUP BY ALL
)
SELECT *, landed_on = min(landed_on) OVER (PARTITION BY field, json_type) AS is_new FROM counts"""


def schema_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the schema version history, numbered in order of first arrival."""
    versions = detect_schema_versions(read_table(spark, sf_dir, "bronze_lines"))
    return publish_table(versions, new_scratch_path(spark, "layouts"))


SCHEMA_VERSIONS_SQL = f"""
WITH layouts AS (
    SELECT list_sort(list_distinct(json_keys(record))) AS names, count(*) AS records,
           min((landed_at, line_id)) AS first_line, min(landed_at) AS first_seen,
           max(landed_at) AS last_seen
    FROM {LINE_RECORDS} GROUP BY ALL
), compared AS (
    SELECT *, list_filter(names, lambda n: NOT list_contains(earlier, n)) AS gained,
           list_filter(earlier, lambda n: NOT list_contains(names, n)) AS lost
    FROM (SELECT *, lag(names, 1, []) OVER (ORDER BY first_line) AS earlier FROM layouts)
)
SELECT (row_number() OVER (ORDER BY first_line))::INT AS version,
       coalesce(array_to_string(names, ','), '') AS fields,
       coalesce(array_to_string(gained, ','), '') AS added,
       coalesce(array_to_string(lost, ','), '') AS removed, records, first_seen, last_seen
FROM compared"""


def conform_record_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform all bronze record versions to one typed schema and return the published table."""
    target_path = new_scratch_path(spark, "conformed")
    publish_conformed(read_table(spark, sf_dir, "bronze_lines"), target_path)
    return spark.read.parquet(target_path)


def _coordinate_sql(value: str) -> str:
    return rf"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match({value} ->> '$', '-?\d+(\.\d+)?')
                     THEN ({value} ->> '$')::DOUBLE END"""


CONFORMED_RECORDS_SQL = rf"""
SELECT line_id, {fields_sql()},
       CASE WHEN json_type(record, '$.postal_code') = 'VARCHAR'
              OR regexp_full_match(record ->> 'postal_code', '-?\d+')
            THEN record ->> 'postal_code' END AS postal_code,
       {_coordinate_sql("north")} AS lat, {_coordinate_sql("east")} AS lon,
       CASE WHEN regexp_full_match(record ->> 'updated_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(record ->> 'updated_at', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC'
            END AS updated_at,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY'
            THEN json_array_length(record, '$.tags')::INT END AS tag_count
FROM (SELECT *, json_type(record, '$.geo') = 'OBJECT' AS has_geo,
             json_extract(record, if(has_geo, '$.geo.lat', '$.latitude')) AS north,
             json_extract(record, if(has_geo, '$.geo.lon', '$.longitude')) AS east
      FROM {LINE_RECORDS})"""


def append_with_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the bronze lines in four weekly loads and return field statistics after each load."""
    lines = read_table(spark, sf_dir, "bronze_lines")
    table = new_scratch_path(spark, "records")
    week = 1 + sum(
        (F.col("landed_at") >= cutoff).cast("int") for cutoff in _LOAD_CUTOFFS
    )
    schema_snapshots = []
    for load_no in range(1, len(_LOAD_CUTOFFS) + 2):
        report = append_load(lines.where(week == load_no), table, load_no)
        field_stats = describe_fields(spark, table, report)
        schema_snapshots.append(
            store(field_stats.select(F.lit(load_no).alias("load_no"), "*"))
        )
    return reduce(DataFrame.union, schema_snapshots)


FIELDS_AFTER_EACH_LOAD_SQL = f"""
WITH loaded AS (
    SELECT load_no::INT AS load_no, record, count(*) OVER (PARTITION BY load_no) AS row_count
    FROM {LINE_RECORDS}, range(1, {len(_LOAD_CUTOFFS) + 2}) AS loads (load_no)
    WHERE coalesce(landed_at < {[str(cutoff) for cutoff in _LOAD_CUTOFFS]}[load_no]::TIMESTAMPTZ, true)
)
SELECT load_no, field, data_type,
       CASE lag(data_type, 1, '') OVER (PARTITION BY field ORDER BY load_no)
            WHEN '' THEN 'added' WHEN data_type THEN 'kept' ELSE 'retyped' END AS change_kind,
       row_count, filled
FROM {_field_types_sql("loaded", "load_no, row_count, field")}"""
