"""Shared parts of the DuckDB statements that stand beside the queries.

Those statements say what a query returns without using any of its code, and the tests compare the
two. No job runs them.
"""

from __future__ import annotations


def key_sql(value: str) -> str:
    """The partition key of a text."""
    safe = rf"""regexp_replace({value}, '[/\\:*?"<>|]', '_', 'g')"""
    visible = rf"regexp_replace({safe}, '[\x00-\x1f\x7f]', '', 'g')"
    single = f"regexp_replace({visible}, '_+', '_', 'g')"
    stripped = rf"regexp_replace({single}, '^[\p{{Z}}\x85]+|[\p{{Z}}\x85]+\z', '', 'g')"
    return f"coalesce(nullif(substring({stripped}, 1, 255), ''), 'Unknown')"


def key_bytes_sql(key: str) -> str:
    """The bytes that a partition key takes in a folder name."""
    return rf"(strlen({key}) + 2 * len(regexp_extract_all({key}, '[#%''=\[\]^{{]')))"


def non_blank_sql(text: str) -> str:
    """Whether a text holds more than white space."""
    return rf"coalesce(regexp_matches({text}, '[^\p{{Z}}\x09-\x0d\x85]'), false)"


def json_sql(text: str) -> str:
    """A text as JSON, or null if it is not valid."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def records_sql(text: str) -> str:
    """The elements of a JSON array of objects as a list, or null for any other text."""
    value = json_sql(text)
    others = f"list_filter(json_type({value}, '$[*]'), lambda kind: kind <> 'OBJECT')"
    return f"""CASE WHEN json_type({value}) = 'ARRAY' AND len({others}) = 0
               THEN json_extract({value}, '$[*]') END"""


def fields_sql(*names: str) -> str:
    """The id and the named text fields of the JSON object in the column ``record``."""
    record_id = """CASE WHEN json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(record ->> 'id' AS BIGINT) END AS id"""
    return ", ".join([record_id, *(f"record ->> '{name}' AS {name}" for name in names)])


def curated_sql(rows: str) -> str:
    """The given rows with their state cleaned."""
    return f"(SELECT * REPLACE ({key_sql('state')} AS state) FROM {rows})"


def gold_sql(rows: str, *by: str) -> str:
    """The gold counts of uncleaned rows, optionally also by further columns."""
    return f"""(
        SELECT {"".join(f"{name}, " for name in by)}
               coalesce(brewery_type, 'unknown') AS brewery_type, state, count(*) AS brewery_count
        FROM {curated_sql(rows)} GROUP BY ALL)"""


SILVER = curated_sql("breweries")
GOLD = gold_sql("breweries")
STATE_SIZES = f"(SELECT state, count(*) AS row_count FROM {SILVER} GROUP BY state)"

LINE_RECORDS = f"""(
    SELECT * FROM (SELECT line_id, landed_at, {json_sql("payload")} AS record FROM bronze_lines)
    WHERE json_type(record) = 'OBJECT')"""

FILE_RECORDS = f"""(
    SELECT file_id, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS record
    FROM (SELECT file_id, {records_sql("content")} AS records FROM bronze_files))"""

LATEST_CHANGES = """(
    SELECT * FROM brewery_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1)"""

# Steps through each scan one response at a time. ``tried`` holds the responses that it asks for,
# and ``landed`` the records of the scans that complete.
SCAN_REPLAY_CTE = f"""
WITH RECURSIVE responses AS (
    SELECT scan_id, page, retry_after, {records_sql("body")} AS records,
           row_number() OVER (PARTITION BY scan_id, page ORDER BY attempt, response_id) AS try_no,
           CASE WHEN status IS NULL OR status IN (500, 502, 504)
                  OR (status IN (413, 429, 503) AND retry_after IS NOT NULL) THEN 'retry'
                WHEN status >= 400 THEN 'failure'
                WHEN len(records) > 0 THEN 'records'
                WHEN len(records) = 0 OR json({json_sql("body")})::VARCHAR = '{{}}' THEN 'end'
                ELSE 'failure' END AS effect
    FROM api_responses
), asked AS (
    SELECT DISTINCT scan_id, 1 AS page, 1 AS try_no, 0::BIGINT AS waited_ms FROM api_responses
    UNION ALL
    SELECT scan_id,
           CASE effect WHEN 'records' THEN page + 1 ELSE page END,
           CASE effect WHEN 'records' THEN 1 ELSE try_no + 1 END,
           CASE WHEN effect = 'records' THEN 0
                WHEN retry_after > 0 THEN retry_after::BIGINT * 1000
                ELSE [0, 600, 1200][try_no] END
    FROM asked JOIN responses USING (scan_id, page, try_no)
    WHERE effect = 'records' OR (effect = 'retry' AND try_no <= 3)
), tried AS (
    SELECT * FROM asked LEFT JOIN responses USING (scan_id, page, try_no)
), landed AS (
    SELECT scan_id, page, generate_subscripts(records, 1)::INT - 1 AS pos, unnest(records) AS record
    FROM tried
    WHERE effect = 'records' AND scan_id IN (SELECT scan_id FROM tried WHERE effect = 'end')
)"""
