"""Explode JSON string columns into one row per record, and parse records into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.json_text import (
    count_records,
    extract_field_text,
    integer_value,
    parse_object,
    split_records,
)
from maltlake.operators.reuse import with_column_once

LISTING_FIELDS = ("name", "brewery_type", "city", "state")


def with_record_count(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``records``, the record count of each JSON array, or null if it cannot be parsed."""
    return with_column_once(df, "records", count_records(F.col(json_col)))


def explode_records(df: DataFrame, json_col: str, keep: Sequence[str]) -> DataFrame:
    """Return one row per record, with its zero-based ``pos`` and its JSON text as ``payload``.

    ``json_col`` must contain JSON arrays of objects that have already been validated.
    """
    return df.select(
        *keep, F.posexplode(split_records(F.col(json_col))).alias("pos", "payload")
    )


def build_record_schema(fields: Sequence[str]) -> str:
    """Return a DDL schema for the id and string ``fields``, in types that accept any JSON value."""
    return ", ".join(["id variant", *(f"`{name}` string" for name in fields)])


def with_fields(df: DataFrame, fields: Sequence[str] = LISTING_FIELDS) -> DataFrame:
    """Parse ``payload`` once, adding ``is_object``, the record's ``id`` and its string ``fields``.

    Missing fields are null, and non-string values are returned as JSON text. The id is null
    unless it is a JSON integer that fits in 64 bits. The id and fields are all null if the payload
    is not a valid JSON object.
    """
    payload = F.col("payload")
    record = F.col("_record")
    columns = {
        "is_object": record.isNotNull(),
        "id": integer_value(record["id"]),
        **{name: extract_field_text(record[name], payload, name) for name in fields},
    }
    parsed = with_column_once(
        df, "_record", parse_object(payload, build_record_schema(fields))
    )
    return parsed.withColumns(columns).drop("_record")


def build_envelope(lineage_cols: Sequence[str]) -> Column:
    """Build a bronze JSON line: the ``lineage_cols``, then the raw payload as ``record``."""
    header = F.btrim(F.to_json(F.struct(*lineage_cols)), F.lit("}"))
    return F.concat(header, F.lit(',"record":'), F.col("payload"), F.lit("}"))
