"""Conform records from legacy and current source schemas into one typed table.

Coordinates were originally strings in ``latitude`` and ``longitude``, then numbers, and are now
nested in a ``geo`` object. A malformed field becomes null without affecting the other fields.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.json_text import (
    integer_value,
    is_integer_text,
    parse_object,
    extract_raw_text,
)
from maltlake.operators.reuse import with_column_once
from maltlake.session import settings
from maltlake.sinks.tables import publish_table
from maltlake.sinks.writers import observed

log = logging.getLogger(__name__)

_RECORD_SCHEMA = (
    "id variant, postal_code variant, geo variant, latitude variant, longitude variant, "
    "updated_at string, tags variant"
)
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def publish_conformed(lines: DataFrame, target_path: str) -> int:
    """Overwrite ``target_path`` with the conformed records and return the skipped line count."""
    payload = F.col("payload")
    record = F.col("record")
    parsed, observation = observed(
        with_column_once(lines, "record", parse_object(payload, _RECORD_SCHEMA)),
        skipped=F.count_if(record.isNull()),
    )
    coords = F.coalesce(
        record["geo"].try_cast("struct<lat variant, lon variant>"),
        F.struct(record["latitude"].alias("lat"), record["longitude"].alias("lon")),
    )
    conformed = parsed.where(record.isNotNull()).select(
        "line_id",
        integer_value(record["id"]).alias("id"),
        _parse_postal_code(record["postal_code"], payload).alias("postal_code"),
        _parse_coordinate(coords["lat"]).alias("lat"),
        _parse_coordinate(coords["lon"]).alias("lon"),
        _parse_timestamp(record["updated_at"]).alias("updated_at"),
        F.array_size(record["tags"].try_cast("array<variant>")).alias("tag_count"),
    )
    with settings(lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": True}):
        publish_table(conformed, target_path)
    stats = observation.get
    log.info(
        "Skipped %d of %d lines, which are not JSON objects",
        stats["skipped"],
        stats["rows"],
    )
    return stats["skipped"]


def _parse_postal_code(value: Column, payload: Column) -> Column:
    """Return a string or integer postal code as a string.

    Only the raw JSON text distinguishes an integer too large for BIGINT from a number like 1.0.
    """
    value_type = F.schema_of_variant(value)
    raw_text = extract_raw_text(payload, "postal_code")
    return F.when(value_type.isin("STRING", "BIGINT"), value.cast("string")).when(
        _is_number(value_type) & is_integer_text(raw_text), raw_text
    )


def _parse_coordinate(value: Column) -> Column:
    value_type = F.schema_of_variant(value)
    text = value.cast("string")
    return F.when(_is_number(value_type), value.cast("double")).when(
        text.rlike(_DECIMAL_PATTERN), text.cast("double")
    )


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def _is_number(value_type: Column) -> Column:
    return value_type.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
