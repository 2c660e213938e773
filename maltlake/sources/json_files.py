"""Read raw JSON files into typed DataFrames."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from maltlake.errors import UnreadableJsonError
from maltlake.functions.json_text import extract_field_text, integer_value
from maltlake.functions.names import reserve_unique_name
from maltlake.operators.reuse import with_column_once
from maltlake.session import new_scratch_path, settings
from maltlake.sources.records import (
    LISTING_FIELDS,
    build_envelope,
    explode_records,
    build_record_schema,
    with_record_count,
)
from maltlake.sources.tables import read_parquet
from maltlake.storage import Storage

_INVALID_RECORD_ERROR = "A bronze line holds no readable record"
_INVALID_ARRAY_ERROR = "Not a whole JSON array of objects: "
_PARSE_FAILURES = (
    "MALFORMED_RECORD_IN_PARSING",
    "INVALID_JSON_RECORD_TYPE",
    _INVALID_RECORD_ERROR,
)


class JsonLayout(StrEnum):
    """Record layout of JSON files. Never inferred, because the wrong layout drops rows."""

    LINES = "lines"
    """One record per line."""
    ARRAYS = "arrays"
    """One array of records per file, which may span multiple lines."""
    ENVELOPES = "envelopes"
    """One envelope per line, with the payload under ``record`` alongside its source metadata."""


def read_json(
    spark: SparkSession,
    path: str,
    layout: JsonLayout = JsonLayout.LINES,
    schema: StructType | None = None,
    text_columns: Collection[str] = (),
) -> DataFrame:
    """Read one row per record. Malformed JSON fails the job and is never skipped.

    If ``schema`` is omitted, it is inferred from all records in an extra pass. ``text_columns``
    are then read as strings, so a key does not depend on the types in other records. Non-string
    values in a string column are returned as JSON text, as in streaming reads. For enveloped
    records, a field that differs from one of ``text_columns`` only in case is a separate field.
    """
    Storage(spark, path).require(path)
    with explaining_json_errors(path):
        if layout == JsonLayout.LINES:
            return _read_lines(spark, path, schema, text_columns)
        if layout == JsonLayout.ARRAYS:
            return _read_envelopes(
                spark, _unpack(spark, path), schema, text_columns, reserved=()
            )
        return _read_envelopes(spark, path, schema, text_columns, reserved=text_columns)


def read_payloads(spark: SparkSession, path: str, metadata_ddl: str) -> DataFrame:
    """Read envelopes into the columns in ``metadata_ddl`` and the raw ``payload``."""
    Storage(spark, path).require(path)
    envelopes = spark.read.json(path, f"{metadata_ddl}, record string", mode="FAILFAST")
    return envelopes.withColumnRenamed("record", "payload")


def read_fields(
    spark: SparkSession,
    path: str,
    metadata_ddl: str,
    fields: Sequence[str] = LISTING_FIELDS,
) -> DataFrame:
    """Read envelopes into the columns in ``metadata_ddl``, the record ``id`` and string ``fields``.

    Each line is parsed once. Missing fields are null, and non-string values are returned as JSON
    text. The id is null unless it is a JSON integer that fits in 64 bits.
    """
    Storage(spark, path).require(path)
    schema = f"{metadata_ddl}, record struct<{build_record_schema(fields)}>"
    line = F.col("value")
    record = F.col("parsed.record")
    parsed = F.from_json(line, schema, {"mode": "FAILFAST"})
    return with_column_once(_read_text_lines(spark, path), "parsed", parsed).select(
        *(f"parsed.{name}" for name in StructType.fromDDL(metadata_ddl).names),
        integer_value(record["id"]).alias("id"),
        *(
            extract_field_text(record[name], line, "record", name).alias(name)
            for name in fields
        ),
    )


def read_whole_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read one row per raw file, with a ``file_id`` and the file's text as ``content``.

    By default, ``path`` contains the files themselves and their URIs are the ids. With ``packed``,
    it is a Parquet table with those two columns, which avoids the small files problem.
    """
    if packed:
        return read_parquet(spark, path).select("file_id", "content")
    Storage(spark, path).require(path)
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_id"), files.value.alias("content")
    )


@contextmanager
def explaining_json_errors(path: str) -> Iterator[None]:
    """Re-raise Spark JSON parse failures as an ``UnreadableJsonError`` with the input path."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if error_match := re.search(rf"{_INVALID_ARRAY_ERROR}\S+", str(error)):
            raise UnreadableJsonError(error_match.group()) from error
        if any(marker in str(error) for marker in _PARSE_FAILURES):
            raise UnreadableJsonError(
                f"{path} holds JSON that cannot be read"
            ) from error
        raise


def _unpack(spark: SparkSession, path: str) -> str:
    """Convert JSON array files to enveloped JSON Lines and return the scratch output path.

    Spark's multiline reader ignores anything after a file's first value, and reads each file in a
    single task on every pass. This validates the entire file and reads it unsplit only once.
    """
    files = with_record_count(read_whole_files(spark, path), "content")
    error = F.raise_error(F.concat(F.lit(_INVALID_ARRAY_ERROR), "file_id"))
    content = F.when(F.col("records").isNull(), error).otherwise(F.col("content"))
    records = explode_records(files.withColumn("content", content), "content", keep=[])
    output_path = new_scratch_path(spark, "lines")
    records.select(build_envelope(["pos"])).write.text(output_path)
    return output_path


def _read_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    text_columns: Collection[str],
) -> DataFrame:
    mode = _parse_mode(schema)
    if schema is None:
        schema = _with_string_types(
            spark.read.json(path, mode="FAILFAST").schema, text_columns
        )
    lines = _read_text_lines(spark, path)
    partition_columns = lines.columns[1:]
    schema = StructType(
        [field for field in schema if field.name not in partition_columns]
    )
    is_object = _starts_with_brace_or_matches(r"\A\s*\{")
    record = F.when(is_object, F.from_json("value", schema, {"mode": mode}))
    return _expand_record(lines, record, schema, reserved=(), keep=partition_columns)


def _read_envelopes(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    text_columns: Collection[str],
    reserved: Collection[str],
) -> DataFrame:
    mode = _parse_mode(schema)
    if schema is None:
        with settings(spark, {"spark.sql.caseSensitive": True}):
            inferred = spark.read.json(path, mode="FAILFAST").schema
        record_schema = (
            inferred["record"].dataType if "record" in inferred.names else StructType()
        )
        schema = _with_string_types(record_schema, text_columns)
    record = F.from_json("value", StructType().add("record", schema), {"mode": mode})[
        "record"
    ]
    return _expand_record(
        _read_text_lines(spark, path), record, schema, reserved, within=["record"]
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(_starts_with_brace_or_matches(r"\S"))


def _starts_with_brace_or_matches(pattern: str) -> Column:
    """Check for a leading brace before trying ``pattern``, since a regex decodes the whole line."""
    line = F.col("value")
    return line.startswith("{") | line.rlike(pattern)


def _expand_record(
    lines: DataFrame,
    record: Column,
    schema: StructType,
    reserved: Collection[str],
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand ``record`` into one column per field. ``within`` is its JSON path in the line."""
    resolved_schema = _resolve_case_collisions(schema, reserved)
    record = F.coalesce(record, F.raise_error(_INVALID_RECORD_ERROR)).cast(
        resolved_schema
    )

    def extract_column(field: StructField, name: str) -> Column:
        value = F.col("_record")[name]
        if isinstance(field.dataType, StringType):
            value = extract_field_text(value, F.col("value"), *within, field.name)
        return value.alias(name)

    parsed = with_column_once(lines, "_record", record)
    return parsed.select(*map(extract_column, schema, resolved_schema.names), *keep)


def _parse_mode(explicit_schema: StructType | None) -> str:
    """Return FAILFAST, or PERMISSIVE when schema inference already validates every line.

    Inference treats ``""`` in a numeric field as null, and only PERMISSIVE parses it that way.
    """
    return "PERMISSIVE" if explicit_schema is None else "FAILFAST"


def _with_string_types(schema: StructType, columns: Collection[str]) -> StructType:
    return StructType(
        [StructField(f.name, StringType()) if f.name in columns else f for f in schema]
    )


def _resolve_case_collisions(
    data_type: DataType, reserved: Collection[str] = ()
) -> DataType:
    """Rename fields that differ only in case, which Spark rejects as duplicates on write.

    A ``reserved`` name takes precedence, even if no field uses it; otherwise the lowercase name
    does. The other names get trailing underscores.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved}
    rename_map = {
        name: name if name in reserved else reserve_unique_name(name, used_names)
        for name in sorted(
            data_type.names, key=lambda name: (len(name), name), reverse=True
        )
    }
    return StructType(
        [
            StructField(rename_map[f.name], _resolve_case_collisions(f.dataType))
            for f in data_type
        ]
    )
