"""Append JSON Lines loads to a Parquet table with schema evolution (new columns, type widening).

Each load is a partition with a metadata file recording the table schema as of that load. Adding
fields leaves existing partitions untouched. Changing a field's stored type rewrites them so that
types match across files. Every row retains its raw record and rewrites reparse it, so no precision
is lost when a column widens from integer to double to string.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from maltlake.functions.json_text import field_kinds, extract_field_text, infer_shape
from maltlake.functions.names import reserve_unique_name, column
from maltlake.operators.reuse import Workspace, with_column_once
from maltlake.schemas.inference import KINDS_BY_TYPE
from maltlake.sinks.publish import staged
from maltlake.sinks.writers import write_parquet, write_partitioned
from maltlake.sources.tables import read_partitioned
from maltlake.storage import Storage

log = logging.getLogger(__name__)

LOAD, RECORD = "load_no", "raw_record"

_FIELDS_METADATA_FILE = "_fields.json"
# Array elements and object values are stored as strings, so nested schemas can change freely.
_STORAGE_TYPES = {
    "array": "array<string>",
    "struct": "map<string, string>",
    "decimal": "decimal(38)",
}
_DECIMAL_OVERFLOW_PATTERN = r"[:\s]-?\d{39}"


@dataclass(frozen=True)
class Field:
    """A top-level field's column name and the value types observed for it so far."""

    column: str
    kinds: list[str]
    may_exceed_decimal: bool = False

    @property
    def data_type(self) -> str:
        compatible_types = (
            name for name, kinds in KINDS_BY_TYPE.items() if {*self.kinds} <= {*kinds}
        )
        return next(compatible_types, "string") if self.kinds else "string"

    @property
    def stored_type(self) -> str:
        """The column's Spark type. Integers that may overflow a decimal are stored as strings."""
        if self.data_type == "decimal" and self.may_exceed_decimal:
            return "string"
        return _STORAGE_TYPES.get(self.data_type, self.data_type)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: rows appended, lines skipped, fields added and fields that changed type."""

    rows: int
    skipped_lines: int
    added: list[str]
    retyped: list[str]


def append_load(lines: DataFrame, table: str, load_no: int) -> LoadReport:
    """Append the lines whose ``payload`` is a JSON object, with one column per top-level field.

    Case-insensitive name collisions are resolved by appending underscores. A failed load leaves
    the table unchanged. Load numbers must be strictly increasing, which prevents duplicate loads.
    """
    spark = lines.sparkSession
    with staged(spark, table) as staging, Workspace(spark) as workspace:
        if any(existing_load >= load_no for existing_load in _list_loads(spark, table)):
            raise FileExistsError(
                f"{table} already holds load {load_no} or a later one"
            )
        inferred, stats = workspace.measure_and_store(
            lines.select(
                F.col("payload").alias(RECORD),
                infer_shape(F.col("payload")).alias("shape"),
            ),
            objects=F.count("shape"),
        )
        records = inferred.where(F.col("shape").isNotNull())
        old_schema = read_stored_fields(spark, table)
        new_schema = _evolve_schema(old_schema, records)

        partition_path = f"{staging.path}/{LOAD}={load_no}"
        write_parquet(_parse_and_cast(records, new_schema), partition_path)
        metadata = {name: asdict(field) for name, field in new_schema.items()}
        Storage(spark, table).write_note(
            f"{partition_path}/{_FIELDS_METADATA_FILE}", metadata
        )
        if all(
            field.stored_type == new_schema[name].stored_type
            for name, field in old_schema.items()
        ):
            staging.replace_folders()
        else:
            existing_records = read_partitioned(
                spark, table, f"{RECORD} string, {LOAD} int"
            )
            write_partitioned(
                _parse_and_cast(existing_records, new_schema, LOAD),
                staging.path,
                LOAD,
                append=True,
            )
            staging.replace_table()
    report = LoadReport(
        rows=stats["objects"],
        skipped_lines=stats["rows"] - stats["objects"],
        added=[name for name in new_schema if name not in old_schema],
        retyped=[
            name
            for name in old_schema
            if old_schema[name].data_type != new_schema[name].data_type
        ],
    )
    log.info("Load %d of %s: %s", load_no, table, report)
    return report


def read_stored_fields(spark: SparkSession, table: str) -> dict[str, Field]:
    """Return the table's fields by name, or an empty dict if the table does not exist."""
    metadata_path = f"{table}/{LOAD}={max(_list_loads(spark, table), default=0)}/{_FIELDS_METADATA_FILE}"
    return {
        name: Field(**field)
        for name, field in Storage(spark, table).read_note(metadata_path).items()
    }


def describe_fields(
    spark: SparkSession, table: str, last_load: LoadReport
) -> DataFrame:
    """Return each field's data type, schema change in ``last_load`` and non-null count."""
    changes = dict.fromkeys(last_load.added, "added") | dict.fromkeys(
        last_load.retyped, "retyped"
    )

    def summarize_field(name: str, field: Field) -> Column:
        metadata_cols = map(F.lit, (name, field.data_type, changes.get(name, "kept")))
        return F.struct(*metadata_cols, F.count("*"), F.count(column(field.column)))

    schema = "field string, data_type string, change_kind string, row_count bigint, filled bigint"
    summaries = F.array(
        *starmap(summarize_field, read_stored_fields(spark, table).items())
    )
    fields = summaries.cast(f"array<struct<{schema}>>").alias("fields")
    return read_partitioned(spark, table).agg(fields).select(F.inline("fields"))


def _list_loads(spark: SparkSession, table: str) -> list[int]:
    return [
        int(name.removeprefix(f"{LOAD}="))
        for name in Storage(spark, table).names(table)
    ]


def _evolve_schema(
    old_schema: dict[str, Field], records: DataFrame
) -> dict[str, Field]:
    """Merge a load's fields and value types into the existing schema.

    Only distinct (field, type, overflow flag) rows are collected to the driver.
    """
    shapes = records.select(
        "shape", F.col(RECORD).rlike(_DECIMAL_OVERFLOW_PATTERN).alias("wide")
    ).distinct()
    field_types = (
        shapes.select(F.inline(field_kinds(F.col("shape"))), "wide")
        .distinct()
        .collect()
    )
    fields = dict(old_schema)
    used_names = {LOAD, RECORD, *(f.column.lower() for f in old_schema.values())}
    for name, kind, may_overflow in sorted(
        field_types, key=lambda row: row.field.swapcase()
    ):
        field = fields.get(name) or Field(reserve_unique_name(name, used_names), [])
        fields[name] = Field(
            field.column,
            sorted({*field.kinds, kind} - {"null"}),
            field.may_exceed_decimal or (may_overflow and kind == "decimal"),
        )
    return fields


def _parse_and_cast(
    records: DataFrame, fields: dict[str, Field], *passthrough_cols: str
) -> DataFrame:
    """Parse each record once into string fields, then cast each field to its stored type."""

    def build_string_schema(names: Iterable[str]) -> StructType:
        return StructType([StructField(name, StringType()) for name in names])

    def cast_field(name: str, field: Field) -> Column:
        text = extract_field_text(F.col("texts")[field.column], F.col(RECORD), name)
        is_nested = field.data_type in ("array", "struct")
        typed = (
            F.from_json(text, field.stored_type)
            if is_nested
            else text.cast(field.stored_type)
        )
        return typed.alias(field.column)

    column_schema = build_string_schema(field.column for field in fields.values())
    string_values = F.from_json(RECORD, build_string_schema(fields)).cast(column_schema)
    parsed = with_column_once(records, "texts", string_values)
    return parsed.select(
        *starmap(cast_field, fields.items()), RECORD, *passthrough_cols
    )
