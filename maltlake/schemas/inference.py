"""Schema inference and validation for landed JSON array files, given as ``file_id, content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.functions.json_text import field_kinds, infer_record_shapes
from maltlake.functions.text import join_sorted
from maltlake.operators.counts import count_by
from maltlake.operators.reuse import with_column_once

# A field resolves to the first type compatible with all its values, falling back to string.
KINDS_BY_TYPE = {
    "boolean": ["boolean"],
    "array": ["array"],
    "struct": ["object"],
    "long": ["long"],
    "decimal": ["long", "decimal"],
    "double": ["long", "decimal", "double"],
}


def infer_fields(files: DataFrame) -> DataFrame:
    """Infer each field's ``data_type``, with ``present`` and ``filled`` (non-null) record counts.

    Unlike the JSON reader's schema inference, this returns a DataFrame, so the number of distinct
    field names is not limited by driver memory. Unreadable files are skipped.
    """
    records = files.select(
        F.explode(infer_record_shapes(F.col("content"))).alias("shape")
    )
    shape_counts = count_by(records, ["shape"], "records")
    field_types = shape_counts.select("records", F.inline(field_kinds(F.col("shape"))))
    is_not_null = F.col("kind") != "null"
    field_stats = field_types.groupBy("field").agg(
        F.collect_set(F.when(is_not_null, F.col("kind"))).alias("kinds"),
        F.sum("records").alias("present"),
        F.sum(F.when(is_not_null, F.col("records")).otherwise(0)).alias("filled"),
    )
    data_type = F.when(F.col("filled") == 0, "string")
    for name, kinds in KINDS_BY_TYPE.items():
        data_type = data_type.when(
            F.size(F.array_except("kinds", F.lit(kinds))) == 0, name
        )
    return field_stats.withColumn("data_type", data_type.otherwise("string")).select(
        "field",
        "data_type",
        F.col("data_type").isin("array", "struct").alias("nested"),
        "present",
        "filled",
    )


def validate_files(files: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each file's ``verdict`` (unreadable, empty, missing_columns or ok) without a shuffle.

    A file's columns are the union of its records' fields. Nested columns are reported but do not
    fail validation.
    """

    def get_distinct_names(fields: Column) -> Column:
        return F.array_distinct(fields["field"])

    fields = F.col("fields")
    record_count = F.col("records")
    missing_cols = F.array_except(
        F.lit(list(required_cols)), get_distinct_names(fields)
    )
    nested_cols = get_distinct_names(
        F.filter(fields, lambda field: field["kind"].isin("array", "object"))
    )
    status = (
        F.when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .when(F.size(missing_cols) > 0, "missing_columns")
        .otherwise("ok")
    )
    parsed = with_column_once(
        files, "shapes", infer_record_shapes(F.col("content"))
    ).select(
        "file_id",
        F.array_size("shapes").cast("bigint").alias("records"),
        F.flatten(F.transform(F.array_distinct("shapes"), field_kinds)).alias("fields"),
    )
    return parsed.select(
        "file_id",
        status.alias("verdict"),
        "records",
        join_sorted(missing_cols).alias("missing_columns"),
        join_sorted(nested_cols).alias("nested_columns"),
    )
