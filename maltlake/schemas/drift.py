"""Detect schema drift in landed JSON Lines. Lines that are not JSON objects are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.instants import utc_date
from maltlake.functions.json_text import field_kinds, field_names, infer_shape
from maltlake.functions.text import join_sorted
from maltlake.operators.counts import count_by, sum_by
from maltlake.operators.ordered import MAX_WINDOW_ROWS, order_table
from maltlake.operators.reuse import measure_and_store, store, with_column_once


def count_field_types_by_day(lines: DataFrame) -> DataFrame:
    """Count each (field, JSON type) pair per UTC day, and flag the day it first appears."""
    day = utc_date(F.col("landed_at"))
    shape = infer_shape(F.col("payload"))
    kind = F.col("kind")
    records = with_column_once(lines, "shape", shape).dropna(subset="shape")
    shape_counts = store(
        count_by(records.withColumn("landed_on", day), ["landed_on", "shape"], "lines")
    )

    json_type = F.when(kind.isin("long", "decimal", "double"), "number").otherwise(kind)
    daily_totals = F.broadcast(sum_by(shape_counts, ["landed_on"], "lines"))
    first_seen_date = F.min("landed_on").over(Window.partitionBy("field", "json_type"))
    return (
        shape_counts.select("landed_on", "lines", F.inline(field_kinds(F.col("shape"))))
        .groupBy("landed_on", "field", json_type.alias("json_type"))
        .agg(F.sum("lines").alias("records"))
        .join(daily_totals, "landed_on")
        .withColumn("share", F.col("records") / F.col("lines"))
        .withColumn("is_new", F.col("landed_on") == first_seen_date)
        .drop("lines")
    )


def detect_schema_versions(
    lines: DataFrame, max_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Assign a version to each distinct set of field names and list its added and removed fields.

    Versions are numbered by first arrival, so lines that land later never renumber them.
    """
    names = F.col("names")
    records = with_column_once(lines, "names", field_names(F.col("payload"))).dropna(
        subset="names"
    )
    schemas, stats = measure_and_store(
        records.groupBy("names").agg(
            F.count("*").alias("records"),
            F.min(F.struct("landed_at", "line_id")).alias("first_line"),
            F.max("landed_at").alias("last_seen"),
        )
    )
    versions = (
        order_table(schemas, ["first_line"], stats["rows"], max_rows)
        .with_running_total("version", F.lit(1))
        .with_previous("names_before", names)
        .rows()
    )
    previous_names = F.coalesce("names_before", F.array())
    return versions.select(
        F.col("version").cast("int"),
        join_sorted(names).alias("fields"),
        join_sorted(F.array_except(names, previous_names)).alias("added"),
        join_sorted(F.array_except(previous_names, names)).alias("removed"),
        "records",
        F.col("first_line.landed_at").alias("first_seen"),
        "last_seen",
    )
