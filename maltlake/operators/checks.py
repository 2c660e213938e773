"""Data quality checks that fail a job before it publishes, and the corresponding reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from maltlake.errors import (
    EmptyTableError,
    MissingColumnsError,
    SchemaConflictError,
    TotalsError,
)
from maltlake.functions.names import column
from maltlake.operators.counts import compute_summary_totals

log = logging.getLogger(__name__)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df``, respecting ``spark.sql.caseSensitive``."""
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    normalize = str if case_sensitive else str.lower
    present = {normalize(name) for name in df.columns}
    return [name for name in required if normalize(name) not in present]


def nested_columns(df: DataFrame) -> list[str]:
    """Return the names of top-level array, map and struct columns."""
    nested_types = (ArrayType, MapType, StructType)
    return [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]


def warn_on_nested_columns(df: DataFrame, table: str) -> None:
    """Warn about nested columns. They are kept, but flat-schema consumers cannot read them."""
    if nested := nested_columns(df):
        log.warning("%s has nested columns: %s", table, ", ".join(nested))


def require_rows(df: DataFrame | None, table: str) -> None:
    """Raise if ``df`` is None or empty. The scan stops at the first row."""
    if df is None or df.isEmpty():
        raise EmptyTableError(f"{table} has no rows")


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise if required columns are missing, listing them all. A passing table is not scanned.

    An empty table usually lacks columns only because it has no data, so it is reported as empty.
    """
    if missing := missing_columns(df, required):
        require_rows(df, table)
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")


def require_same_types(existing: DataFrame, incoming: DataFrame, table: str) -> None:
    """Raise if incoming column types conflict with the existing schema, listing all conflicts."""
    existing_types = dict(existing.dtypes)
    conflicts = [
        f"{name} as {existing_types[name]}, not {data_type}"
        for name, data_type in incoming.dtypes
        if existing_types.get(name, data_type) != data_type
    ]
    if conflicts:
        raise SchemaConflictError(f"{table} holds {'; '.join(conflicts)}")


def require_totals(
    totals: Mapping[str, int], min_groups: int = 1, min_total: int = 1
) -> None:
    """Raise if a summary's ``group_count`` or ``total`` is below the threshold for publishing."""
    if totals["group_count"] < min_groups or totals["total"] < min_total:
        raise TotalsError(
            f"The summary has {totals['group_count']} groups and a total of {totals['total']}; "
            f"it needs at least {min_groups} and {min_total}"
        )


def require_count(actual: int, expected: int | None, table: str) -> None:
    """Raise if a layer's row count is zero or differs from the ``expected`` upstream count."""
    if not actual:
        raise EmptyTableError(f"There are no rows for {table}")
    if expected is not None and actual != expected:
        raise TotalsError(
            f"{table} covers {actual} rows, but the layer before it has {expected}"
        )


def build_row_count_report(df: DataFrame) -> DataFrame:
    """Report a table's ``row_count`` and whether it ``passed`` the non-empty check."""
    return df.agg(F.count("*").alias("row_count")).withColumn(
        "passed", F.col("row_count") > 0
    )


def build_column_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the presence, data type and non-null count of each requested column."""
    missing = missing_columns(df, columns)

    def profile_column(name: str) -> Column:
        if name in missing:
            return F.struct(F.lit(name), F.lit(False), F.lit(None), F.lit(0))
        data_type = df.select(column(name)).schema[0].dataType.simpleString()
        return F.struct(
            F.lit(name), F.lit(True), F.lit(data_type), F.count(column(name))
        )

    schema = "column_name string, present boolean, data_type string, filled_rows bigint"
    profiles = F.array(*map(profile_column, columns)).cast(f"array<struct<{schema}>>")
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))


def build_totals_report(
    summary: DataFrame, measure: str, min_groups: int = 1, min_total: int = 1
) -> DataFrame:
    """Report a summary's ``group_count`` and ``total``, and whether both meet their thresholds."""
    passed = (F.col("group_count") >= min_groups) & (F.col("total") >= min_total)
    return compute_summary_totals(summary, measure).withColumn("passed", passed)
