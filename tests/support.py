"""Shared test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.storage import Storage

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and rounding error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function to ``values`` and return a mapping from each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Return rows as a multiset of tuples, converting nested arrays to tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def folders(table_path: Path | str) -> set[str]:
    """Return the names of a table's partition directories."""
    return {entry.name for entry in Path(table_path).glob("*=*")}


def data_files(table_path: Path | str) -> set[Path]:
    """Return a table's data files."""
    return set(Path(table_path).rglob("part-*"))


def staging_folders(root: Path | str) -> list[Path]:
    """Recursively list leftover staging directories under ``root``."""
    return list(Path(root).rglob("_staging-*"))


@contextmanager
def failing_calls(owner: object, name: str, numbers: Container[int]) -> Iterator[None]:
    """Patch a function to raise OSError on calls whose 1-based index is in ``numbers``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def maybe_fail(*args: object, **kwargs: object) -> object:
        if next(call_counter) in numbers:
            raise OSError(f"{name} refused")
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_fail):
        yield


def inject_rename_failures(numbers: Container[int]) -> AbstractContextManager[None]:
    """Fail the given rename calls. Failing all calls from some point on simulates a process crash."""
    return failing_calls(Storage, "move", numbers)


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).partition("[")[0].removeprefix("large_"))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_key_indices])


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
