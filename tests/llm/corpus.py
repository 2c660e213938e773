"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block bitmaps bucket class_id digest gram group ids length line lot offset piece repeats "
    "row score shard size slot spans start tree version quality"
).split() + ["with.dot"]

_SYLLABLES = "an er in on th re ou ble tion é ñ ü 語".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Return ``n_words`` space-separated random words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` as strings, plus an all-null ``lang`` column."""
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns({**extra_columns, "lang": F.lit(None).cast("string")})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
