"""Run vectorized functions over text columns in size-limited slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maltlake.session import distribute_package

SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the Python workers and set the Arrow batch size if it is unset.

    Spark's default batch size suits short rows. With documents, a batch is far larger than a
    slice, and both the executor and the worker hold several copies of it.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_slices(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of each slice. It must return columns matching ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_slices(batch.columns):
                yield pa.record_batch(list(func(*columns)), schema=arrow_schema)
        # The worker may now stay idle, so release Arrow's unused memory for the executor to use.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def iter_slices(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Slice columns at row boundaries. A slice exceeds ``SLICE_BYTES`` by at most one row."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, slice_starts = np.unique(
        sizes_to_offsets(row_sizes)[:-1] // SLICE_BYTES, return_index=True
    )
    for start, end in pairwise([*slice_starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated UTF-8 bytes and offsets, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and ``offsets`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
