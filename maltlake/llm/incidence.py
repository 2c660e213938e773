"""Build the document by n-gram incidence matrix and count the n-grams unique to each document.

Each n-gram is represented by a 64-bit hash. The matrix is several times the size of the text, so it
is never fully materialized: each pass recomputes its rows and emits only what it needs.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from maltlake.llm.batches import to_list_array, map_slices
from maltlake.llm.packed import FAN_OUT, PackedEntries, run_offsets, compute_step_spans
from maltlake.llm.words import mix64, build_shingle_sets

BLOCK_ENTRIES = 500_000


def build_incidence_rows(
    texts: DataFrame, ngram_size: int, with_grams: bool
) -> DataFrame:
    """Map ``(doc_id, text)`` to ``(doc_id, size, digest)``, plus ``grams`` if ``with_grams``.

    Rows with the same set of n-grams have the same digest.
    """

    def summarize(doc_ids: pa.Array, batch: pa.Array) -> list:
        grams, offsets = build_shingle_sets(batch, ngram_size)
        digests = [
            xxh3_128_digest(grams[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        summary = [doc_ids, np.diff(offsets), digests]
        return [*summary, to_list_array(offsets, grams)] if with_grams else summary

    schema = "doc_id long, size long, digest binary"
    return map_slices(
        texts, summarize, f"{schema}, grams array<long>" if with_grams else schema
    )


def count_private_grams(
    texts: DataFrame,
    ngram_size: int,
    n_entries: int,
    block_entries: int = BLOCK_ENTRIES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``(doc_id, private)``: a lower bound on the number of n-grams unique to each row.

    The matrix of ``n_entries`` is transposed in blocks of columns, packed into arrays. Columns are
    deduplicated within each slice of rows before the shuffle, and again in each extra shuffle step
    needed for more than ``fan_out`` blocks, so no block is skewed. Within a block, a column is
    identified by 32 bits; a hash collision can only cause an undercount.
    """
    n_blocks = max(math.ceil(n_entries / block_entries), 1)
    spans = compute_step_spans(n_blocks, fan_out)
    entry_fields = {"columns": "int", "owners": "long", "is_single": "boolean"}
    by_column = PackedEntries(entry_fields, _merge_columns, spans)
    by_row = PackedEntries({"doc_ids": "long", "counts": "int"}, _merge_counts, spans)

    def partition_grams(doc_ids: pa.Array, batch: pa.Array) -> list:
        grams, offsets = build_shingle_sets(batch, ngram_size)
        order = np.argsort(grams.view(np.uint64))
        grams = grams.view(np.uint64)[order]
        runs = run_offsets(grams)
        owners = np.repeat(doc_ids.to_numpy(), np.diff(offsets))[order[runs[:-1]]]
        columns = grams[runs[:-1]]
        blocks = ((columns >> 32) * n_blocks >> 32).astype(np.int64)
        entries = blocks, columns.astype(np.int32), owners, np.diff(runs) == 1
        return by_column.pack(TaskContext.get().partitionId(), entries)

    def count_private_in_block(
        block: int, columns: np.ndarray, owners: np.ndarray, is_single: np.ndarray
    ) -> list:
        indices, is_private = _deduplicate_columns(columns, is_single)
        doc_ids, counts = np.unique(owners[indices[is_private]], return_counts=True)
        blocks = (mix64(doc_ids.view(np.uint64)) % n_blocks).astype(np.int64)
        order = np.argsort(blocks, kind="stable")
        return by_row.pack(
            block, (blocks[order], doc_ids[order], counts[order].astype(np.int32))
        )

    def sum_counts(block: int, doc_ids: np.ndarray, counts: np.ndarray) -> tuple:
        doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        return doc_ids, np.bincount(doc_indices, counts).astype(np.int64)

    packed_entries = map_slices(texts, partition_grams, by_column.schema())
    counts = by_column.per_block(
        packed_entries, count_private_in_block, by_row.schema()
    )
    return by_row.per_block(counts, sum_counts, "doc_id long, private long")


def _deduplicate_columns(
    columns: np.ndarray, is_single: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry index per column, in column order, and whether it occurs in only one row."""
    order = np.argsort(columns)
    runs = run_offsets(columns[order])
    indices = order[runs[:-1]]
    return indices, is_single[indices] & (np.diff(runs) == 1)


def _merge_columns(
    blocks: np.ndarray, columns: np.ndarray, owners: np.ndarray, is_single: np.ndarray
) -> tuple:
    indices, is_single = _deduplicate_columns(
        blocks << 32 | columns.view(np.uint32), is_single
    )
    return blocks[indices], columns[indices], owners[indices], is_single


def _merge_counts(blocks: np.ndarray, doc_ids: np.ndarray, counts: np.ndarray) -> tuple:
    order = np.lexsort((doc_ids, blocks))
    starts = run_offsets(doc_ids[order])[:-1]
    sums = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    return blocks[order[starts]], doc_ids[order[starts]], sums
