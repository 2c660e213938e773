"""Bin-pack tokenised documents into training sequences, splitting only those too long to fit.

``split_into_pieces`` tokenises, ``pack_pieces`` assigns each piece a sequence and offset, and
``build_sequences`` concatenates the token ids. Drop the ``ids`` column between the first two steps
to plan a packing without shuffling tokens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.llm import bin_completion
from maltlake.llm.batches import (
    select_id_and_text,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    prepare_workers,
)
from maltlake.llm.tokens import broadcast_tokenizer, worker_encoder
from maltlake.operators.reuse import measure_and_store

SEQUENCE_TOKENS = 2_048
END_ID = 0
GROUP_PIECES = 8_192

_ID_TYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids)``, with ids as little-endian 32-bit integers.

    Each document is tokenised and terminated with ``end_id``, so null or empty text yields only
    that token. Documents over ``capacity`` tokens are split into full-length pieces, except that
    the first may be shorter. ``piece`` is a zero-based index, and ``start`` is the token offset in
    the document. Rows are split independently, including duplicates and rows with a null id. Other
    columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        token_ids, offsets = worker_encoder(tokenizer.value).encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        return (
            doc_ids.take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            _as_binary(token_ids, lengths),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_id_and_text(docs), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    steps_per_piece: int = bin_completion.STEPS_PER_ITEM,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces are randomly assigned to groups of about ``group_pieces``, independently of their values,
    which avoids skew and gives each group the corpus's length distribution. One task packs each
    group by bin completion; grouping wastes about half a sequence per group. Every row, including
    duplicates, is assigned exactly once, and offsets are contiguous. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    # Materialise the salts so that a retried task assigns its pieces to the same groups.
    salt = F.xxhash64(F.monotonically_increasing_id())
    salted = pieces.select(salt.alias("lot"), F.struct("*").alias("row"))
    stored, metrics = measure_and_store(salted)
    n_groups = max(math.ceil(metrics["rows"] / group_pieces), 1)

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group.sort_by("lot")["row"])
        lengths = rows["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        bins = bin_completion.pack(lengths.tolist(), capacity, steps_per_piece)
        order = np.concatenate(bins)
        bin_offsets = sizes_to_offsets([len(items) for items in bins])
        bin_ids = offsets_to_parent_indices(bin_offsets)
        token_offsets = sizes_to_offsets(lengths[order])
        sequence_ids = bin_ids * n_groups + key[0].as_py()
        packed = rows.take(order).append_column("sequence_id", [sequence_ids])
        return packed.append_column(
            "offset", [token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]]]
        )

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    groups = stored.withColumn("group", F.pmod("lot", F.lit(n_groups)))
    # An explicit partition count stops AQE from coalescing groups that are small but slow to pack.
    groups = groups.repartition(_get_shuffle_partitions(pieces), "group").groupBy(
        "group"
    )
    return groups.applyInArrow(pack_group, schema.toNullable())


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)``, ordered by offset.

    The offsets mark document boundaries so that a trainer can mask cross-document attention.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_binary(token_ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(lengths * _ID_TYPE.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids.astype(_ID_TYPE))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
