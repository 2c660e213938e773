"""Detect benchmark passages in documents to keep test data out of training sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.batches import (
    select_id_and_text,
    to_list_array,
    map_slices,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
    text_or_empty,
)
from maltlake.llm.words import split_words
from maltlake.llm.wu_manber import PatternSet
from maltlake.operators.reuse import broadcast_if_small

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 4 * 1024 * 1024

# UTF-8 byte lookup table: lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_WORD_BYTES = np.array(
    [
        *(ord(c.lower() if c.isalnum() else " ") for c in map(chr, range(128))),
        *range(128, 256),
    ],
    np.uint8,
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search every document for every word window of the benchmark's ``(item_id, text)`` rows.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is ``window`` consecutive words of an item, or all the words of a shorter item.
    The result has ``doc_id``, ``n_words``, ``hit_words`` (the zero-based positions of the words
    covered by any match), ``item_ids``, and ``contaminated``, which is true if there is a match
    and matches cover at least ``min_hit_percent`` of the words.

    Documents are never shuffled. The benchmark is broadcast in blocks that exceed ``block_bytes``
    by at most one item, and each block requires one scan of the documents.

    Null and empty texts have no words, in either table. Rows with the same id and text are
    deduplicated; null document ids are kept. An item with a null id still matches words but is
    omitted from ``item_ids``. Other columns are ignored.
    """
    texts = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))
    scans = (
        _scan_for_windows(texts, _WindowIndex.of(*block, window))
        for block in _blocks(benchmark, block_bytes)
    )

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    hits = reduce(DataFrame.unionByName, scans).groupBy("doc_id", "version", "n_words")
    hits = hits.agg(union_arrays("hit_words"), union_arrays("item_ids")).drop("version")
    n_hits = F.size("hit_words").cast("bigint")
    is_contaminated = (n_hits > 0) & (
        n_hits * 100 >= F.col("n_words") * min_hit_percent
    )
    return hits.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns.

    Rows that share an id, including a null id, are one document and are kept or dropped together.
    """
    flagged = find_contamination(docs, benchmark, **options).where("contaminated")
    flagged = broadcast_if_small(flagged.select("doc_id"))
    return docs.join(flagged, docs["doc_id"].eqNullSafe(flagged["doc_id"]), "left_anti")


@dataclass(frozen=True)
class _WindowGroup:
    """Distinct windows of one length, each mapped by offset to the ids of items containing it."""

    windows: PatternSet
    item_offsets: np.ndarray
    item_ids: np.ndarray


@dataclass(frozen=True)
class _WindowIndex:
    """An index of the windows in a block of items, with words encoded as ``vocabulary`` indices.

    Each window length is searched separately; otherwise one short item would reduce the Wu-Manber
    shift distances for all the others.
    """

    vocabulary: pa.Array
    groups: tuple[_WindowGroup, ...]

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> _WindowIndex:
        words, offsets = _words(texts)
        encoded = words.dictionary_encode()
        word_counts = np.diff(offsets)
        word_ids = encoded.indices.to_numpy()
        lengths = np.minimum(word_counts, window)
        ids = item_ids.fill_null(0).to_numpy()
        has_id = np.array(item_ids.is_valid())

        groups = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            n_windows = word_counts[rows] - length + 1
            windows = word_ids[
                concat_ranges(offsets[rows], n_windows)[:, None] + np.arange(length)
            ]
            patterns, window_ids = np.unique(windows, axis=0, return_inverse=True)
            rows = np.repeat(rows, n_windows)
            window_ids, postings = _distinct_pairs(
                window_ids[has_id[rows]], ids[rows][has_id[rows]]
            )
            item_offsets = np.searchsorted(window_ids, np.arange(len(patterns) + 1))
            groups.append(_WindowGroup(PatternSet.of(patterns), item_offsets, postings))
        return cls(encoded.dictionary, tuple(groups))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, matched word positions and matched item ids."""
        words, offsets = _words(texts)
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(word_ids), bool)
        rows, item_ids = [offsets[:0]], [offsets[:0]]
        for group in self.groups:
            starts, window_ids = group.windows.find(word_ids)
            length = group.windows.patterns.shape[1]
            hit_rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + length <= offsets[hit_rows + 1]
            for step in range(length):
                is_hit[starts[in_bounds] + step] = True
            hit_rows, window_ids = _distinct_pairs(
                hit_rows[in_bounds], window_ids[in_bounds]
            )
            n_items = (
                group.item_offsets[window_ids + 1] - group.item_offsets[window_ids]
            )
            rows.append(np.repeat(hit_rows, n_items))
            item_ids.append(
                group.item_ids[concat_ranges(group.item_offsets[window_ids], n_items)]
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        positions = hits - np.repeat(offsets[:-1], np.diff(hit_offsets))
        rows, item_ids = _distinct_pairs(np.concatenate(rows), np.concatenate(item_ids))
        item_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        return (
            np.diff(offsets),
            to_list_array(hit_offsets, positions),
            to_list_array(item_offsets, item_ids),
        )


def _scan_for_windows(texts: DataFrame, index: _WindowIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    return map_slices(
        texts,
        lambda ids, batch, versions: (
            ids,
            versions,
            *broadcast_index.value.search(batch),
        ),
        "doc_id long, version long, n_words long, hit_words array<int>, item_ids array<long>",
    )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield item ids and texts in blocks. An empty benchmark yields one empty block."""
    items = benchmark.select(F.col("item_id").cast("bigint"), text_or_empty())
    ids, texts, n_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if n_bytes >= block_bytes:
            yield pa.array(ids, pa.int64()), pa.array(texts, pa.string())
            ids, texts, n_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        n_bytes += len(text.encode()) + 1
    yield pa.array(ids, pa.int64()), pa.array(texts, pa.string())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    return split_words(from_utf8_buffers(_WORD_BYTES[data], offsets))


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the distinct pairs in sorted order, as an array of shape ``(2, n)``."""
    return np.unique(np.stack([first, second], axis=1), axis=0).T.copy()
