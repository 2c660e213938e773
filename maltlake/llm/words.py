"""Vectorized word tokenization and shingling, using flat arrays with offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from maltlake.llm.batches import sizes_to_offsets, concat_ranges


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return tokens.flatten(), sizes_to_offsets(
        pc.list_value_length(tokens).fill_null(0).to_numpy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word. Each distinct word is hashed once."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    A shingle is ``width`` consecutive words, with ASCII letters lowercased. A text with fewer words
    yields one shingle, and a text with no words yields none.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that shingles never cross text boundaries.
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_words(words)
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = mix64(hashes) + padded[step : step - width]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return distinct_in_runs(
        hashes[concat_ranges(starts[:-1], sizes)].view(np.int64),
        sizes_to_offsets(sizes),
    )


def distinct_in_runs(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each offset-delimited segment, returning the values and new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
