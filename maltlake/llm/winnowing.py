"""Document fingerprinting by winnowing: select each window's minimum k-gram hash and its position.

Texts with a common substring of ``gram + window - 1`` characters are guaranteed to share a selected
hash within it, and matches shorter than ``gram`` characters are ignored. See Schleimer, Wilkerson
and Aiken, "Winnowing: local algorithms for document fingerprinting", SIGMOD 2003.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltlake.llm.batches import map_slices, text_or_empty
from maltlake.llm.words import mix64

# A fingerprint is a serialized array of (hash, position) entries, ordered by position.
FINGERPRINT_DTYPE = np.dtype([("hash", "<u4"), ("position", "<u4")])

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(2**32 - 1)
# Long texts are processed in overlapping chunks of this many windows to bound memory usage.
_CHUNK_SIZE = 2**16


@dataclass(frozen=True)
class Winnowing:
    """Hash each k-gram of ``gram`` code points and select the minimum per ``window`` hashes."""

    gram: int = 16
    window: int = 33

    def marks(self, text: str) -> np.ndarray:
        """Return the selected (hash, position) entries, breaking ties by rightmost position.

        A text shorter than one window yields a single entry, and an empty text yields none.
        """
        overlap = self.gram + self.window - 2
        keys = [np.zeros(0, np.uint64)]
        for start in range(0, max(len(text) - overlap, min(len(text), 1)), _CHUNK_SIZE):
            hashes = self.gram_hashes(text[start : start + _CHUNK_SIZE + overlap])
            # Pack the inverted position into the low 32 bits so ties resolve to the rightmost hash.
            inverted = _LOW_32_MASK - np.arange(
                start, start + len(hashes), dtype=np.uint64
            )
            keys.append(
                _drop_consecutive_duplicates(
                    _window_minima(hashes << 32 | inverted, self.window)
                )
            )
        keys = _drop_consecutive_duplicates(np.concatenate(keys))
        entries = np.empty(len(keys), FINGERPRINT_DTYPE)
        entries["hash"], entries["position"] = keys >> 32, _LOW_32_MASK - (
            keys & _LOW_32_MASK
        )
        return entries

    def gram_hashes(self, text: str) -> np.ndarray:
        """Return the 32-bit rolling hash of each k-gram, or of the whole text if it is shorter.

        Each polynomial hash is the difference of two prefix sums, normalized to exponent 0.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        k = min(self.gram, len(code_points))
        powers, inverses = _powers(1 << len(code_points).bit_length())
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum((code_points + 1) * powers[: len(code_points)], out=prefix_sums[1:])
        return (
            mix64(
                (prefix_sums[k:] - prefix_sums[:-k]) * inverses[: len(prefix_sums) - k]
            )
            >> 32
        )


def fingerprint_documents(
    docs: DataFrame,
    other_texts: Mapping[str, Column] | None = None,
    scheme: Winnowing = Winnowing(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_chars`` and binary ``fingerprint``, without a shuffle.

    ``other_texts`` maps names to text columns to compare against, such as an earlier version. Each
    adds ``<name>_text``, ``<name>_fingerprint`` and ``near_<name>``, the pair's
    :func:`fingerprint_similarity`. Null texts are treated as empty, and equal texts have equal
    fingerprints. Null and duplicate ids are passed through, and other columns are ignored.
    """
    other_texts = other_texts or {}

    def fingerprint_batch(
        doc_ids: pa.Array, texts: pa.Array, *other_columns: pa.Array
    ) -> list:
        compute_fingerprint = cache(lambda text: scheme.marks(text).tobytes())
        doc_texts = texts.to_pylist()
        doc_fps = [compute_fingerprint(text) for text in doc_texts]
        columns = [doc_ids, [len(text) for text in doc_texts], doc_fps]
        for column in other_columns:
            other_fps = [compute_fingerprint(text) for text in column.to_pylist()]
            columns += [
                column,
                other_fps,
                [fingerprint_similarity(a, b) for a, b in zip(doc_fps, other_fps)],
            ]
        return columns

    extra_fields = (
        f", `{n}_text` string, `{n}_fingerprint` binary, `near_{n}` double"
        for n in other_texts
    )
    texts = [
        text_or_empty(),
        *(F.coalesce(text, F.lit("")) for text in other_texts.values()),
    ]
    inputs = docs.select(
        "doc_id", *(text.alias(f"text{n}") for n, text in enumerate(texts))
    )
    schema = "doc_id long, n_chars long, fingerprint binary" + "".join(extra_fields)
    return map_slices(inputs, fingerprint_batch, schema)


def fingerprint_similarity(a: bytes, b: bytes) -> float:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    if a == b:
        return 1.0
    hashes_a, hashes_b = (
        set(np.frombuffer(fp, FINGERPRINT_DTYPE)["hash"].tolist()) for fp in (a, b)
    )
    intersection_size = len(hashes_a & hashes_b)
    return intersection_size / (len(hashes_a) + len(hashes_b) - intersection_size)


def find_shared_positions(a: bytes, b: bytes) -> list[tuple[int, int]]:
    """Pair each position of a shared hash in ``a`` with that hash's first position in ``b``."""
    first_in_b = dict(reversed(np.frombuffer(b, FINGERPRINT_DTYPE).tolist()))
    entries = np.frombuffer(a, FINGERPRINT_DTYPE).tolist()
    return [
        (position, first_in_b[value])
        for value, position in entries
        if value in first_in_b
    ]


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and their inverses, modulo 2 ** 64."""
    factors = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(count, factor, np.uint64)) for factor in factors)


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of each sliding window, doubling the covered width on each pass."""
    window, width = min(window, len(keys)), 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys


def _drop_consecutive_duplicates(keys: np.ndarray) -> np.ndarray:
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    return keys[is_new]
