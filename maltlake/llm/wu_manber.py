"""Wu-Manber search for multiple equal-length patterns in a long sequence of symbols.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The text is split into
chunks with one cursor each. All cursors advance together, so each step is vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_SIZE = 2
_CHUNK_SIZE = 128
_SLOTS_PER_BLOCK = 4
_MIN_TABLE_BITS, _MAX_TABLE_BITS = 16, 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PatternSet:
    """Patterns, their shift table, and their indices (``numbers``) sorted by bucket key."""

    patterns: np.ndarray
    shifts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> PatternSet:
        """Build a pattern set from a matrix of non-negative symbols, one pattern per row."""
        length = patterns.shape[1]
        block_size = min(_BLOCK_SIZE, length)
        table_bits = (patterns.size * _SLOTS_PER_BLOCK).bit_length()
        table_size = 2 ** min(max(table_bits, _MIN_TABLE_BITS), _MAX_TABLE_BITS)

        # A block's shift is its minimum distance from the end of any pattern that contains it.
        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * length
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for shift in reversed(range(length - block_size + 1)):
            shifts[_block_hashes(symbols, ends - shift, block_size) % table_size] = (
                shift
            )

        keys = _bucket_keys(symbols, ends, length)
        pattern_indices = np.argsort(keys)
        return cls(patterns, shifts, keys[pattern_indices], pattern_indices)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        length = self.patterns.shape[1]
        ends = self._possible_ends(text)
        keys = _bucket_keys(text, ends, length)
        cursors, limits = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )

        starts, pattern_indices = [ends[:0]], [ends[:0]]
        while (is_active := cursors < limits).any():
            ends = ends[is_active]
            cursors = cursors[is_active]
            limits = limits[is_active]
            candidates = self.numbers[cursors]
            is_match = (
                text[ends[:, None] + np.arange(-length, 0)] == self.patterns[candidates]
            ).all(1)
            starts.append(ends[is_match] - length)
            pattern_indices.append(candidates[is_match])
            cursors = cursors + 1
        return np.concatenate(starts), np.concatenate(pattern_indices)

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Scan the text and return the candidate end offsets, where the shift is zero."""
        length = self.patterns.shape[1]
        cursors = np.arange(length, len(text) + 1, _CHUNK_SIZE)
        limits = np.minimum(cursors + _CHUNK_SIZE, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            hashes = _block_hashes(text, cursors, min(_BLOCK_SIZE, length))
            shifts = self.shifts[hashes % len(self.shifts)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)


def _block_hashes(symbols: np.ndarray, ends: np.ndarray, block_size: int) -> np.ndarray:
    """Return a 32-bit hash of the ``block_size`` symbols before each end offset."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(block_size, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes >> 32


def _bucket_keys(symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return each window's key: suffix hash in the high 32 bits, prefix hash in the low 32."""
    block_size = min(_BLOCK_SIZE, length)
    suffix_hashes = _block_hashes(symbols, ends, block_size)
    return suffix_hashes << 32 | _block_hashes(
        symbols, ends - length + block_size, block_size
    )
