"""Batched byte-level BPE encoding that runs the tokenizer once per distinct word.

A pre-token never spans a transition from non-whitespace to whitespace, or from a letter to
punctuation. Text can therefore be split into chunks at these boundaries, and the chunks' token ids
concatenated. Chunks repeat across a corpus, so most are served from a cache without being encoded.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from maltlake.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_KNOWN_BYTES = 16 * 1024 * 1024
# A chunk of Latin letters is a single pre-token.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(2**8, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))
# Characters with the Unicode White_Space property, split into ASCII and multibyte.
_ASCII_SPACES = b"\t\n\v\f\r "
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_IS_SPACE = np.isin(np.arange(2**8), list(_ASCII_SPACES))
_IS_LETTER = np.isin(np.arange(2**8), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(2**8), list(string.punctuation.encode()))
_MAY_END_MULTIBYTE_SPACE = np.isin(
    np.arange(2**16),
    [int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES],
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` file, by default the 50k byte-level BPE in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if a chunk's token ids could depend on text outside the chunk.
    """
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported"
        )
    return spark.sparkContext.broadcast(definition.decode())


@dataclass(frozen=True)
class Chunks:
    """Texts split into chunks, stored as a flat ``words`` array with per-text ``offsets``."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        data, byte_offsets = to_utf8_buffers(texts)
        positions = np.flatnonzero(data[1:] < ord("A")) + 1
        byte, prev = data[positions], data[positions - 1]
        prev_two = data[positions - 2].astype(np.uint16) << 8 | prev
        after_non_space = ~(_IS_SPACE[prev] | _MAY_END_MULTIBYTE_SPACE[prev_two])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = (
            after_non_space & _IS_SPACE[byte] | _IS_LETTER[prev] & _IS_PUNCTUATION[byte]
        )
        is_boundary[byte_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(
            from_utf8_buffers(data, bounds), np.searchsorted(bounds, byte_offsets)
        )


class Encoder:
    """A tokenizer with a size-bounded cache of encoded chunks.

    Special tokens are never added, and any that appear in the input are encoded as ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = range(self._tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(i) or "") for i in ids]
        )
        self._forget()

    def counts(self, chunks: Chunks) -> np.ndarray:
        """Return the token count of each chunk."""
        return self._look_up(chunks.words)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        chunks = Chunks.of(texts)
        starts, sizes = self._look_up(chunks.words)
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[chunks.offsets],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's offset into the cached ids and token count, encoding cache misses."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget()
        encoded = words.dictionary_encode()
        # Build the hash table on this slice's chunks, which are far fewer than the cached ones.
        indices = pc.index_in(self._known, encoded.dictionary)
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[indices.drop_null().to_numpy()] = pc.indices_nonzero(
            indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = np.array(
            pc.match_substring_regex(encoded.dictionary.take(misses), _PLAIN_WORD)
        )
        for indices, encode in (
            (misses[is_plain], self._merge),
            (misses[~is_plain], self._tokenize),
        ):
            cache_idx[indices] = len(self._known) + np.arange(len(indices))
            self._learn(encoded.dictionary.take(indices), encode)
        starts = self._offsets[cache_idx]
        dict_idx = encoded.indices.to_numpy()
        return starts[dict_idx], (self._offsets[cache_idx + 1] - starts)[dict_idx]

    def _merge(self, words: pa.Array) -> Iterable[int]:
        """Encode single pre-tokens directly with the BPE model, which is three times as fast."""
        data, offsets = to_utf8_buffers(words)
        mapped = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            token.id
            for a, b in pairwise(offsets.tolist())
            for token in tokenize(mapped[a:b])
        ]

    def _tokenize(self, words: pa.Array) -> Iterable[int]:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return chain.from_iterable(encoding.ids for encoding in encodings)

    def _learn(
        self, words: pa.Array, encode: Callable[[pa.Array], Iterable[int]]
    ) -> None:
        """Encode and cache new chunks, using token byte lengths to recover chunk boundaries."""
        ids = np.fromiter(encode(words), np.uint32)
        byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        token_ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_ends
        )
        self._known = pa.concat_arrays([self._known, words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + token_ends])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    # Spark allocates one core per task, so the tokenizer must not start a thread for every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
