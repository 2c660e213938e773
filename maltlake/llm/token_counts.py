"""Maintain exact token counts incrementally, without re-encoding a whole document after edits.

Each document has a segment tree whose leaves cover consecutive, complete pre-tokens and whose nodes
store character and token counts. An edit is located by descending on the character counts. Only
the affected leaves are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from maltlake.llm.batches import (
    select_id_and_text,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    text_or_empty,
)
from maltlake.llm.tokens import Chunks, Encoder, broadcast_tokenizer, worker_encoder

LEAF_CHARS = 128

_SUM_TYPE = np.dtype("<i4")
_EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"
_TREES_SCHEMA = "doc_id long, text string, n_tokens long, tree binary"


def build_token_trees(
    docs: DataFrame, leaf_chars: int = LEAF_CHARS, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``(doc_id, text, n_tokens, tree)`` for every row, the state to persist between edits.

    Null text becomes an empty string with no tokens. Null and duplicate ids are preserved, and
    other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_trees(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        leaves_per_doc = _build_leaves(
            worker_encoder(tokenizer.value), texts, leaf_chars
        )
        trees = [SegmentTree.of(leaves) for leaves in leaves_per_doc]
        return (
            doc_ids,
            texts,
            [tree.tokens for tree in trees],
            [tree.to_bytes() for tree in trees],
        )

    return map_slices(select_id_and_text(docs), build_trees, _TREES_SCHEMA)


def apply_edits(
    trees: DataFrame,
    edits: Column,
    leaf_chars: int = LEAF_CHARS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply edits to each text and its tree, adding ``n_tokens_before`` and ``reencoded_chars``.

    ``edits`` is an array of ``(start, end, replacement)`` per row, with end-exclusive code point
    offsets into the original text. Out-of-range offsets are clamped. Edits are applied in ascending
    start order, with ties in array order, and are trimmed where they overlap an earlier edit.
    A null end inserts, a null replacement deletes, and a null start, edit or array is a no-op.
    The tokenizer must be the one that built the trees. The result can be edited again.
    """
    tokenizer = broadcast_tokenizer(trees.sparkSession, tokenizer_path)

    def edit(
        doc_ids: pa.Array, texts: pa.Array, blobs: pa.Array, doc_edits: pa.Array
    ) -> tuple:
        rows = zip(texts.to_pylist(), blobs.to_pylist(), doc_edits.to_pylist())
        revisions = [
            _Revision(t, SegmentTree.from_bytes(b), e or []) for t, b, e in rows
        ]
        n_tokens_before = [revision.tree.tokens for revision in revisions]
        new_texts = pa.array(
            [region.text for r in revisions for region in r.regions], pa.string()
        )
        leaves = iter(
            _build_leaves(worker_encoder(tokenizer.value), new_texts, leaf_chars)
        )
        for revision in revisions:
            revision.mend_tree([next(leaves) for _ in revision.regions])
        return (
            doc_ids,
            [revision.new_text() for revision in revisions],
            [revision.tree.tokens for revision in revisions],
            [revision.tree.to_bytes() for revision in revisions],
            n_tokens_before,
            [
                sum(len(region.text) for region in revision.regions)
                for revision in revisions
            ],
        )

    inputs = trees.select("doc_id", text_or_empty(), "tree", edits.cast(_EDITS_SCHEMA))
    inputs = inputs.toDF("doc_id", "text", "tree", "edits")
    return map_slices(
        inputs, edit, f"{_TREES_SCHEMA}, n_tokens_before long, reencoded_chars long"
    )


class SegmentTree:
    """Sums of ``(characters, tokens)`` in heap order: node ``i`` has children ``2i`` and ``2i+1``.

    The leaf level is zero-padded to a power of two.
    """

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes

    @classmethod
    def of(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), _SUM_TYPE))
        tree.replace(0, width, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(data, _SUM_TYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self.nodes.tobytes()

    @property
    def tokens(self) -> int:
        return self.nodes.item(1, 1)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return ``(index, start, end)`` of the leaf at a character offset, clamped to the text."""
        width, node, start = len(self.nodes) // 2, 1, 0
        offset = min(max(offset, 0), self.nodes.item(1, 0) - 1)
        while node < width:
            node *= 2
            if offset >= start + (left_chars := self.nodes.item(node, 0)):
                node, start = node + 1, start + left_chars
        return node - width, start, start + self.nodes.item(node, 0)

    def replace(self, first: int, limit: int, leaves: np.ndarray) -> None:
        """Replace the leaves in ``[first, limit)`` and update their ancestors' sums.

        New leaves that overflow the range are merged in pairs. If the leaf count more than
        doubles, the tree is rebuilt instead.
        """
        width = len(self.nodes) // 2
        n_slots = limit - first
        low, high = width + first, width + limit
        if len(leaves) > 2 * n_slots:
            spliced = np.concatenate([self.nodes[width:low], leaves, self.nodes[high:]])
            n_used = np.flatnonzero(spliced[:, 0])[-1] + 1
            self.nodes = SegmentTree.of(spliced[:n_used]).nodes
            return
        if len(leaves) > n_slots:
            leaves = np.add.reduceat(leaves, np.arange(0, len(leaves), 2))
        self.nodes[low:high] = 0
        self.nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.nodes[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self.nodes[low:high])


@dataclass
class _Region:
    """A leaf range ``[first, limit)``, its character range ``[start, end)``, and its edits."""

    first: int
    limit: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)
    text: str = ""


class _Revision:
    """A document with its edits grouped into non-overlapping regions."""

    def __init__(self, text: str, tree: SegmentTree, edits: list[dict | None]) -> None:
        self._text = text
        self.tree = tree
        self.regions = []
        valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
        end = 0
        for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
            start = min(max(edit["start"], end), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            self._add(start, end, edit["replacement"] or "")
        for region in self.regions:
            region.text = _splice(text, region.start, region.end, region.edits)

    def mend_tree(self, leaves_per_region: list[np.ndarray]) -> None:
        """Replace each region's leaves, in reverse order so earlier leaf indices remain valid."""
        for region, leaves in zip(reversed(self.regions), reversed(leaves_per_region)):
            self.tree.replace(region.first, region.limit, leaves)

    def new_text(self) -> str:
        regions = ((region.start, region.end, region.text) for region in self.regions)
        return _splice(self._text, 0, len(self._text), regions)

    def _add(self, start: int, end: int, replacement: str) -> None:
        # A leaf boundary is valid only while the characters on both sides are unchanged, so also
        # re-encode the leaves containing the characters just before and after the edit.
        (first, low, _), (last, _, high) = self.tree.locate(
            start - 1
        ), self.tree.locate(end)
        if not self.regions or first >= self.regions[-1].limit:
            self.regions.append(_Region(first, last + 1, low, high))
        region = self.regions[-1]
        region.limit, region.end = last + 1, high
        region.edits.append((start, end, replacement))


def _splice(
    text: str, low: int, high: int, edits: Iterable[tuple[int, int, str]]
) -> str:
    """Return the text from ``low`` to ``high`` with sorted, disjoint edits applied."""
    parts = []
    for start, end, replacement in edits:
        parts += [text[low:start], replacement]
        low = end
    return "".join([*parts, text[low:high]])


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_chars: int
) -> list[np.ndarray]:
    """Return each text's leaves as rows of ``(characters, tokens)`` counts."""
    chunks = Chunks.of(texts)
    char_offsets = sizes_to_offsets(pc.utf8_length(chunks.words).to_numpy())
    token_offsets = sizes_to_offsets(encoder.counts(chunks))
    leaf_ids = (
        char_offsets[:-1]
        - char_offsets[chunks.offsets[offsets_to_parent_indices(chunks.offsets)]]
    ) // leaf_chars
    is_boundary = np.ones(len(char_offsets), bool)
    is_boundary[1:-1] = leaf_ids[1:] != leaf_ids[:-1]
    is_boundary[chunks.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    leaves = np.column_stack(
        [np.diff(char_offsets[bounds]), np.diff(token_offsets[bounds])]
    )
    return [
        leaves[low:high]
        for low, high in pairwise(np.searchsorted(bounds, chunks.offsets))
    ]
