"""Test winnowing against a naive sliding-window reference and verify its match guarantees."""

from __future__ import annotations

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maltlake.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    fingerprint_similarity,
    find_shared_positions,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

SMALL_SCHEME = Winnowing(gram=4, window=5)


def reference_winnow(hashes: list[int], window_size: int) -> list[tuple[int, int]]:
    positions = range(len(hashes))
    windows = [
        positions[start : start + window_size]
        for start in positions[: max(len(hashes) - window_size + 1, 1)]
    ]
    min_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(min_positions)]


def fingerprint(text: str | None, scheme: Winnowing = Winnowing()) -> bytes:
    return scheme.marks(text or "").tobytes()


@settings(deadline=None)
@given(st.text("ab😀\0", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_selects_rightmost_minimum_ngram_hash_per_window(text, ngram_size, window_size):
    starts = range(len(text))[: max(len(text) - ngram_size + 1, 1)]
    scheme = Winnowing(ngram_size, window_size)
    hashes = [
        scheme.gram_hashes(text[start : start + ngram_size]).item() for start in starts
    ]
    assert scheme.marks(text).tolist() == reference_winnow(hashes, window_size)


def test_long_text_matches_unchunked_reference():
    text = generate_text(Random(9), 30_000)
    assert SMALL_SCHEME.marks(text).tolist() == reference_winnow(
        SMALL_SCHEME.gram_hashes(text).tolist(), 5
    )


@settings(deadline=None)
@given(
    st.text(min_size=8, max_size=8),
    st.lists(st.text(max_size=20), min_size=4, max_size=4),
)
def test_always_finds_shared_passage_at_guarantee_threshold(passage, padding):
    text_a = padding[0] + passage + padding[1]
    text_b = padding[2] + passage + padding[3]
    positions = find_shared_positions(
        fingerprint(text_a, SMALL_SCHEME), fingerprint(text_b, SMALL_SCHEME)
    )
    assert any(
        len(padding[0]) <= pos_a <= len(padding[0]) + 4 for pos_a, _ in positions
    )
    assert all(
        text_a[pos_a : pos_a + 4] == text_b[pos_b : pos_b + 4]
        for pos_a, pos_b in positions
    )


def test_similarity_reflects_text_overlap():
    text = generate_text(Random(10), 3_000)
    other_text = generate_text(Random(11), 3_000)
    quarter_len = len(text) // 4
    assert (
        0.55
        < fingerprint_similarity(
            fingerprint(text),
            fingerprint(text[:-quarter_len] + other_text[:quarter_len]),
        )
        < 0.65
    )
    assert fingerprint_similarity(fingerprint(text), fingerprint(other_text)) < 0.01
    assert (
        fingerprint_similarity(b"", b""),
        fingerprint_similarity(b"", fingerprint("a")),
    ) == (1, 0)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "é"), (3, "twice"), (3, "twice")]
    rows += [(4, generate_text(Random(12), 400_000))]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = []
    for doc_id, text in rows:
        prefix = (text or "")[:200]
        text_fp = fingerprint(text)
        prefix_fp = fingerprint(prefix)
        expected.append(
            (
                doc_id,
                len(text or ""),
                text_fp,
                prefix,
                prefix_fp,
                fingerprint_similarity(text_fp, prefix_fp),
            )
        )
    assert to_multiset(
        fingerprint_documents(docs, {"head": F.substring("text", 1, 200)})
    ) == to_multiset(expected)
    assert fingerprint_documents(docs.limit(0)).count() == 0
