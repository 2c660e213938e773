"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maltlake.llm.decontamination import drop_contaminated, find_contamination
from maltlake.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from maltlake.llm.wu_manber import PatternSet
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    ids_by_ngram = {}
    for item_id, item in items:
        item = tokenize(item)
        for start in range(max(len(item) - 12, min(len(item), 1))):
            ids_by_ngram.setdefault(item[start : start + 13], set()).add(item_id)
    words = tokenize(text)
    hits = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ids_by_ngram:
                hits.update(range(start, start + length))
                matched_ids |= ids_by_ngram[words[start : start + length]]
    return (
        len(words),
        sorted(hits),
        sorted(matched_ids - {None}),
        0 < len(words) <= 20 * len(hits),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(2)


@settings(deadline=None)
@given(st.integers(1, 6), st.integers(2, 5), st.integers(0, 700), st.integers(0, 2**32))
def test_wu_manber_finds_all_occurrences(length, vocab_size, size, seed):
    rng = np.random.default_rng(seed)
    patterns, text = (
        rng.integers(vocab_size, size=shape) for shape in ((6, length), size)
    )
    expected = [
        (start, pattern_id)
        for start in range(size - length + 1)
        for pattern_id, pattern in enumerate(patterns.tolist())
        if text[start : start + length].tolist() == pattern
    ]
    assert sorted(zip(*PatternSet.of(patterns).find(text))) == expected


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = Random(2)
    long_item = generate_text(rng, 30)
    other_item = generate_text(rng, 14)
    items = [
        (10, long_item),
        (9, f"{long_item} {other_item}"),
        (9, other_item),
        (3, "Short, ITEM"),
        (4, "lone"),
    ]
    items += [(5, None), (6, " ?! "), (None, "nameless item"), (7, "la " * 20)]
    fragments = long_item.split()[:12], long_item.split()[12:24]
    texts = [
        long_item,
        f"{generate_text(rng, 900)} {other_item}",
        "a short-item! Lone É",
        "la " * 40,
        None,
        "",
    ]
    texts += [
        *map(" ".join, fragments),
        "nameless_item",
        "lonely",
        f"{generate_text(rng, 300_000)} {long_item}",
    ]
    texts += ["lone" + " x" * 19, "lone" + " x" * 20]
    rows = [*enumerate(texts), (0, long_item), (0, "another text"), (None, "lone")]
    docs = with_conflicting_columns(documents(spark, rows))
    result = find_contamination(docs, benchmark(spark, items), block_bytes=block_bytes)
    assert to_multiset(result) == to_multiset(
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in set(rows)]
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "two words")])
    items = benchmark(spark, [(1, "two")])
    assert to_multiset(find_contamination(docs, items.limit(0))) == to_multiset(
        [(1, 2, [], [], False)]
    )
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_keeps_clean_documents_and_preserves_columns(spark):
    rows = [(1, "the answer"), (2, "a question"), (3, None), (None, "The Answer!")]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, "the answer")]))
    assert to_multiset(clean_docs) == to_multiset(docs.where("doc_id > 1"))


def test_overlap_report_matches_sql_on_sample_data(spark, sample_tables):
    report = benchmark_overlap(spark, sample_tables)
    assert_matches_sql(report, sample_tables, BENCHMARK_OVERLAP_SQL)
    assert 0 < report.where("contaminated").count() < report.where("n_hit > 0").count()
