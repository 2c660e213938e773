"""Test Jaccard similarity by block matrix product against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from maltlake.llm.incidence import count_private_grams
from maltlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_documents,
)
from maltlake.llm.queries import SHINGLE_COMPONENTS_SQL, near_duplicate_components
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(len(words))[: max(len(words) - width + 1, 1)]
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    """Build borderline near-duplicate groups with a shared passage, plus a long overlap chain."""
    rng = Random(17)
    passage, texts = generate_text(rng, 12), []
    for n_copies in (120, 15, 15, 3, 2, 2, 1, 1):
        base_words = f"{passage} {generate_text(rng, rng.randint(40, 120))}".split()
        for _ in range(n_copies):
            words = list(base_words)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = generate_text(
                    rng, rng.randint(0, 2)
                ).split()
            texts.append(" ".join(words))
    chain = generate_text(rng, 200).split()
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 3)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "percent", "tile_rows"), [(3, 90, 8), (5, 80, 512), (1, 50, 40)]
)
def test_groups_match_connected_components(spark, corpus, words, percent, tile_rows):
    sets = {doc_id: shingles(text, words) for doc_id, text in corpus.items()}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in brute_force_similar_pairs(sets, percent):
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    docs = documents(spark, corpus.items())
    result = find_near_duplicate_groups(
        docs, SimilarityConfig(words, percent), tile_rows
    )
    assert to_multiset(result) == to_multiset(
        [(n, len(sets[n]), min(groups[n])) for n in sets]
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    sets = {doc_id: shingles(text, 5) for doc_id, text in corpus.items()}
    canonical_ids = {
        ngrams: doc_id for doc_id, ngrams in sorted(sets.items(), reverse=True)
    }
    edges, members = find_similar_documents(
        documents(spark, corpus.items()), tile_rows=16
    )
    assert to_multiset(edges) == to_multiset(
        brute_force_similar_pairs(
            {doc_id: ngrams for ngrams, doc_id in canonical_ids.items()}, 80
        )
    )
    assert to_multiset(members) == to_multiset(
        [(doc_id, canonical_ids[ngrams]) for doc_id, ngrams in sets.items()]
    )


@pytest.mark.parametrize(
    "fan_out", [2, 3, 7], ids=["three steps", "two steps", "one step"]
)
def test_counts_ngrams_unique_to_each_document_across_blocks(spark, corpus, fan_out):
    sets = {doc_id: shingles(text, 3) for doc_id, text in corpus.items()}
    expected = {
        n: len(sets[n].difference(*(sets[m] for m in sets if m != n))) for n in sets
    }
    docs = documents(spark, corpus.items())
    counts = count_private_grams(docs, 3, 700, block_entries=100, fan_out=fan_out)
    assert to_multiset(counts) == to_multiset(
        [(doc_id, count) for doc_id, count in expected.items() if count]
    )


def test_edge_cases_match_expected_groups(spark):
    twelve_words = "a b c d e f g h i j k l"
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        *[((n, text), (0, n)) for n, text in enumerate([None, None, "", " \t\n"])],
        ((10, "Two\x0bWORDS "), (1, 10)),
        ((11, "two words"), (1, 10)),
        ((12, "two\xa0words"), (1, 12)),
        ((13, "É"), (1, 13)),
        ((14, "é"), (1, 14)),
        ((20, twelve_words), (10, 20)),
        ((21, twelve_words[:-2]), (9, 20)),
        ((22, twelve_words[4:]), (8, 22)),
        ((30, long_text), (199_998, 30)),
        ((2**63 - 1, f"{long_text} more"), (199_999, 30)),
    ]
    rows = [
        *(row for row, _ in cases),
        (None, twelve_words),
        (21, twelve_words[:-2]),
        (20, "x y z w"),
    ]
    result = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(3, 90)
    )
    assert to_multiset(result) == to_multiset(
        [(row[0], *expected) for row, expected in cases]
    )


def test_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = generate_text(Random(18), 100)
    rows = [
        (7, text),
        (2, f"{text} more"),
        (8, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        docs.where("doc_id IS NULL OR doc_id < 5")
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_match_sql_on_sample_data(spark, sample_tables):
    groups = near_duplicate_components(spark, sample_tables)
    assert_matches_sql(groups, sample_tables, SHINGLE_COMPONENTS_SQL)
