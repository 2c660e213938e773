"""Test bit-parallel edit distance, similarity joins and line deduplication against brute force."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from maltlake.llm.edit_distance import bounded_edit_distance
from maltlake.llm.edit_join import find_near_duplicate_ids, find_similar_strings
from maltlake.llm.line_dedup import dedupe_lines, drop_duplicate_lines
from maltlake.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

LINE = "A line that is long enough to be near."


def distance(a: str, b: str, limit: int) -> int:
    """Compute the Levenshtein distance recursively, capped at ``limit + 1``."""
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and limit):
        return min(len(a) + len(b), limit + 1)
    return 1 + min(
        distance(a[i:], b[j:], limit - 1) for i, j in ((1, 1), (1, 0), (0, 1))
    )


def mutate_text(rng: Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    seen = set()
    by_length = defaultdict(list)
    result = []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen and line.strip():
                n_exact += 1
                continue
            candidates = (
                other
                for delta in range(-2, 3)
                for other in by_length[len(line) + delta]
            )
            is_long = len(line) >= 24 and line.strip()
            if is_long and any(distance(line, other, 2) <= 2 for other in candidates):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
            by_length[len(line)] += [line] * bool(is_long)
        result.append(
            (doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return result


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_levenshtein(spark, limit):
    rng = Random(limit)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 60))) for _ in range(600)]
    pairs = [
        (text, mutate_text(rng, text, rng.randint(0, 2 * limit + 3))) for text in texts
    ]
    pairs = spark.createDataFrame(
        [*pairs, ("", ""), ("", "ab"), ("ab", "")], "a string, b string"
    )
    distance_col = bounded_edit_distance(F.col("a"), F.col("b"), limit)
    rows = pairs.select(
        distance_col, F.least(F.levenshtein("a", "b"), F.lit(limit + 1))
    ).collect()
    assert [row[0] for row in rows] == [row[1] for row in rows]


@pytest.mark.parametrize(
    ("max_edits", "bucket_rows"), [(1, 6), (2, 25), (2, 999), (3, 999)]
)
def test_similarity_join_finds_all_pairs_across_bucket_sizes(
    spark, max_edits, bucket_rows
):
    rng = Random(max_edits)
    bases = [generate_text(rng, 40)[:length] for length in (0, 3, 9, 47, 53, 96, 108)]
    texts = {
        mutate_text(rng, base, rng.randint(0, 4)) for base in bases for _ in range(50)
    }
    texts = sorted(
        texts | {f"Page {n} of the same long template" for n in range(90, 130)}
    )
    strings = spark.createDataFrame(
        [*enumerate(texts), (-1, None)], "id int, text string"
    )
    expected = [
        (later_id, earlier_id, edits)
        for earlier_id, later_id in combinations(range(len(texts)), 2)
        if (edits := distance(texts[earlier_id], texts[later_id], max_edits))
        <= max_edits
    ]
    assert to_multiset(
        find_similar_strings(strings, max_edits, bucket_rows)
    ) == to_multiset(expected)


def test_clique_returns_each_duplicate_id_once(spark):
    texts = [LINE[:pos] + "#" + LINE[pos + 1 :] for pos in range(len(LINE))]
    strings = spark.createDataFrame(enumerate(texts), "id int, text string")
    assert to_multiset(find_near_duplicate_ids(strings, 2)) == to_multiset(
        [(n,) for n in range(1, len(texts))]
    )


def test_handles_edge_cases_without_python_workers(spark):
    near_duplicate = LINE.replace("long", "lung!")
    transitive_duplicate = LINE.replace("long", "lung!!")
    long_text = generate_text(Random(13), 50_000)
    cases = [
        ((None, "first of all"), ("first of all", 1, 0, 0)),
        ((1, f"{LINE}\n\nshort\n \n{LINE}"), (f"{LINE}\n\nshort\n ", 5, 1, 0)),
        ((2, f"shirt\n\n{near_duplicate}\nshort\nfirst of all"), ("shirt\n", 5, 2, 1)),
        ((3, transitive_duplicate), ("", 1, 0, 1)),
        ((4, None), (None, 0, 0, 0)),
        ((5, ""), ("", 1, 0, 0)),
        *[((6, "twice\nshort"), ("twice", 2, 1, 0))] * 2,
        ((6, "short\nsame id"), ("same id", 2, 1, 0)),
        ((7, long_text), (long_text, 1, 0, 0)),
        ((8, f"x{long_text}x\n" + "again\n" * 50_000), ("again\n", 50_002, 49_999, 1)),
    ]
    result = dedupe_lines(
        with_conflicting_columns(documents(spark, (row for row, _ in cases)))
    )
    assert to_multiset(result) == to_multiset(
        [(row[0], *expected) for row, expected in cases]
    )
    assert not uses_python_workers(result)


def test_dedup_matches_brute_force_on_near_duplicates(spark):
    rng = Random(14)
    base_lines = [generate_text(rng, rng.randint(1, 12)) for _ in range(60)]
    lines = [
        mutate_text(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(600)
    ]
    rows = [(n, "\n".join(lines[n::120])) for n in range(120)]
    assert to_multiset(dedupe_lines(documents(spark, rows))) == to_multiset(
        reference_dedup(rows)
    )


def test_drops_fully_duplicated_documents_and_preserves_columns(spark):
    def create_docs(rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
        return with_conflicting_columns(docs)

    unchanged = [(1, "one\ntwo", None), (4, None, None), (5, " ", 1)]
    result = drop_duplicate_lines(
        create_docs([*unchanged, (2, "two\n\none", 8), (3, "one\nthree", 9)])
    )
    expected = create_docs([*unchanged, (3, "three", 5)])
    assert result.dtypes == expected.dtypes and to_multiset(result) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).count() == 0


def test_dedup_matches_brute_force_on_smallest_sample(spark, sample_tables):
    sf_dir = f"{sample_tables}/../sf0.001"
    expected = reference_dedup(read_sample_rows(sf_dir, "documents", "doc_id", "text"))
    assert to_multiset(deduplicated_lines(spark, sf_dir)) == to_multiset(expected)
