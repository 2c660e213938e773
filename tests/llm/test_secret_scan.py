"""Test secret scanning against a plain regex search. All credentials here are fake."""

from __future__ import annotations

import operator
import re
from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maltlake.llm.queries import secret_spans
from maltlake.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, find_secrets
from maltlake.llm.trigrams import (
    BooleanQuery,
    Query,
    build_trigram_index,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpus import (
    documents,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "MADEUP00" * 2
# Simplified equivalents of the base rules: match greedily, then filter by minimum length.
PLAIN_RULES = (
    BASE_RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", min_chars=16),
    Rule("hex", "[0-9a-f]+", min_chars=32),
)


def reference_secret_spans(
    text: str | None, rules=DEFAULT_RULES
) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span(0 if rule.whole_match else rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text: str, query: Query) -> bool:
    if isinstance(query, BooleanQuery):
        combine = all if query.join is operator.and_ else any
        return combine(matches_query(text, subquery) for subquery in query.parts)
    return query is None or query in text.lower()


def test_finds_expected_spans(spark):
    expected = {
        f'😀 Token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
        f"é{KEY}, AKIASHORT": [("access", 1, 21)],
        "token=token = abcdefghij": [],
        "API_KEY':'made-up-value passwd=short": [("assign", 0, 23)],
        "see ftp://ann:made-up@host.invalid": [("url_password", 14, 21)],
        "Bearer " + "m" * 20: [("bearer", 7, 27)],
        "eyJmade.eyJup.here": [("web_token", 0, 18)],
        "-----BEGIN PRIVATE KEY-----\nMADEUP\n-----END": [("private_key", 0, 35)],
    }
    secrets_df = find_secrets(documents(spark, enumerate(expected)))
    assert to_multiset(secrets_df) == to_multiset(list(enumerate(expected.values())))
    assert not uses_python_workers(secrets_df)


def test_value_only_spans_break_ties_by_rule_order(spark):
    value_rule = replace(BASE_RULES[0], whole_match=False)
    hex_rule = BASE_RULES[2]
    docs = documents(spark, [(1, f'😀 Token = "{HEX}" passwd=short')])
    spans = [("assign", 11, 43), ("hex", 11, 43)]
    assert to_multiset(find_secrets(docs, [value_rule, hex_rule])) == to_multiset(
        [(1, spans)]
    )
    assert to_multiset(find_secrets(docs, [hex_rule, value_rule])) == to_multiset(
        [(1, spans[::-1])]
    )


def test_random_and_edge_case_rows_match_full_scan(spark):
    rng = Random(1)
    fragments = [
        "PassWord",
        "secret",
        "apikey",
        "toKen",
        "ſecret",
        "AKIA",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    fragments += ["é😀", "İ", HEX[:17], KEY[4:13], "x/y+z"]
    rows = [(i * 7 - 900, "".join(rng.choices(fragments, k=60))) for i in range(300)]
    rows += [(5_000, None), (5_001, ""), (None, KEY), (None, None), (2**63 - 1, KEY)]
    rows += [
        (5_002, KEY),
        (5_002, KEY),
        (5_002, "clean"),
        (5_003, f"é {HEX} " * 20_000 + KEY),
    ]
    secrets_df = find_secrets(
        with_conflicting_columns(documents(spark, rows)), BASE_RULES
    )
    assert to_multiset(secrets_df) == to_multiset(
        [(doc_id, reference_secret_spans(text, PLAIN_RULES)) for doc_id, text in rows]
    )


def test_empty_table_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).count() == 0


def test_only_rules_without_trigrams_scan_unindexed_documents(spark):
    docs = documents(spark, [(1, f"{KEY} {HEX}"), (2, f"{KEY} {HEX}")])
    secrets_df = find_secrets(
        docs, BASE_RULES, index=build_trigram_index(docs.where("doc_id = 1"))
    )
    assert to_multiset(secrets_df.select("doc_id", "spans.kind")) == to_multiset(
        [(1, ["access", "hex"]), (2, ["hex"])]
    )


def test_partial_index_is_subset_of_full_index(spark):
    docs = documents(
        spark, [(0, "A😀b\nc"), (1, "a😀B"), (-1, "a😀b"), (64, "ab"), (65, None)]
    )
    postings = [("a😀b", 0, 3), ("a😀b", -1, -(2**63)), ("b\nc", 0, 1)]
    assert to_multiset(build_trigram_index(docs)) == to_multiset(
        [*postings, ("😀b\n", 0, 1)]
    )
    assert to_multiset(
        build_trigram_index(docs, only={"a😀b", "b\nc", "zzz"})
    ) == to_multiset(postings)


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("ab_?cd", {"ab_", "b_c", "_cd", "abc", "bcd"}),
        ("(abc)+.[Xx]yz", {"abc", "xyz"}),
        ("[0-9a-f]{32,}", set()),
        ("abc|de", set()),
        ("(abc)*", set()),
        ("a[^bc]d", set()),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert trigrams_in(build_trigram_query(pattern)) == trigrams


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "Bc", "abc", "dEfg", "[ab]", "[^a]", "[^ab]", "[a-z]", ".", r"\d"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=150)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet=st.characters(codec="ascii"))
    )
    assert matches_query(text, build_trigram_query(pattern))


def test_report_matches_reference_on_sample_documents(spark, sample_tables):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        base_spans = reference_secret_spans(text, PLAIN_RULES)
        counts = [
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in PLAIN_RULES
        ]
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(reference_secret_spans(text)))
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(secret_spans(spark, sample_tables)) == to_multiset(expected)


def test_report_spans_full_assignments_but_applies_min_length_to_values(
    spark, tmp_path
):
    cases = [
        ("token=12345678", (1, 0, 0), "assign:0:14"),
        ("password = '1234567'", (0, 0, 0), ""),
        (
            "secret=x é😀 PASSWD: made-up1 apiKey=made-up2",
            (2, 0, 0),
            "assign:12:28,assign:29:44",
        ),
        (f'{{"api_key": "{KEY}"}}', (1, 1, 0), "assign:2:33,access:13:33"),
        (f"{HEX}apikey={HEX}", (1, 0, 2), "hex:0:33,assign:32:71,hex:39:71"),
        (None, (0, 0, 0), ""),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert to_multiset(secret_spans(spark, str(tmp_path))) == to_multiset(expected)
