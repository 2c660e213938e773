"""Check graph and fuzzy matching operators against brute force. Phones and URLs are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from maltlake.matching import queries
from maltlake.matching.listings import group_by_shared_contacts, phone_key, site_key
from maltlake.operators.components import connected_components
from maltlake.operators.pointers import follow_pointers
from maltlake.operators.spelling import fuzzy_join
from maltlake.session import get_shared_dir
from maltlake.sources.tables import read_table
from maltlake.sql import STATE_SIZES
from tests.support import to_multiset, evaluate_column_function, run_sql


def find_connected_components(edges: list[tuple]) -> list[set]:
    """Return the connected components of a graph using depth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = []
    while neighbours:
        component, stack = set(), [next(iter(neighbours))]
        while stack:
            component.add(node := stack.pop())
            stack += neighbours.pop(node, [])
        components.append(component)
    return components


def contact_groups(tables_dir: str) -> list[tuple]:
    edges = []
    for row in run_sql(
        tables_dir, "SELECT id, phone, website_url FROM breweries"
    ).to_pylist():
        phone = "".join(re.findall("[0-9]", row["phone"] or ""))
        site = re.sub("^https?://", "", (row["website_url"] or "").lower().strip(" "))
        site = site.removeprefix("www.").rstrip("/")
        contacts = [row["id"], *[phone] * (len(phone) >= 7), *[site] * ("." in site)]
        edges += [(row["id"], contact) for contact in contacts]
    groups = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_components(edges)
    ]
    return [(listing_id, min(ids), len(ids)) for ids in groups for listing_id in ids]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    edges = [
        *pairwise(range(200)),
        *((2**63 - 1, leaf) for leaf in range(-150, 0)),
        *(
            (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300))
            for _ in range(170)
        ),
        *[(5_000, 5_000), (6_000, 6_001), (6_001, 6_000)],
    ]
    expected = [
        (node, min(c), len(c))
        for c in find_connected_components(edges)
        if len(c) > 1
        for node in c
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a bigint, b bigint")).count()
        == 0
    )


def test_linked_groups_match_reference_implementation(spark, tables):
    assert to_multiset(queries.linked_listing_groups(spark, tables)) == to_multiset(
        contact_groups(tables)
    )


def test_contact_grouping_cleans_up_intermediate_tables(spark, odd_tables):
    groups_df = group_by_shared_contacts(read_table(spark, odd_tables, "breweries"))
    assert not list(Path(get_shared_dir(spark), "maltlake").glob("_staging-*"))
    assert to_multiset(groups_df) == to_multiset(contact_groups(odd_tables))


def test_phone_and_site_key_normalization(spark):
    phone_cases = {
        None: None,
        "12-34-56": None,
        "(1) 234 567": "1234567",
        "١٢٣٤٥٦٧": None,
    }
    site_cases = {
        None: None,
        "http://www.none/": None,
        " HTTPS://WWW.Oar.example// ": "oar.example",
        "www.www.oar.example/a": "www.oar.example/a",
        "www.http://oar.example": "http://oar.example",
    }
    assert evaluate_column_function(spark, phone_key, phone_cases) == phone_cases
    assert evaluate_column_function(spark, site_key, site_cases) == site_cases


@pytest.mark.parametrize("length", [0, 1, 3, 4, 15, 16, 300])
def test_follow_pointers_resolves_chains_and_detects_cycles(spark, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *((node, node + 1) for node in range(-40, -4)),
    ]
    pointers_df = spark.createDataFrame(chain + cycles, "node bigint, target bigint")
    assert to_multiset(follow_pointers(pointers_df)) == to_multiset(
        [(node, 0, node, False) for node, _ in chain]
        + [(node, None, None, True) for node, _ in cycles]
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = Random(9)
    words = {"".join(rng.choices("aab🍺", k=rng.randrange(8))) for _ in range(200)}
    words |= {"ab" * 40, "ba" * 40, "x" + "ab" * 39 + "y"}
    words_df = spark.createDataFrame([(word,) for word in words], "a string")
    expected = [
        (a, b, d)
        for a in words
        for b in words
        if (d := edit_distance(a, b)) <= max_distance
    ]
    assert to_multiset(
        fuzzy_join(words_df, "a", words_df.toDF("b"), "b", max_distance)
    ) == to_multiset(expected)


def test_spelling_suggestions_match_brute_force(spark, tables):
    state_counts = [
        tuple(row.values())
        for row in run_sql(tables, f"FROM {STATE_SIZES}").to_pylist()
    ]
    state_counts = [
        (state, count)
        for state, count in state_counts
        if len(state) >= 5 and state != "Unknown"
    ]
    expected = []
    for state, count in state_counts:
        frequent_states = ((s, n) for s, n in state_counts if n >= 10 * count)
        candidates = [
            (edit_distance(state.lower(), s.lower()), -n, s) for s, n in frequent_states
        ]
        distance, negated_count, suggestion = min(candidates, default=(3, 0, ""))
        if distance <= 2:
            expected.append((state, count, suggestion, -negated_count, distance))
    assert expected
    assert to_multiset(queries.suggest_state_spellings(spark, tables)) == to_multiset(
        expected
    )
