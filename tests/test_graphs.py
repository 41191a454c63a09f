"""Tests comparing graph operators with brute-force results on long chains, cycles and hubs."""

from collections import defaultdict
from random import Random

import pytest

from forgelake.operators.ancestry import find_roots
from forgelake.operators.centrality import bipartite_rank
from forgelake.operators.components import connected_components
from forgelake.operators.hubs import HubIndex
from forgelake.operators.similarity import nearest_by_overlap
from tests.comparing import collect_rows


def grouped(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def generate_memberships(seed: int, hubs: int) -> set[tuple[int, int]]:
    """Generate (item, member) edges: 40 low-degree items, one item with most members, and hubs linked to half the items."""
    rng = Random(seed)
    random_edges = {(rng.randrange(40), rng.randrange(60)) for _ in range(120)}
    popular_item_edges = {(0, member) for member in range(50)}
    return (
        random_edges
        | popular_item_edges
        | {
            (item, -hub)
            for hub in range(1, hubs + 1)
            for item in rng.sample(range(50), 25)
        }
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node + 1, node) for node in range(70)]
    star = [(node, 100) for node in range(101, 130)]
    cycle_with_tail = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 203)]
    edges_df = spark.createDataFrame(
        chain + star + cycle_with_tail, "node bigint, parent bigint"
    )
    assert collect_rows(find_roots(edges_df)) == [
        *((node, 0, node) for node in range(71)),
        (100, 100, 0),
        *((node, 100, 1) for node in range(101, 130)),
        *((node, None, None) for node in range(200, 205)),
    ]


def test_connected_components_handles_chains_hubs_and_cycles(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(node, 200) for node in range(201, 260)]
    other_edges = [
        (120, 259),
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
        (400, 400),
        (500, None),
    ]
    labels_df = connected_components(
        spark.createDataFrame(
            chain + star + other_edges, "node bigint, neighbour bigint"
        )
    )
    components = grouped(collect_rows(labels_df, "component", "node"))
    assert sorted(components.values(), key=min) == [
        {*range(121), *range(200, 260)},
        {300, 301, 302},
    ]
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize("rows_per_salt", [5, 10_000], ids=["salted", "plain"])
def test_bipartite_rank_matches_power_iteration(spark, rows_per_salt):
    edges = generate_memberships(seed=1, hubs=2)
    members_by_item = grouped(edges)
    items_by_member = grouped((member, item) for item, member in edges)
    scores = dict.fromkeys(members_by_item, 1 / len(members_by_item))
    for _ in range(6):
        member_scores = {
            member: sum(scores[i] / len(members_by_item[i]) for i in items)
            for member, items in items_by_member.items()
        }
        contributions = {
            item: sum(member_scores[m] / len(items_by_member[m]) for m in members)
            for item, members in members_by_item.items()
        }
        scores = {
            item: 0.15 / len(scores) + 0.85 * contribution
            for item, contribution in contributions.items()
        }

    settings_before = spark.conf.getAll
    ranked_df = bipartite_rank(
        spark.createDataFrame(list(edges), "item bigint, member bigint"),
        6,
        0.85,
        rows_per_salt,
    )
    assert dict(collect_rows(ranked_df, "item", "score")) == pytest.approx(
        scores, rel=1e-12
    )
    assert dict(collect_rows(ranked_df, "item", "members")) == {
        item: len(members) for item, members in members_by_item.items()
    }
    assert spark.conf.getAll == settings_before


def assert_nearest_are_exact(spark, edges: set[tuple[int, int]]) -> None:
    members_by_item, expected = grouped(edges), []
    for item, members in members_by_item.items():
        overlaps = {
            other: len(members & other_members)
            for other, other_members in members_by_item.items()
            if other != item
        }
        ranked = sorted(
            (-n / len(members | members_by_item[other]), other, n)
            for other, n in overlaps.items()
            if n >= 2
        )
        expected += [
            (item, other, rank, overlap, -neg_jaccard)
            for rank, (neg_jaccard, other, overlap) in enumerate(ranked[:3], 1)
        ]

    edges_df = spark.createDataFrame(list(edges), "item bigint, member bigint")
    assert collect_rows(
        nearest_by_overlap(edges_df, count=3, min_shared=2, hub_degree=10)
    ) == sorted(expected)


@pytest.mark.parametrize("hubs", [1, 5, 70])
def test_nearest_neighbours_are_exact_without_expanding_hubs(spark, hubs):
    assert_nearest_are_exact(spark, generate_memberships(seed=hubs, hubs=hubs))


def test_nearest_neighbours_are_exact_when_duplicate_member_sets_are_pruned(spark):
    shared_member_edges = {
        (item, member) for item in range(100, 130) for member in (1, 2, 3)
    }
    unique_member_edges = {(item, 1_000 + item) for item in range(100, 130, 2)}
    assert_nearest_are_exact(
        spark,
        generate_memberships(seed=2, hubs=2)
        | shared_member_edges
        | unique_member_edges,
    )


def test_identical_member_sets_avoid_all_pairs_join(spark):
    # A self-join on member would produce ten billion rows.
    edges_df = spark.range(10_000 * 100).selectExpr(
        "id div 100 AS item", "id % 100 AS member"
    )
    nearest_df = nearest_by_overlap(edges_df, count=1, min_shared=2)
    assert collect_rows(nearest_df) == [
        (item, 0 if item else 1, 1, 100, 1.0) for item in range(10_000)
    ]


@pytest.mark.parametrize("last", [200, 3_100], ids=["few others", "close communities"])
def test_candidate_pairs_are_pruned_with_many_independent_hubs(
    spark, monkeypatch, last
):
    rng = Random(3)
    pair_counts = []
    original_candidates = HubIndex._candidates
    edges = {(item, hub) for hub in range(80) for item in rng.sample(range(600), 150)}
    edges |= {
        (member % 60 * 10 + item, member)
        for member in range(100, last)
        for item in rng.sample(range(10), 6)
    }

    def spy_on_candidates(*args):
        pairs_df = original_candidates(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(HubIndex, "_candidates", spy_on_candidates)
    monkeypatch.setattr("forgelake.operators.hubs._BLOCK_ITEMS", 64)
    assert_nearest_are_exact(spark, edges)
    assert pair_counts and sum(pair_counts) < 80 * 150**2 / 20
