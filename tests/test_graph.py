"""Test graph algorithms against brute-force references on a graph with a hub, a long chain and a clique."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from playcut.graph.communities import find_communities
from playcut.graph.components import connected_components
from playcut.graph.cores import compute_core_numbers
from playcut.graph.distances import find_nearest_sources
from playcut.graph.links import Links
from playcut.graph.rank import page_rank
from tests.helpers import to_multiset, create_df, get_physical_plan


def generate_edges():
    rng = random.Random(11)
    hub_neighbours = [f"n{n}" for n in range(30)]
    return [
        *(("hub", node) for node in hub_neighbours),
        *rng.sample(list(combinations(hub_neighbours, 2)), 40),
        *pairwise(f"chain{n}" for n in range(14)),
        *combinations(["chain0", "c1", "c2", "c3", "c4"], 2),
        ("x", "y"),
    ]


EDGES = generate_edges()


def build_adjacency():
    adjacency = defaultdict(set)
    for a, b in EDGES:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_hop_distances(source):
    adjacency = build_adjacency()
    hops = {source: 0}
    queue = [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def edges(spark, as_if_large):
    return create_df(spark, EDGES, "a string, b string")


def test_connected_components_match_bfs(edges):
    expected = [
        (node, min(compute_hop_distances(node)), len(compute_hop_distances(node)))
        for node in build_adjacency()
    ]
    assert to_multiset(connected_components(edges)) == to_multiset(expected)


def test_core_numbers_match_peeling_algorithm(edges):
    adjacency = build_adjacency()
    remaining = set(build_adjacency())
    core_number = 0
    expected = []
    while remaining:
        node = min(remaining, key=lambda node: len(adjacency[node] & remaining))
        core_number = max(core_number, len(adjacency[node] & remaining))
        expected.append((node, len(adjacency[node]), core_number))
        remaining.remove(node)
    assert to_multiset(compute_core_numbers(edges)) == to_multiset(expected)


def test_nearest_source_ties_are_broken_by_smallest_id(spark, edges):
    sources = ["n3", "n20", "chain4", "chain10", "alone"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in compute_hop_distances(source).items():
            candidates_by_node[node].append((hops, source))
    actual_df = find_nearest_sources(
        edges, create_df(spark, zip(sources), "node string")
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_page_rank_matches_power_iteration(spark, as_if_large):
    weighted_edges = [
        (a, b, 1 + n % 4)
        for n, (a, b) in enumerate([*EDGES, ("y", "x"), ("n7", "hub")])
    ]
    nodes = list(build_adjacency())
    out_weights = Counter()
    for source, _, weight in weighted_edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for source, target, weight in weighted_edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual_rows = page_rank(
        create_df(
            spark, weighted_edges, "node string, neighbour string, weight bigint"
        ),
        iterations=7,
    ).collect()
    assert {row.node: row.score for row in actual_rows} == pytest.approx(
        scores, abs=1e-12
    )
    assert {row.node: row.in_degree for row in actual_rows if row.in_degree} == Counter(
        target for _, target, _ in weighted_edges
    )


def test_hub_does_not_merge_cliques_into_one_community(spark, either_size):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcd"]
    weighted_edges = [
        (*pair, 5) for clique in cliques for pair in combinations(clique, 2)
    ]
    weighted_edges += [(node, "hub", 1) for clique in cliques for node in clique]
    actual_rows = find_communities(
        create_df(spark, weighted_edges, "a string, b string, weight int")
    ).collect()
    community_by_node = {row.node: row.name for row in actual_rows}
    assert [{community_by_node[node] for node in clique} for clique in cliques] == [
        {clique[0]} for clique in cliques
    ]
    assert {row.name: row.size for row in actual_rows} == Counter(
        community_by_node.values()
    )


def test_joining_all_node_labels_does_not_broadcast(spark):
    links = Links.both_ways(
        create_df(spark, [("a", "b"), ("b", "c")], "a string, b string")
    )
    labels_df = create_df(
        spark, [("a", "x"), ("b", "x"), ("c", "y")], "node string, label string"
    )
    contracted_df = links.between(labels_df)
    assert to_multiset(contracted_df) == to_multiset(
        [("x", "x"), ("x", "x"), ("x", "y"), ("y", "x")]
    )
    assert "Broadcast" not in get_physical_plan(contracted_df)
