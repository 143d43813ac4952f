"""Multi-source shortest paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.links import Links
from playcut.operators.joins import checkpoint_and_measure


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `(node, hops, source)` for all nodes reachable from `sources`, whose `node` values must be distinct.

    Uses breadth-first search and breaks ties by the smallest source. In an undirected graph, edges never
    skip a BFS level, so each iteration only checks the last two levels for visited nodes.
    Small frontiers are broadcast, so traversing the tail of a long chain does not shuffle the links.
    """
    links = Links.both_ways(edges.select("a", "b"))
    frontier = checkpoint_and_measure(
        sources.selectExpr("node", "0 AS hops", "node AS source")
    )
    levels = [frontier.rows]
    while frontier.n_rows:
        candidates = links.carrying(frontier).selectExpr(
            "neighbour AS node", "hops + 1 AS hops", "source"
        )
        paths_by_node = reduce(DataFrame.union, levels[-2:], candidates).groupBy("node")
        frontier = checkpoint_and_measure(
            paths_by_node.agg(
                *named_columns(hops="min(hops)", source="min(source)")
            ).filter(f"hops = {len(levels)}")
        )
        levels.append(frontier.rows)
    return reduce(DataFrame.union, levels)
