"""K-core decomposition by iterative h-index updates (Montresor, De Pellegrini and Miorandi, 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.links import Links
from playcut.operators.joins import SizedTable, checkpoint_and_measure
from playcut.operators.scan import FRAME_THROUGH_CURRENT


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Compute exact core numbers as `(node, degree, core)`.

    A node's degree is an upper bound on its core number. Each iteration lowers the bound to the largest k such
    that k neighbours have a bound of at least k. It can only decrease again after a neighbour's bound does, so
    only the links of affected nodes are processed. The algorithm converges when no bound changes.
    """
    links = Links.both_ways(edges.select("a", "b"))
    bounds = changed_nodes = checkpoint_and_measure(
        links.rows.groupBy("node").agg(
            *named_columns(degree="count(*)", core="count(*)")
        )
    )
    while changed_nodes.n_rows:
        active_nodes = checkpoint_and_measure(
            links.carrying(changed_nodes).selectExpr("neighbour AS node").distinct()
        )
        lowered_bounds = (
            _compute_h_index(links, active_nodes, bounds)
            .join(bounds.join_side(), "node")
            .filter("supported < core")
        )
        changed_nodes = checkpoint_and_measure(
            lowered_bounds.select("node", "supported")
        )
        updated_bounds = bounds.rows.join(changed_nodes.join_side(), "node", "left")
        bounds = checkpoint_and_measure(
            updated_bounds.selectExpr(
                "node", "degree", "coalesce(supported, core) AS core"
            )
        )
    return bounds.rows.selectExpr("node", "degree", "int(core) AS core")


def _compute_h_index(links: Links, nodes: SizedTable, bounds: SizedTable) -> DataFrame:
    """Compute each given node's h-index from a histogram of its neighbours' bounds, as `(node, supported)`.

    A graph with m edges has fewer than 2 * sqrt(m) distinct bounds, which limits window partition size even for hubs.
    """
    incoming_links = links.carrying(nodes).selectExpr(
        "neighbour AS node", "node AS neighbour"
    )
    cumulative_count = f"sum(n) OVER (PARTITION BY neighbour ORDER BY core DESC {FRAME_THROUGH_CURRENT})"
    return (
        links.attach(incoming_links, bounds)
        .groupBy("neighbour", "core")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "neighbour AS node", f"least(core, {cumulative_count}) AS supported"
        )
        .groupBy("node")
        .agg(*named_columns(supported="max(supported)"))
    )
