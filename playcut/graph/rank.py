"""Weighted PageRank.

Each iteration propagates scores along the edges and uniformly redistributes the mass lost to damping and
dangling nodes. That residual mass is a global sum, which would require a Spark action after every
iteration. Because propagation is linear, we instead propagate unit mass from every node for 1, 2, ...
hops in a plain chain of joins and weight the resulting terms afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.links import Links
from playcut.operators.joins import join_lookup
from playcut.sources.scratch import checkpoint, materialize

# Number of hops batched into one job so that they reuse one exchange of the links.
HOPS_PER_JOB = 5


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `(node, score, in_degree)` for distinct directed edges `(node, neighbour, weight)`. Scores sum to 1."""
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, node, weight, neighbour, NULL) AS (node, weight)"
    ).groupBy("node")
    nodes = checkpoint(
        endpoints.agg(
            *named_columns(
                out_weight="sum(weight)", in_degree="count_if(weight IS NULL)"
            )
        )
    )
    edges_with_totals = join_lookup(edges, nodes, ["node"], ["neighbour"])
    links = Links(
        edges_with_totals.selectExpr(
            "node", "neighbour", f"{damping!r}D * weight / out_weight AS share"
        )
    )
    terms = _propagate_unit_mass(nodes, links, iterations)

    mass_by_hop = dict(terms.groupBy("hops").sum("amount").collect())
    teleport_shares = _compute_teleport_shares(
        [mass_by_hop.get(hops, 0.0) for hops in range(iterations + 1)]
    )
    weights = ", ".join(f"{share!r}D" for share in reversed(teleport_shares))
    agg_exprs = named_columns(
        score=f"sum(amount * get(array({weights}), hops))", in_degree="sum(in_degree)"
    )
    return (
        terms.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(*agg_exprs)
    )


def _propagate_unit_mass(nodes: DataFrame, links: Links, max_hops: int) -> DataFrame:
    """Return the mass at each node after each hop as `(node, amount, hops)`, starting with unit mass per node."""
    term = nodes.selectExpr("node", "0 AS hops", "1D AS amount")
    materialized, pending = [term], []
    for hops in range(1, max_hops + 1):
        contributions = links.carrying(term).groupBy(
            *named_columns(node="neighbour", hops="hops + 1")
        )
        term = contributions.agg(*named_columns(amount="sum(amount * share)"))
        pending.append(term)
        if len(pending) == HOPS_PER_JOB or hops == max_hops:
            materialized.append(materialize(reduce(DataFrame.union, pending)))
            term = materialized[-1].filter(f"hops = {hops}")
            pending = []
    return reduce(DataFrame.union, materialized)


def _compute_teleport_shares(mass_by_hop: list[float]) -> list[float]:
    """Compute the teleport mass each node receives in iteration 0, 1, ... to bring the total mass to 1."""
    n_nodes, shares = mass_by_hop[0] or 1.0, []
    for iteration in range(len(mass_by_hop)):
        propagated_mass = sum(
            share * mass_by_hop[iteration - i] for i, share in enumerate(shares)
        )
        shares.append((1 - propagated_mass) / n_nodes)
    return shares
