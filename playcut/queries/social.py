"""Queries on the teammate and trade graphs, used to detect bot farms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics import social
from playcut.graph.communities import find_communities
from playcut.graph.components import connected_components
from playcut.graph.cores import compute_core_numbers
from playcut.graph.distances import find_nearest_sources
from playcut.graph.rank import page_rank
from playcut.operators.team_play import find_team_enters
from playcut.queries import inputs
from playcut.rules import DEFAULT_RULES, Rules


def team_rosters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the groups of roles that play team maps together and count how often each group recurs."""
    return social.find_recurring_rosters(_load_rosters(spark, tables))


def teammate_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find the pairs of roles that share team maps and measure their overlap."""
    return social.compute_teammate_overlaps(_load_rosters(spark, tables))


def team_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return connected_components(_build_teammate_graph(spark, tables)).toDF(
        "role", "component", "n_roles"
    )


def team_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each role's degree and k-core number in the teammate graph."""
    return compute_core_numbers(_build_teammate_graph(spark, tables)).toDF(
        "role", "n_teammates", "core"
    )


def team_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of roles that play together more often than expected by chance."""
    return find_communities(_build_teammate_graph(spark, tables)).toDF(
        "role", "community", "n_roles"
    )


def hops_from_bots(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hop distance to the nearest confirmed bot in the teammate graph, to prioritize roles for review."""
    bots = (
        inputs.load_bot_labels(spark, tables)
        .filter("is_bot")
        .selectExpr("role AS node")
    )
    return find_nearest_sources(_build_teammate_graph(spark, tables), bots).toDF(
        "role", "hops", "nearest_bot"
    )


def trade_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate deals per seller and buyer pair, alongside the deals in the reverse direction."""
    parser = inputs.parser(spark, tables, Rules(sale_roles=True))
    return social.aggregate_trade_flows(
        social.find_deals(inputs.load_log_lines(spark, tables), parser)
    )


def trade_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weighted PageRank on the trade graph to score the direct and indirect flow of goods to each role."""
    flows = trade_flows(spark, tables).select("seller", "buyer", "n_deals")
    return page_rank(flows.toDF("node", "neighbour", "weight")).toDF(
        "role", "score", "n_sellers"
    )


def _load_rosters(spark: SparkSession, tables: str) -> DataFrame:
    enter_events = inputs.load_annotated_events(spark, tables, DEFAULT_RULES.enter_code)
    return social.build_map_rosters(find_team_enters(enter_events, DEFAULT_RULES))


def _build_teammate_graph(spark: SparkSession, tables: str) -> DataFrame:
    return social.build_teammate_edges(_load_rosters(spark, tables)).toDF(
        "a", "b", "weight"
    )
