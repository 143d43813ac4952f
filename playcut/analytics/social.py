"""Social graph analytics: teammate and trading relationships between roles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.roles import (
    DEAL_CODE,
    SALE_CODES,
    extract_tagged_role,
    strip_leading_zeros,
)
from playcut.functions.sql import is_one_of, named_columns
from playcut.functions.text import first_match
from playcut.operators.joins import join_lookup
from playcut.operators.parsing import IS_VALID, LogParser, mentions
from playcut.sources.scratch import checkpoint

PRICE_PATTERN = "Price=([0-9]{1,9})"


def build_map_rosters(team_enters: DataFrame) -> DataFrame:
    """Return each team map's sorted distinct `roles` (bounded by team size) and its first and last enter times."""
    roster_aggs = named_columns(
        roles="sort_array(collect_set(role))",
        first_ms="min(ts_ms)",
        last_ms="max(ts_ms)",
    )
    return team_enters.groupBy("map_code").agg(*roster_aggs)


def find_recurring_rosters(rosters: DataFrame) -> DataFrame:
    """Return the team map count and time range for each distinct roster of two or more roles."""
    teams = rosters.filter("size(roles) > 1").groupBy("roles")
    return teams.agg(
        *named_columns(
            n_maps="count(*)", first_ms="min(first_ms)", last_ms="max(last_ms)"
        )
    )


def build_teammate_edges(rosters: DataFrame) -> DataFrame:
    """Return `(role_a, role_b, n_shared)` edges with `role_a < role_b`. A team of six yields at most 15 pairs."""
    return (
        rosters.selectExpr("roles", "posexplode(roles) AS (place, role_a)")
        .selectExpr("role_a", "explode(slice(roles, place + 2, size(roles))) AS role_b")
        .groupBy("role_a", "role_b")
        .agg(*named_columns(n_shared="count(*)"))
    )


def compute_teammate_overlaps(rosters: DataFrame) -> DataFrame:
    """Return the edges from `build_teammate_edges` with `overlap`, the Jaccard index of the two roles' team maps."""
    rosters = checkpoint(rosters.select("roles"))
    maps_per_role = (
        rosters.selectExpr("explode(roles) AS role")
        .groupBy("role")
        .agg(*named_columns(n_maps="count(*)"))
    )
    endpoints = checkpoint(build_teammate_edges(rosters)).selectExpr(
        "*", "explode(array(role_a, role_b)) AS role"
    )
    pairs = join_lookup(
        endpoints, maps_per_role, ["role"], ["role_a", "role_b"]
    ).groupBy("role_a", "role_b", "n_shared")
    return pairs.agg(*named_columns(overlap="n_shared / (sum(n_maps) - n_shared)"))


def extract_sale_candidates(lines: DataFrame, parser: LogParser) -> DataFrame:
    """Extract role candidates from offer and deal lines that the lookup does not cover."""
    return parser.unlisted_candidates(lines.filter(mentions(SALE_CODES))).filter(
        is_one_of("code", SALE_CODES)
    )


def find_deals(lines: DataFrame, parser: LogParser) -> DataFrame:
    """Return `(seller, buyer, price)` for every timestamped deal between two different roles."""
    if not parser.rules.sale_roles:
        raise ValueError("deals can only be read with the rule sale_roles switched on")
    return (
        parser.records(lines.filter(mentions([DEAL_CODE])))
        .filter(f"code = '{DEAL_CODE}' AND field_no IS NULL AND pos = 1 AND {IS_VALID}")
        .selectExpr(
            f"{strip_leading_zeros(extract_tagged_role('SellerId'))} AS seller",
            "role AS buyer",
            f"coalesce(bigint({first_match('params', PRICE_PATTERN)}), 0) AS price",
        )
        .filter("seller != buyer")
    )


def aggregate_trade_flows(deals: DataFrame) -> DataFrame:
    """Aggregate deal count, total price and reverse-direction deal count (`n_back`) per seller and buyer.

    Each deal is also emitted in the reverse direction with a null price, which avoids a self-join.
    """
    return (
        deals.selectExpr(
            "stack(2, seller, buyer, price, buyer, seller, NULL) AS (seller, buyer, price)"
        )
        .groupBy("seller", "buyer")
        .agg(
            *named_columns(
                n_deals="count(price)",
                total_price="sum(price)",
                n_back="count_if(price IS NULL)",
            )
        )
        .filter("n_deals > 0")
    )
