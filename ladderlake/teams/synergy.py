"""Teammate co-occurrence analysis: pair lift, PageRank centrality and synergy groups."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from ladderlake.functions.arithmetic import safe_divide
from ladderlake.operators import graph
from ladderlake.operators.joins import skew_join
from ladderlake.operators.scratch import materialize
from ladderlake.teams.rosters import (
    MIN_TEAMS,
    TEAM_SIZE,
    explode_members,
    build_team_aggregates,
    with_team_total,
)

# Minimum lift for a pair to count as an edge in the synergy graph.
MIN_STRONG_LIFT = Fraction(3, 2)

CENTRALITY_ITERATIONS = 20
DAMPING = 0.85

_EDGE_COLUMN_MAPPING = {
    "format_name": "graph",
    "name_a": "a",
    "name_b": "b",
    "team_count": "weight",
}


def aggregate_teammate_pairs(teams: DataFrame) -> DataFrame:
    """Aggregate team results by format and teammate pair. A six-slot team yields at most 15 pairs."""
    later_members = F.slice("members", col("slot") + 2, TEAM_SIZE)
    return (
        explode_members(teams)
        .withColumn("name_b", explode(later_members))
        .groupBy("format_name", col("creature_name").alias("name_a"), "name_b")
        .agg(*build_team_aggregates())
    )


def _compute_pair_lift(teams: DataFrame, min_teams: int) -> DataFrame:
    """Return pairs on at least ``min_teams`` teams, with lift as the exact fraction ``observed / expected``."""
    appearances = explode_members(teams).groupBy("format_name", "creature_name").count()
    pairs = aggregate_teammate_pairs(teams).filter(col("team_count") >= min_teams)
    for side in "ab":
        counts = appearances.toDF("format_name", f"name_{side}", f"teams_{side}")
        pairs = skew_join(pairs, counts, ["format_name", f"name_{side}"])

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(15,0)") * col(right).cast("decimal(15,0)")

    return with_team_total(pairs, teams, ["format_name"]).withColumns(
        {
            "observed": multiply_as_decimal("team_count", "all_teams"),
            "expected": multiply_as_decimal("teams_a", "teams_b"),
        }
    )


def teammate_synergy(teams: DataFrame, min_teams: int = MIN_TEAMS) -> DataFrame:
    """Return the team count, win rate and lift of frequent teammate pairs in each format."""
    lift = safe_divide(col("observed"), col("expected"))
    return _compute_pair_lift(teams, min_teams).select(
        "format_name", "name_a", "name_b", "team_count", "win_rate", lift.alias("lift")
    )


def compute_teammate_centrality(teams: DataFrame) -> DataFrame:
    """Compute each creature's PageRank in its format's teammate graph, weighted by shared team count."""
    edges = aggregate_teammate_pairs(teams).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    ranks = graph.pagerank(edges, CENTRALITY_ITERATIONS, DAMPING)
    return ranks.toDF("format_name", "creature_name", "teammate_count", "centrality")


def find_synergy_groups(
    teams: DataFrame, min_teams: int = MIN_TEAMS, min_lift: Fraction = MIN_STRONG_LIFT
) -> DataFrame:
    """Find each format's synergy groups: connected components of frequent pairs with lift of at least ``min_lift``."""
    meets_min_lift = (
        col("observed") * min_lift.denominator >= col("expected") * min_lift.numerator
    )
    high_lift_pairs = (
        _compute_pair_lift(teams, min_teams)
        .filter(meets_min_lift)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    edges = materialize(high_lift_pairs.select("graph", "a", "b"), "links")
    components = materialize(graph.connected_components(edges), "families")
    degrees = (
        graph.symmetrize_edges(edges)
        .groupBy("graph", "node")
        .agg(count("*").alias("link_count"))
    )
    component_sizes = components.groupBy("graph", "component").agg(
        count("*").alias("group_size")
    )
    return skew_join(
        components.join(degrees, ["graph", "node"]),
        component_sizes,
        ["graph", "component"],
    ).select(
        col("graph").alias("format_name"),
        col("node").alias("creature_name"),
        "link_count",
        col("component").alias("group_name"),
        "group_size",
    )
