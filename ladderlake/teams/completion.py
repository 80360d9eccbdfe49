"""Recommend creatures for teams with an open slot, based on teammate co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    desc,
    explode,
    isnotnull,
    size,
    split,
    struct,
)

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.operators.graph import symmetrize_edges
from ladderlake.operators.joins import fan_out_join, skew_join
from ladderlake.operators.ranking import top_k_per_group
from ladderlake.operators.scratch import materialize
from ladderlake.teams.rosters import MIN_TEAMS, TEAM_SIZE
from ladderlake.teams.synergy import aggregate_teammate_pairs

_ROSTER_KEYS = ["format_name", "roster"]
_MEMBER_KEYS = ["format_name", "member"]


def _build_teammate_edges(teams: DataFrame, min_teams: int) -> DataFrame:
    pairs = aggregate_teammate_pairs(teams).filter(col("team_count") >= min_teams)
    edges = symmetrize_edges(
        pairs.selectExpr("format_name", "team_count", "name_a AS a", "name_b AS b")
    )
    return materialize(
        edges.toDF("format_name", "shared", "member", "creature_name"), "partners"
    )


def team_completion(
    teams: DataFrame, k: int = 3, min_teams: int = MIN_TEAMS
) -> DataFrame:
    """For each team of one to five, return the top ``k`` non-members by co-occurrence with its members.

    Identical rosters are scored once. Edges of a roster's highest-degree member, its *hub*, are looked
    up per candidate rather than fully expanded: a creature linked only to the hub can reach the top
    ``k`` only if it is among the hub's top-ranked neighbors.
    """
    edges = _build_teammate_edges(teams, min_teams)
    has_open_slot = size("members").between(1, TEAM_SIZE - 1)
    roster = array_join("members", ",").alias("roster")
    open_teams = materialize(
        teams.filter(has_open_slot).select("team_id", "format_name", roster),
        "open-teams",
    )

    member_names = split("roster", ",")
    members = (
        open_teams.select(_ROSTER_KEYS)
        .distinct()
        .withColumn("member", explode(member_names))
    )
    member_degrees = skew_join(
        members, edges.groupBy(_MEMBER_KEYS).count(), _MEMBER_KEYS
    )
    hubs = member_degrees.groupBy(_ROSTER_KEYS).agg(
        F.max(struct("count", "member"))["member"].alias("hub")
    )
    non_hub_members = hubs.withColumn("member", explode(member_names)).filter(
        "member != hub"
    )
    top_edges = top_k_per_group(
        edges, _MEMBER_KEYS, [desc("shared"), "creature_name"], k + TEAM_SIZE - 2
    )
    hub_candidates = skew_join(
        hubs.withColumn("member", col("hub")),
        top_edges.drop("shared", "place"),
        _MEMBER_KEYS,
    )
    candidates = (
        fan_out_join(non_hub_members, edges, _MEMBER_KEYS)
        .unionByName(hub_candidates, allowMissingColumns=True)
        .filter(~array_contains(member_names, col("creature_name")))
        .groupBy(*_ROSTER_KEYS, col("hub").alias("member"), "creature_name")
        .agg(F.sum("shared").alias("score"), count("shared").alias("partner_count"))
    )
    scored_candidates = skew_join(
        candidates, edges, [*_MEMBER_KEYS, "creature_name"], "left"
    ).withColumns(
        {
            "score": null_to_zero("score") + null_to_zero("shared"),
            "partner_count": (
                col("partner_count") + isnotnull("shared").cast("int")
            ).cast("int"),
        }
    )
    recommendations = top_k_per_group(
        scored_candidates, _ROSTER_KEYS, [desc("score"), "creature_name"], k
    )
    return skew_join(open_teams, recommendations, _ROSTER_KEYS).select(
        "team_id", "place", "format_name", "creature_name", "score", "partner_count"
    )
