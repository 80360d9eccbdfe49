"""Team and move analyses over a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.marts.dimension import creatures_with_stats, creatures_with_types
from ladderlake.sources.tables import read_table, read_tables
from ladderlake.teams import archetypes, completion, moves, rosters, synergy


def _load_rosters(spark: SparkSession, folder: str) -> DataFrame:
    return rosters.build_rosters(read_table(spark, folder, "team_compositions"))


def teammate_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each format's teammate pairs with their co-occurrence lift and win rate."""
    return synergy.teammate_synergy(_load_rosters(spark, folder))


def teammate_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each creature's centrality in the teammate graph of each format."""
    return synergy.compute_teammate_centrality(_load_rosters(spark, folder))


def synergy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each format's groups of creatures connected by strong synergy."""
    return synergy.find_synergy_groups(_load_rosters(spark, folder))


def frequent_team_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequent itemsets of three to six creatures in each format's teams."""
    return rosters.frequent_team_cores(_load_rosters(spark, folder))


def team_type_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return win rates by the number of types that a team covers."""
    creatures = creatures_with_types(
        *read_tables(spark, folder, "creatures", "creature_types")
    )
    return rosters.team_type_coverage(_load_rosters(spark, folder), creatures)


def team_usage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly usage rankings derived from the recorded teams."""
    return rosters.team_usage_rates(_load_rosters(spark, folder))


def team_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the teams into six play-style archetypes."""
    teams, creatures, stats = read_tables(
        spark, folder, "team_compositions", "creatures", "creature_stats"
    )
    return archetypes.team_archetypes(teams, creatures_with_stats(creatures, stats))


def team_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to three creatures for each team with an open slot."""
    return completion.team_completion(_load_rosters(spark, folder))


def move_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each format's top ten moves by usage-weighted availability."""
    return moves.move_popularity(
        *read_tables(spark, folder, "usage_stats", "creatures", "creature_moves")
    )


def move_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs of moves that the same creatures can learn."""
    return moves.compute_move_combinations(read_table(spark, folder, "creature_moves"))
