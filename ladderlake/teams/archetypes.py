"""Cluster teams into play-style archetypes by the distribution of their members' base stats."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by

from ladderlake.marts.dimension import key_by_name, sum_stats
from ladderlake.operators.frames import repartition_deterministically
from ladderlake.operators.joins import fan_out_join
from ladderlake.operators.scratch import materialize
from ladderlake.schemas import STATS
from ladderlake.teams.rosters import members

NUM_ARCHETYPES = 6
SEED = 42


def compute_stat_profiles(teams: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute ``profile``, each stat's share of the team total, for teams with a positive total.

    If several creatures share a member's name, the one with the lowest ID is used.
    """
    creatures = (
        key_by_name(dimension, "creature_id", *STATS)
        .groupBy("creature_name")
        .agg(*[min_by(stat, "creature_id").alias(stat) for stat in STATS])
    )
    team_members = teams.select("team_id", explode(members()).alias("creature_name"))
    total = sum_stats(*STATS)
    return (
        fan_out_join(team_members, creatures, ["creature_name"])
        .groupBy("team_id")
        .agg(*[F.sum(stat).alias(stat) for stat in STATS])
        .filter(total > 0)
        .select(
            "team_id", array(*[col(stat) / total for stat in STATS]).alias("profile")
        )
    )


def team_archetypes(
    teams: DataFrame, dimension: DataFrame, k: int = NUM_ARCHETYPES
) -> DataFrame:
    """Cluster the stat profiles with k-means and return each team's profile and ``archetype``."""
    profiles = materialize(compute_stat_profiles(teams, dimension), "profiles")
    row_count, profiles_differ = profiles.agg(
        count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not profiles_differ:
        return profiles.withColumn("archetype", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, seed=SEED, predictionCol="archetype")
    model = kmeans.fit(
        repartition_deterministically(features_df, ["team_id"], row_count)
    )
    return model.transform(features_df).drop("features")
