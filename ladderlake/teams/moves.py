"""Move availability per format, and co-occurrence of learnable moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ladderlake.functions.arithmetic import safe_divide
from ladderlake.marts.dimension import key_by_name, creature_names
from ladderlake.marts.facts import aggregate_usage
from ladderlake.operators.joins import fan_out_join, skew_join
from ladderlake.operators.overlap import count_shared_owners
from ladderlake.operators.ranking import top_k_per_group

MIN_SHARED_LEARNERS = 5


def move_popularity(
    usage: DataFrame, creatures: DataFrame, moves: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` moves per format, ranked by the total usage of the creatures that learn them.

    Both sides are pre-aggregated before the join: usage is summed across months, and learners are
    counted per name.
    """
    usage_totals = (
        aggregate_usage(usage)
        .groupBy("format_name", "creature_name")
        .agg(F.sum("usage").alias("usage"))
    )
    creature_lookup = key_by_name(creature_names(creatures), "creature_id")
    learner_counts = (
        skew_join(
            moves.select("creature_id", "move_id").distinct(),
            creature_lookup,
            ["creature_id"],
        )
        .groupBy("creature_name", "move_id")
        .agg(count("*").alias("learners"))
    )
    move_totals = (
        fan_out_join(usage_totals, learner_counts, ["creature_name"])
        .groupBy("format_name", "move_id")
        .agg(
            F.sum(col("usage") * col("learners"))
            .cast("decimal(18,4)")
            .alias("total_usage"),
            F.sum("learners").alias("learner_count"),
        )
    )
    top_moves = top_k_per_group(
        move_totals, ["format_name"], [desc("total_usage"), "move_id"], k
    )
    move_names = moves.groupBy("move_id").agg(F.min("move_name").alias("move_name"))
    return skew_join(top_moves, move_names, ["move_id"]).select(
        "format_name", "place", "move_id", "move_name", "total_usage", "learner_count"
    )


def compute_move_combinations(
    moves: DataFrame, min_shared: int = MIN_SHARED_LEARNERS
) -> DataFrame:
    """Return move pairs with at least ``min_shared`` learners in common, and their Jaccard similarity."""
    pairs = count_shared_owners(
        moves.selectExpr("creature_id AS owner", "move_id AS item"), min_shared
    )
    union_size = col("owners_a") + col("owners_b") - col("shared")
    return pairs.withColumn("overlap", safe_divide(col("shared"), union_size)).toDF(
        "move_a", "move_b", "shared_learners", "learners_a", "learners_b", "overlap"
    )
