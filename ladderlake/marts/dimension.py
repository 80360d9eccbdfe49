"""Creature dimension: one cleaned, denormalized row per creature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from ladderlake.functions import scores
from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.text import clean_name
from ladderlake.operators.ranking import top_k_per_group
from ladderlake.schemas import STATS

# Each derived stat is the mean of the listed base stats.
DERIVED_STATS = {
    "physical_power": ("attack", "defense"),
    "special_power": ("special_attack", "special_defense"),
    "bulk": ("hp", "defense", "special_defense"),
    "offensive_power": ("attack", "special_attack"),
}


def sum_stats(*stat_cols: str) -> Column:
    """Sum the given stat columns. The result is null if any of them is null."""
    first, *rest = map(col, stat_cols)
    return sum(rest, first)


def pivot_stats(stats_df: DataFrame, fill: int | None = 0) -> DataFrame:
    """Pivot stat rows into six stat columns plus ``total_stats``, one row per creature with stats.

    Missing or null stats default to ``fill``. With ``fill=None`` they stay null, and so does the total.
    """

    def stat_value(name: str) -> Column:
        value = F.max(when(col("stat_name") == name, col("base_stat")))
        return coalesce(value, lit(fill)).cast("double")

    pivoted_df = stats_df.groupBy("creature_id").agg(
        *[stat_value(STATS[name]).alias(name) for name in STATS]
    )
    return pivoted_df.withColumn("total_stats", sum_stats(*STATS))


def first_two_types(types_df: DataFrame) -> DataFrame:
    """Return the type rows for each creature's two lowest slots, ranked 1 and 2 in ``place``."""
    return top_k_per_group(types_df, ["creature_id"], ["slot"], 2)


def pivot_types(types_df: DataFrame) -> DataFrame:
    """Pivot type rows into ``primary_type`` and ``secondary_type``, one row per creature with types."""

    def type_at_rank(rank: int) -> Column:
        return F.max(when(col("place") == rank, col("type_name")))

    return (
        first_two_types(types_df)
        .groupBy("creature_id")
        .agg(
            type_at_rank(1).alias("primary_type"),
            type_at_rank(2).alias("secondary_type"),
        )
    )


def _with_clean_name(creatures_df: DataFrame) -> DataFrame:
    named_df = creatures_df.filter(col("creature_name").isNotNull())
    return named_df.withColumn("name_clean", clean_name("creature_name"))


def creature_names(creatures_df: DataFrame) -> DataFrame:
    """Return only the dimension's ``creature_id`` and ``name_clean`` columns."""
    return _with_clean_name(creatures_df).select("creature_id", "name_clean")


def creatures_with_types(creatures_df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Build a partial dimension without stats: ids, cleaned names and both types."""
    return creature_names(creatures_df).join(
        pivot_types(types_df), "creature_id", "left"
    )


def creatures_with_stats(creatures_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Build a partial dimension without types: ids, cleaned names, stats, generation and tier."""
    derived_cols = {
        "generation": scores.generation(col("creature_id")),
        "stat_tier": scores.stat_tier(col("total_stats")),
    }
    return (
        creature_names(creatures_df)
        .join(pivot_stats(stats_df), "creature_id", "left")
        .withColumns(derived_cols)
    )


def creature_dimension(
    creatures_df: DataFrame, types_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    """Build the dimension: cleaned names, metric sizes, base and derived stats, types, generation and tier.

    Types and stats are first aggregated to one row per creature, so both joins are one-to-one and
    reuse the partitioning of those aggregations.
    """
    joined_df = (
        _with_clean_name(creatures_df)
        .join(pivot_stats(stats_df), "creature_id", "left")
        .join(pivot_types(types_df), "creature_id", "left")
    )
    type_combination = concat_ws("/", "primary_type", "secondary_type")
    return joined_df.select(
        "creature_id",
        "name_clean",
        col("creature_name").alias("name_original"),
        (col("height") / 10).alias("height_m"),
        (col("weight") / 10).alias("weight_kg"),
        null_to_zero("base_experience").alias("base_experience"),
        "order_id",
        "is_default",
        "created_at",
        *STATS,
        "total_stats",
        *[
            (sum_stats(*base_stats) / len(base_stats)).alias(name)
            for name, base_stats in DERIVED_STATS.items()
        ],
        "primary_type",
        "secondary_type",
        when(col("primary_type").isNotNull(), type_combination).alias(
            "type_combination"
        ),
        scores.generation(col("creature_id")).alias("generation"),
        scores.is_legendary(col("total_stats")).alias("is_legendary"),
        scores.stat_tier(col("total_stats")).alias("stat_tier"),
    )


def key_by_name(dimension_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select dimension columns with ``creature_name``, the join key for usage rows and teams."""
    return dimension_df.select(col("name_clean").alias("creature_name"), *columns)
