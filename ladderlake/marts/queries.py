"""Queries that build the marts from a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.marts import dimension, facts, trends
from ladderlake.sources.tables import read_table, read_tables


def creature_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per creature with its cleaned name, metric sizes, stats, types, generation and tier."""
    return dimension.creature_dimension(
        *read_tables(spark, folder, "creatures", "creature_types", "creature_stats")
    )


def usage_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid usage rows, cleaned, tiered, scored and joined to the catalogue by name."""
    usage_df, creatures_df, stats_df = read_tables(
        spark, folder, "usage_stats", "creatures", "creature_stats"
    )
    return facts.usage_facts(
        usage_df, dimension.creatures_with_stats(creatures_df, stats_df)
    )


def usage_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each top-20 creature's change in usage and rank between observed months."""
    return trends.usage_trends(read_table(spark, folder, "usage_stats"))
