"""Analytics queries that run directly on a folder of raw tables, without building the marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ladderlake.analytics import (
    distribution,
    leaderboards,
    monthly,
    strength,
    summaries,
)
from ladderlake.marts import queries as marts
from ladderlake.marts.dimension import (
    creature_names,
    creatures_with_stats,
    creatures_with_types,
)
from ladderlake.marts.facts import (
    clean_usage,
    weighted_facts,
    exact_viability,
    join_usage_to_dimension,
    filter_valid_usage,
)
from ladderlake.schemas import RAW_TABLES
from ladderlake.sources.tables import read_table, read_tables


def _read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_stats")


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_facts(*read_tables(spark, data_dir, "usage_stats", "creatures"))


def _read_clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_usage(_read_usage(spark, data_dir))


def _read_creatures_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return creatures_with_types(
        *read_tables(spark, data_dir, "creatures", "creature_types")
    )


def _read_creatures_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return creatures_with_stats(
        *read_tables(spark, data_dir, "creatures", "creature_stats")
    )


def _read_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_mean_usage(_read_usage(spark, data_dir))


def _read_top_facts(
    spark: SparkSession, data_dir: str, measure: str, k: int
) -> DataFrame:
    usage, creatures = read_tables(spark, data_dir, "usage_stats", "creatures")
    order = leaderboards.descending_order(measure, "usage_id")
    # Apply the limit first so that only the top k names need cleaning.
    top_rows = (
        filter_valid_usage(usage)
        .withColumn("viability_score", exact_viability())
        .orderBy(order)
        .limit(k)
    )
    return leaderboards.join_top_k(
        clean_usage(top_rows), order, creature_names(creatures), k
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return summaries.table_counts(
        {name: read_table(spark, data_dir, name) for name in RAW_TABLES}
    )


def creature_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature count, mean height and weight, and id range."""
    return summaries.creature_size_stats(read_table(spark, data_dir, "creatures"))


def usage_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage row count and exact distinct counts of names, formats and months."""
    return summaries.usage_cardinality(_read_usage(spark, data_dir))


def viable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of high-usage rows per 100 ranked names."""
    return summaries.viable_share(_read_usage(spark, data_dir))


def format_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean usage per format, ranked by row count descending."""
    return summaries.format_distribution(_read_usage(spark, data_dir))


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creature dimension's row count, distinct counts and mean total stats."""
    return summaries.dimension_summary(marts.creature_dimension(spark, data_dir))


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count, distinct format and name counts, and mean usage."""
    return summaries.fact_summary(_read_facts(spark, data_dir))


def usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage distribution over all facts, with exact quantiles."""
    return distribution.usage_distribution(_read_facts(spark, data_dir))


def meta_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall usage diversity and concentration."""
    return distribution.meta_health(_read_facts(spark, data_dir))


def monthly_meta_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage distribution and diversity metrics per format and month."""
    return distribution.monthly_meta_health(_read_facts(spark, data_dir))


def fact_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build usage and viability histograms for the distribution charts."""
    return distribution.fact_histograms(_read_facts(spark, data_dir))


def trend_direction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of monthly top-20 trends that are rising, falling or stable."""
    return distribution.trend_direction_share(marts.usage_trends(spark, data_dir))


def approx_usage_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creature and format counts, per month and overall."""
    return distribution.approx_usage_cardinality(_read_usage(spark, data_dir))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate usage quantiles, per format and overall."""
    usage, creatures = read_tables(spark, data_dir, "usage_stats", "creatures")
    return distribution.approx_usage_quantiles(
        join_usage_to_dimension(usage, creature_names(creatures))
    )


def top_by_usage(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` facts by usage, leader first."""
    return leaderboards.top_by_usage(
        _read_top_facts(spark, data_dir, "usage_percentage", k), k
    )


def top_by_viability(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` facts by viability score."""
    return leaderboards.top_by_viability(
        _read_top_facts(spark, data_dir, "viability_score", k), k
    )


def strongest_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five creatures by total base stats."""
    return leaderboards.strongest_creatures(
        read_table(spark, data_dir, "creature_stats")
    )


def rank_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw usage rows ranked in the top five, ordered by usage."""
    return leaderboards.rank_leaderboard(_read_usage(spark, data_dir))


def stats_usage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between total base stats and usage."""
    return strength.stats_usage_correlation(
        _read_clean_usage(spark, data_dir), _read_creatures_with_stats(spark, data_dir)
    )


def stats_usage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of total base stats against usage over all matched facts."""
    return strength.stats_usage_grid(
        _read_clean_usage(spark, data_dir), _read_creatures_with_stats(spark, data_dir)
    )


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used creatures per format and month."""
    return monthly.monthly_leaders(_read_monthly_usage(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest usage increases and decreases per format and month."""
    return monthly.biggest_movers(_read_monthly_usage(spark, data_dir))


def meta_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month turnover of each format's full ranking."""
    return monthly.meta_turnover(_read_monthly_usage(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between usage tiers per format."""
    return monthly.tier_transitions(_read_monthly_usage(spark, data_dir))


def creature_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ranked creature's usage across all formats and months."""
    return monthly.creature_format_profile(_read_monthly_usage(spark, data_dir))


def top_rank_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive months that a creature spent in a format's top 20."""
    return monthly.top_rank_streaks(_read_usage(spark, data_dir))


def seasonal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by format, year and season."""
    return monthly.seasonal_usage(
        *read_tables(spark, data_dir, "usage_stats", "creatures")
    )
