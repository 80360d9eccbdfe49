"""Usage and rank changes between observed months for each top-ranked creature and format.

A duplicate creature name replicates all facts for that name equally, so its means are
unaffected. Trends are therefore computed from the usage table alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, lag, struct, when

from ladderlake.functions.arithmetic import (
    mean_usage,
    null_to_zero,
    decimal_divide,
    safe_divide,
)
from ladderlake.functions.scores import trend_direction
from ladderlake.marts.facts import clean_usage, exact_viability
from ladderlake.operators.joins import skew_join

# Inclusive rank cutoff for trends.
MAX_TREND_RANK = 20

SERIES_KEYS = ("creature_name", "format_name")
TREND_KEYS = (*SERIES_KEYS, "month_year")
MEAN_COLUMNS = ("usage_percentage", "rank_position", "viability_score")


def top_ranked_usage(usage_df: DataFrame, max_rank: int = MAX_TREND_RANK) -> DataFrame:
    """Return cleaned usage rows ranked ``max_rank`` or better."""
    return clean_usage(usage_df).filter(col("rank_position") <= max_rank)


def monthly_means(top_ranked_df: DataFrame) -> DataFrame:
    """Compute mean usage, rank and viability per name, format and month. Supports streaming input."""
    row_count = count("*")
    return top_ranked_df.groupBy(*TREND_KEYS).agg(
        mean_usage(F.sum("usage_percentage"), row_count).alias("usage_percentage"),
        safe_divide(F.sum("rank_position"), row_count).alias("rank_position"),
        decimal_divide(F.sum(exact_viability()), row_count)
        .cast("double")
        .alias("viability_score"),
    )


def with_changes(means_df: DataFrame) -> DataFrame:
    """Add changes from the previous row in each series, which may not be the previous calendar month."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy(asc_nulls_first("month_year"))
    lagged_df = means_df.select(
        *TREND_KEYS,
        *MEAN_COLUMNS,
        lag("usage_percentage").over(window).alias("previous_usage"),
        lag("rank_position").over(window).alias("previous_rank"),
    )
    usage_change = col("usage_percentage") - col("previous_usage")
    return lagged_df.withColumns(
        {
            "usage_trend": null_to_zero(usage_change.cast("double")),
            "rank_trend": null_to_zero(col("previous_rank") - col("rank_position")),
            "trend_direction": trend_direction(usage_change),
        }
    )


def usage_trends(usage_df: DataFrame, max_rank: int = MAX_TREND_RANK) -> DataFrame:
    """Build the trend mart. Aggregating first limits each window partition to one row per month."""
    return with_changes(monthly_means(top_ranked_usage(usage_df, max_rank)))


def filter_by_series(df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Keep the rows whose name and format appear in ``series_df``."""
    return skew_join(
        df, series_df.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi"
    )


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each differing trend row with its ``old`` and ``new`` metrics (null if absent)."""

    def to_key_value(trends_df: DataFrame, alias: str) -> DataFrame:
        metrics = struct(*trends_df.drop(*TREND_KEYS).columns)
        return trends_df.select(struct(*TREND_KEYS).alias("key"), metrics.alias(alias))

    joined_df = to_key_value(old_df, "old").join(
        to_key_value(new_df, "new"), "key", "full"
    )
    return joined_df.filter(~col("old").eqNullSafe(col("new")))


def classify_changes(changes_df: DataFrame) -> DataFrame:
    """Classify :func:`differences` as ``added``, ``removed`` or ``changed``, ignoring viability-only changes."""
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    is_unchanged = old.dropFields("viability_score").eqNullSafe(
        new.dropFields("viability_score")
    )
    return changes_df.filter(~is_unchanged).select(
        "key.*",
        change_kind.alias("change_kind"),
        old["usage_percentage"].alias("old_usage"),
        new["usage_percentage"].alias("new_usage"),
        old["trend_direction"].alias("old_direction"),
        new["trend_direction"].alias("new_direction"),
    )
