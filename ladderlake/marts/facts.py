"""Usage facts: valid usage rows, cleaned, scored and joined to the catalogue by name.

A usage row produces one fact per creature with the same cleaned name, or a single fact if none matches.
Analyses that only count or average can skip this fan-out: they also accept
:func:`weighted_facts`, which keeps each usage row once with its weight in ``copies``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    upper,
    when,
)

from ladderlake.functions import scores
from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.text import clean_name, strip
from ladderlake.marts.dimension import key_by_name, creature_names
from ladderlake.operators.joins import fan_out_join, skew_join
from ladderlake.operators.scratch import measured
from ladderlake.schemas import TABLES

MIN_USAGE = 0
MAX_USAGE = 100


def usage_rules() -> dict[str, Column]:
    """Return the validation rules for usage rows, keyed by rejection reason."""
    usage = col("usage_percentage")
    return {
        "null_name": col("creature_name").isNotNull(),
        "null_format": col("format_name").isNotNull(),
        "null_usage": usage.isNotNull(),
        "below_zero": usage >= MIN_USAGE,
        "above_hundred": usage <= MAX_USAGE,
    }


def filter_valid_usage(usage_df: DataFrame) -> DataFrame:
    """Keep the usage rows that pass every validation rule. The predicates are pushed down to the scan."""
    condition, *remaining_rules = usage_rules().values()
    for rule in remaining_rules:
        condition &= rule
    return usage_df.filter(condition)


def exact_viability() -> Column:
    """Return the viability score of a usage row or fact as a decimal, so that sums are exact."""
    return scores.viability(col("rank_position"), col("usage_percentage"))


def is_high_usage() -> Column:
    """Return whether a row's usage meets the high-usage threshold."""
    return col("usage_percentage") >= scores.HIGH_USAGE


def with_clean_keys(df: DataFrame) -> DataFrame:
    """Clean ``creature_name`` and upper-case ``format_name``."""
    return df.withColumns(
        {
            "creature_name": clean_name("creature_name"),
            "format_name": upper("format_name"),
        }
    )


def clean_usage(usage_df: DataFrame) -> DataFrame:
    """Return valid usage rows with cleaned names, upper-cased formats and a viability score."""
    metrics = {
        "raw_count": null_to_zero("raw_count"),
        "viability_score": exact_viability().cast("double"),
    }
    return with_clean_keys(filter_valid_usage(usage_df)).withColumns(metrics)


def aggregate_usage(usage_df: DataFrame) -> DataFrame:
    """Aggregate valid usage across all months to one row per raw name and format.

    Keys are cleaned after aggregation, so cleaning runs once per group instead of once per row.
    """
    grouped = filter_valid_usage(usage_df).groupBy("creature_name", "format_name")
    aggregated_df = grouped.agg(
        count("*").alias("rows"),
        count_if(is_high_usage()).alias("high_rows"),
        count("rank_position").alias("ranked_rows"),
        F.max("usage_percentage").alias("max_usage"),
        F.sum("usage_percentage").alias("usage"),
        F.sum(exact_viability()).alias("viability"),
    )
    return with_clean_keys(aggregated_df)


def hyphenate_names(usage_df: DataFrame) -> DataFrame:
    """Convert ``zavu hobra`` to ``zavu-hobra``. Cleaning alone drops the space, so the name wouldn't match."""
    return usage_df.withColumn(
        "creature_name", regexp_replace(strip("creature_name"), r"\s+", "-")
    )


def join_usage_to_dimension(
    usage_df: DataFrame, dimension_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left-join cleaned usage to the dimension by name, adding ``creature_id`` and any ``extra_cols``."""
    creatures_df = key_by_name(dimension_df, "creature_id", *extra_cols)
    return fan_out_join(
        clean_usage(usage_df),
        creatures_df,
        ["creature_name"],
        "left",
        narrow=not extra_cols,
    )


def fact_scores() -> dict[str, Column]:
    """Return the fact columns derived from usage and rank."""
    return {
        "usage_tier": scores.usage_tier(col("usage_percentage")),
        "viability_score": exact_viability().cast("double"),
        "meta_dominance": scores.meta_dominance(col("usage_percentage")),
        "rank_percentile": scores.rank_points(col("rank_position")).cast("double"),
    }


def with_scores(facts_df: DataFrame) -> DataFrame:
    """Add the columns derived from usage and rank. Call this after a shuffle to avoid shuffling them."""
    return facts_df.withColumns(fact_scores())


def usage_facts(
    usage_df: DataFrame, dimension_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the fact mart, appending any ``extra_cols`` from the dimension."""
    joined_df = join_usage_to_dimension(
        usage_df, dimension_df, "generation", "stat_tier", "total_stats", *extra_cols
    )
    scored_df = with_scores(joined_df).withColumns(
        {
            "generation": null_to_zero("generation"),
            "stat_tier": coalesce("stat_tier", lit("Unknown")),
            "total_stats": null_to_zero("total_stats"),
        }
    )
    return scored_df.select(*TABLES["usage_facts"].columns, *extra_cols)


def with_fact_weights(df: DataFrame, creatures_df: DataFrame) -> DataFrame:
    """Add ``copies``, the number of facts each row represents. Expects a cleaned ``creature_name``.

    Only the counts of duplicate names are joined, so a name shared by a million creatures costs no more
    than one shared by two.
    """
    duplicate_names_df = (
        key_by_name(creature_names(creatures_df))
        .groupBy("creature_name")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined_df = skew_join(
        df, measured(duplicate_names_df, "shared-names"), ["creature_name"], "left"
    )
    return joined_df.withColumn("copies", coalesce("copies", lit(1)))


def weighted_facts(usage_df: DataFrame, creatures_df: DataFrame) -> DataFrame:
    """Return each valid usage row once, with its fact mart row count in ``copies``."""
    return with_fact_weights(clean_usage(usage_df), creatures_df)


def copies(facts_df: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if present, otherwise 1."""
    return col("copies") if "copies" in facts_df.columns else lit(1).cast("bigint")


def weighted_sum(col_name: str) -> Column:
    """Sum a column, weighting each row by ``copies``."""
    return F.sum(col(col_name) * col("copies"))


def count_facts(facts_df: DataFrame, condition: Column | None = None) -> Column:
    """Return the weighted count of facts, optionally limited to those matching ``condition``."""
    weight = copies(facts_df)
    return null_to_zero(F.sum(weight if condition is None else when(condition, weight)))


def sum_usage(facts_df: DataFrame) -> Column:
    """Return the exact weighted sum of ``usage_percentage``."""
    return F.sum(col("usage_percentage") * copies(facts_df))
