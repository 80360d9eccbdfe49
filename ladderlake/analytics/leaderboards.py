"""Top-k leaderboards. Nulls sort last and ties are broken by key, so results are deterministic."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from ladderlake.analytics.summaries import format_sizes
from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.text import title_case
from ladderlake.marts.dimension import pivot_stats
from ladderlake.marts.facts import is_high_usage
from ladderlake.operators.frames import join_single_row_results
from ladderlake.operators.ranking import Order, add_row_numbers, top_k, top_k_per_group
from ladderlake.operators.scratch import materialize

CORE_TYPE_COUNT = 3
DIGEST_MAX_RANK = 10
DIGEST_SIZE = 10


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of ``measure`` descending, then ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def join_top_k(df: DataFrame, order: Order, dimension: DataFrame, k: int) -> DataFrame:
    """Left join each of the top ``k`` rows to the first ``k`` creatures with the same name.

    Every input row yields at least one output row, so the result contains the top ``k`` of the
    complete join. Applying the limit before the join avoids shuffling either large table.
    """
    top_rows = materialize(df.orderBy(*order).limit(k), "top")
    creatures = dimension.withColumnRenamed("name_clean", "creature_name")
    matched_creatures = creatures.join(
        broadcast(top_rows), "creature_name", "left_semi"
    )
    top_matches = top_k_per_group(
        matched_creatures, ["creature_name"], ["creature_id"], k
    ).drop("place")
    return top_rows.join(broadcast(top_matches), "creature_name", "left")


def top_by_usage(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` facts by usage across all formats and months, leader first."""
    return top_k(
        facts, descending_order("usage_percentage", "usage_id", "creature_id"), k
    ).select(
        "place",
        "usage_id",
        "creature_id",
        "creature_name",
        "usage_percentage",
        "rank_position",
        "viability_score",
    )


def top_by_viability(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` facts by viability score across all formats and months."""
    return top_k(
        facts, descending_order("viability_score", "usage_id", "creature_id"), k
    ).select(
        "place",
        "usage_id",
        "creature_id",
        "creature_name",
        "format_name",
        "usage_percentage",
        "viability_score",
    )


def top_types(type_scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` (primary type, format) pairs, flagging the first three as a team's core."""
    order = descending_order("type_meta_score", "primary_type", "format_name")
    return top_k(type_scores, order, k).select(
        "place",
        "primary_type",
        "format_name",
        "creature_count",
        "avg_usage",
        "type_meta_score",
        (col("place") <= CORE_TYPE_COUNT).alias("is_core"),
    )


def strongest_creatures(stats: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` creatures by total base stats. The total is null if any stat is missing."""
    strongest = top_k(
        pivot_stats(stats, fill=None), descending_order("total_stats", "creature_id"), k
    )
    return strongest.select(
        "place", "creature_id", "total_stats", "hp", "attack", "defense"
    )


def sample_creatures(creatures: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` creatures with the lowest ids as a deterministic sample."""
    return creatures.orderBy("creature_id").limit(k)


def rank_leaderboard(usage: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return raw usage rows ranked ``max_rank`` or better, with ``place`` numbered by usage."""
    top_ranked = usage.filter(col("rank_position") <= max_rank).select(
        "usage_id",
        title_case("creature_name").alias("display_name"),
        "format_name",
        "month_year",
        "usage_percentage",
        "rank_position",
    )
    numbered = add_row_numbers(
        top_ranked, descending_order("usage_percentage", "usage_id"), "place"
    )
    return numbered.select("place", *top_ranked.columns)


def collect_sorted_structs(order: Order, *fields: str) -> Column:
    """Collect ``fields`` into an array of structs, sorted ascending by ``order``."""
    sort_keys = [struct(key).alias(f"key_{index}") for index, key in enumerate(order)]
    return sort_array(
        collect_list(struct(*sort_keys, struct(*fields).alias("record")))
    )["record"]


def usage_digest(usage: DataFrame, run_date: date) -> DataFrame:
    """Build the weekly digest as one nested row: top creatures, format sizes and the leader.

    The row holds one array element per format. ``format_distribution`` returns that data as a table.
    """
    top_ranked = usage.filter(col("rank_position") <= DIGEST_MAX_RANK)
    top_creatures = top_k(
        top_ranked, descending_order("usage_percentage", "usage_id"), DIGEST_SIZE
    ).agg(
        collect_sorted_structs(
            ["place"],
            "creature_name",
            "format_name",
            "usage_percentage",
            "rank_position",
        ).alias("top_creatures")
    )
    format_order = [-col("row_count"), isnull("format_name"), "format_name"]
    format_summary = format_sizes(
        usage, count_if(is_high_usage()).alias("high_rows")
    ).agg(
        collect_sorted_structs(
            format_order, "format_name", "row_count", "avg_usage"
        ).alias("formats"),
        null_to_zero(F.sum("high_rows")).alias("high_usage_rows"),
    )
    leader = get("top_creatures", 0)
    return join_single_row_results(format_summary, top_creatures).select(
        lit(run_date).alias("analysis_date"),
        "top_creatures",
        col("formats").alias("format_distribution"),
        "high_usage_rows",
        when(leader.isNull(), "Unknown")
        .otherwise(leader["creature_name"])
        .alias("meta_leader"),
    )
