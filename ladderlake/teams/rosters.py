"""Normalize recorded teams into rosters (sets of cleaned names) and compute metrics from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    bit_get,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    upper,
    when,
)

from ladderlake.functions.arithmetic import null_to_zero, percent, safe_divide
from ladderlake.functions.dates import month_from_timestamp
from ladderlake.functions.text import clean_name
from ladderlake.marts.dimension import key_by_name
from ladderlake.operators.joins import fan_out_join, skew_join
from ladderlake.operators.ranking import add_row_numbers
from ladderlake.schemas import MEMBER_COLUMNS, PERIOD_COLUMNS

TEAM_SIZE = len(MEMBER_COLUMNS)

# Minimum support: the number of teams that must contain a pair or core for it to be reported.
MIN_TEAMS = 5
MIN_CORE_SIZE = 3


def members() -> Column:
    """Return an array of a team's distinct, non-empty cleaned names (up to six), sorted by code point."""
    names = array(*map(clean_name, MEMBER_COLUMNS))
    return sort_array(array_distinct(array_remove(names, "")))


def build_rosters(teams: DataFrame) -> DataFrame:
    """Build a roster with ``members``, month, wins and ``games`` for each team with a non-null format."""
    wins = null_to_zero("wins").cast("bigint")
    return teams.filter(col("format_name").isNotNull()).select(
        "team_id",
        upper("format_name").alias("format_name"),
        month_from_timestamp(col("created_at")).alias("month_year"),
        members().alias("members"),
        "rating",
        wins.alias("wins"),
        (wins + null_to_zero("losses")).alias("games"),
    )


def explode_members(teams: DataFrame) -> DataFrame:
    """Return one row per member with its ``slot`` and ``creature_name``; both are null for an empty team.

    With an inner ``explode``, Spark would clean every name a second time to filter out empty teams.
    """
    return teams.select("*", posexplode_outer("members").alias("slot", "creature_name"))


def build_team_aggregates() -> list[Column]:
    """Build the ``team_count`` and ``win_rate`` aggregate expressions for a group of rosters."""
    win_rate = safe_divide(F.sum("wins"), F.sum("games"))
    return [count("*").alias("team_count"), win_rate.alias("win_rate")]


def with_team_total(
    df: DataFrame, teams: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Add ``all_teams``, the number of rosters in each row's group, including empty rosters."""
    return skew_join(
        df, teams.groupBy(group_keys).agg(count("*").alias("all_teams")), group_keys
    )


def team_usage_rates(teams: DataFrame) -> DataFrame:
    """Compute monthly usage rankings per format from rosters rather than usage reports."""
    dated_teams = teams.filter(col("month_year").isNotNull())
    team_members = explode_members(dated_teams).filter(col("creature_name").isNotNull())
    counts = team_members.groupBy(*PERIOD_COLUMNS, "creature_name").agg(
        *build_team_aggregates()
    )
    ranked = add_row_numbers(
        counts, [desc("team_count"), "creature_name"], "rank", by=PERIOD_COLUMNS
    )
    return with_team_total(ranked, dated_teams, PERIOD_COLUMNS).select(
        *counts.columns,
        percent(col("team_count"), col("all_teams")).alias("usage_percentage"),
        col("rank").cast("int").alias("rank_position"),
    )


def frequent_team_cores(teams: DataFrame, min_teams: int = MIN_TEAMS) -> DataFrame:
    """Find the itemsets of three to six members that appear in at least ``min_teams`` teams of a format.

    A team has at most 42 such subsets, so they are counted in one pass, with no candidate generation.
    Identical rosters are aggregated first, then their subsets are enumerated with bit masks.
    """
    masks = [
        mask for mask in range(1 << TEAM_SIZE) if mask.bit_count() >= MIN_CORE_SIZE
    ]
    selected_members = [
        when(bit_get("mask", lit(slot)) == 1, get("members", slot))
        for slot in range(TEAM_SIZE)
    ]
    cores = (
        teams.groupBy("format_name", "members")
        .count()
        .withColumn("mask", explode(lit(masks)))
        .filter(expr("mask < shiftleft(1, size(members))"))
        .groupBy(
            "format_name",
            concat_ws(",", *selected_members).alias("core"),
            bit_count("mask").alias("core_size"),
        )
        .agg(F.sum("count").alias("team_count"))
        .filter(col("team_count") >= min_teams)
    )
    support = safe_divide(col("team_count"), col("all_teams"))
    return with_team_total(cores, teams, ["format_name"]).select(
        *cores.columns, support.alias("support")
    )


def team_type_coverage(teams: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate win rates and ratings by format and the number of types that a team covers."""
    types = explode(array("primary_type", "secondary_type")).alias("type_name")
    types_by_name = key_by_name(
        dimension, types, lit(True).alias("is_known")
    ).distinct()
    is_unknown = col("creature_name").isNotNull() & col("is_known").isNull()
    return (
        fan_out_join(explode_members(teams), types_by_name, ["creature_name"], "left")
        .groupBy("team_id", "format_name", "rating", "wins", "games")
        .agg(
            size(collect_set("type_name")).alias("type_count"),
            F.max(is_unknown).alias("is_incomplete"),
        )
        .groupBy("format_name", "type_count")
        .agg(
            *build_team_aggregates(),
            safe_divide(F.sum("rating"), count("rating")).alias("avg_rating"),
            count_if("is_incomplete").alias("incomplete_teams"),
        )
    )
