"""Month-over-month analyses of the usage rankings.

Most functions take ``monthly_usage``: mean usage per cleaned name, format and valid month. A window
partitioned by creature and format therefore has one row per month, even for hot keys.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from ladderlake.functions.arithmetic import mean_usage, null_to_zero, safe_divide
from ladderlake.functions.dates import (
    is_real_month,
    month_index,
    month_of,
    month_from_index,
    season,
    year_of,
)
from ladderlake.functions.scores import trend_direction, usage_tier
from ladderlake.marts.facts import (
    clean_usage,
    is_high_usage,
    weighted_sum,
    with_fact_weights,
)
from ladderlake.marts.star import in_calendar
from ladderlake.marts.trends import (
    TREND_KEYS,
    MAX_TREND_RANK,
    SERIES_KEYS,
    top_ranked_usage,
)
from ladderlake.operators.ranking import top_k_per_group
from ladderlake.schemas import PERIOD_COLUMNS

UNLISTED = "Unlisted"


def monthly_mean_usage(usage: DataFrame) -> DataFrame:
    """Average valid usage per cleaned name, upper-cased format and valid month."""
    return (
        clean_usage(usage)
        .filter(is_real_month(col("month_year")))
        .groupBy(*TREND_KEYS)
        .agg(
            mean_usage(F.sum("usage_percentage"), count("*")).alias("usage_percentage")
        )
        .withColumn("month", month_index(col("month_year")))
    )


def history_window() -> WindowSpec:
    """Return a window partitioned by name and format, ordered by month."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("month")


def previous_usage() -> Column:
    """Return usage in the previous calendar month, or null if the creature wasn't listed then."""
    is_consecutive = lag("month").over(history_window()) == col("month") - 1
    return when(is_consecutive, lag("usage_percentage").over(history_window()))


def monthly_leaders(monthly_usage: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most used creatures per format and month, with their gap to the leader."""
    leaders = top_k_per_group(
        monthly_usage, PERIOD_COLUMNS, [desc("usage_percentage"), "creature_name"], k
    )
    period_stats = monthly_usage.groupBy(PERIOD_COLUMNS).agg(
        F.max("usage_percentage").alias("top_usage"), count("*").alias("listed_count")
    )
    gap = col("top_usage") - col("usage_percentage")
    return leaders.join(period_stats, PERIOD_COLUMNS).select(
        *PERIOD_COLUMNS,
        "place",
        "creature_name",
        "usage_percentage",
        gap.cast("decimal(12,8)").alias("gap_to_leader"),
        "listed_count",
    )


def biggest_movers(monthly_usage: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` largest usage increases and decreases per format and month."""
    change = col("usage_percentage") - col("previous_usage")
    movers = (
        monthly_usage.withColumn("previous_usage", previous_usage())
        .withColumn("usage_change", change.cast("decimal(12,8)"))
        .withColumn("trend_direction", trend_direction(col("usage_change")))
        .filter(col("trend_direction") != "Stable")
    )
    order = [F.abs("usage_change").desc(), "creature_name"]
    return top_k_per_group(
        movers, [*PERIOD_COLUMNS, "trend_direction"], order, k
    ).select(
        *PERIOD_COLUMNS,
        "trend_direction",
        "place",
        "creature_name",
        "previous_usage",
        "usage_percentage",
        "usage_change",
    )


def _month_over_month_usage(monthly_usage: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` usage for each name listed in ``month`` or the previous month.

    Equivalent to a full outer join of each month with the previous one, in a single pass: each row
    emits its own transition, plus an exit transition if the name isn't listed the next month.
    """

    def build_transition(month: Column, before: Column, after: Column) -> Column:
        return struct(
            month.alias("month"), before.alias("before"), after.alias("after")
        )

    month = col("month")
    usage = col("usage_percentage")
    with_adjacent_months = monthly_usage.withColumns(
        {
            "previous": previous_usage(),
            "stays": lead("month").over(history_window()) == month + 1,
        }
    )
    current_transition = build_transition(month, col("previous"), usage)
    transitions = when(col("stays"), array(current_transition)).otherwise(
        array(current_transition, build_transition(month + 1, usage, lit(None)))
    )
    return with_adjacent_months.select("format_name", inline(transitions))


def meta_turnover(monthly_usage: DataFrame) -> DataFrame:
    """Compute ranking turnover per format for each pair of consecutive months that both have data."""
    before, after = col("before"), col("after")
    return (
        _month_over_month_usage(monthly_usage)
        .groupBy("format_name", "month")
        .agg(
            count_if(before.isNull()).alias("entrants"),
            count_if(after.isNull()).alias("leavers"),
            count_if(before.isNotNull() & after.isNotNull()).alias("stayers"),
            F.sum(
                F.abs(null_to_zero(after) - null_to_zero(before)).cast("decimal(12,8)")
            ).alias("usage_shift"),
        )
        .filter(col("stayers") + least("entrants", "leavers") > 0)
        .withColumn("month", month_from_index(col("month")))
        .withColumnRenamed("month", "month_year")
    )


def tier_transitions(monthly_usage: DataFrame) -> DataFrame:
    """Count transitions between usage tiers per format, including ranking entries and exits."""

    def get_tier(usage_col: str) -> Column:
        return when(isnull(usage_col), UNLISTED).otherwise(usage_tier(col(usage_col)))

    transition_counts = (
        _month_over_month_usage(monthly_usage)
        .groupBy(
            "format_name",
            "month",
            get_tier("before").alias("from_tier"),
            get_tier("after").alias("to_tier"),
        )
        .count()
    )
    # Partitions of both windows are small, with one row per tier pair.
    month_window = Window.partitionBy("format_name", "month")
    from_tier_window = Window.partitionBy("format_name", "from_tier")

    def has_ranking(tier_col: str) -> Column:
        return F.max(col(tier_col) != UNLISTED).over(month_window)

    return (
        transition_counts.withColumn(
            "comparable", has_ranking("from_tier") & has_ranking("to_tier")
        )
        .filter("comparable")
        .groupBy("format_name", "from_tier", "to_tier")
        .agg(F.sum("count").alias("move_count"))
        .withColumn(
            "move_share",
            safe_divide(col("move_count"), F.sum("move_count").over(from_tier_window)),
        )
    )


def creature_format_profile(monthly_usage: DataFrame) -> DataFrame:
    """Summarise format coverage, month coverage and peak usage for each ranked name."""
    peak = struct(
        (-col("usage_percentage")).alias("negated"), "month_year", "format_name"
    )
    # Collecting months is safe because the array size is bounded by the number of calendar months.
    per_format = monthly_usage.groupBy(*SERIES_KEYS).agg(
        collect_list("month_year").alias("months"),
        F.max(is_high_usage()).alias("is_viable"),
        F.min(peak).alias("peak"),
    )
    is_first_in_format = col("index") == 0
    return (
        per_format.select("*", posexplode("months").alias("index", "month_year"))
        .groupBy("creature_name")
        .agg(
            count("*").alias("entry_count"),
            count_if(is_first_in_format).alias("format_count"),
            size(collect_set("month_year")).cast("bigint").alias("month_count"),
            F.min("month_year").alias("first_month"),
            F.max("month_year").alias("last_month"),
            count_if(is_first_in_format & col("is_viable")).alias("viable_formats"),
            (-F.min("peak")["negated"]).alias("peak_usage"),
            F.min("peak")["format_name"].alias("peak_format"),
            F.min("peak")["month_year"].alias("peak_month"),
        )
    )


def top_rank_streaks(usage: DataFrame, max_rank: int = MAX_TREND_RANK) -> DataFrame:
    """Find streaks of consecutive months in which a name ranked ``max_rank`` or better in a format."""
    monthly_ranks = (
        top_ranked_usage(usage, max_rank)
        .filter(is_real_month(col("month_year")))
        .groupBy(*SERIES_KEYS, month_index(col("month_year")).alias("month"))
        .agg(
            F.min("rank_position").alias("rank"),
            F.max("usage_percentage").alias("usage"),
        )
    )
    # Gaps and islands: month minus row number is constant within a streak.
    streak_id = col("month") - row_number().over(history_window())
    return (
        monthly_ranks.withColumn("streak", streak_id)
        .groupBy(*SERIES_KEYS, "streak")
        .agg(
            month_from_index(F.min("month")).alias("first_month"),
            month_from_index(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.min("rank").alias("best_rank"),
            F.max("usage").alias("peak_usage"),
        )
        .drop("streak")
    )


def seasonal_usage(usage: DataFrame, creatures: DataFrame) -> DataFrame:
    """Aggregate facts by format and by the calendar dimension's year and season."""
    month = col("month_year")
    per_name = (
        clean_usage(usage)
        .filter(in_calendar(month))
        .withColumns({"year": year_of(month), "month": month_of(month)})
        .groupBy(*SERIES_KEYS, "year", season(col("month")).alias("season"))
        .agg(
            count("*").alias("rows"),
            bit_or(expr("shiftleft(1, month)")).alias("month_bits"),
            F.sum("usage_percentage").alias("usage"),
            F.sum("raw_count").alias("raw_count"),
        )
    )
    return (
        with_fact_weights(per_name, creatures)
        .groupBy("format_name", "year", "season")
        .agg(
            weighted_sum("rows").alias("fact_count"),
            bit_count(bit_or("month_bits")).cast("bigint").alias("month_count"),
            count("*").alias("name_count"),
            mean_usage(weighted_sum("usage"), weighted_sum("rows")).alias("avg_usage"),
            weighted_sum("raw_count").alias("total_raw_count"),
        )
    )
