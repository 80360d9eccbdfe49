"""Usage distribution metrics: quantiles, diversity, histograms and sketch-based approximations.

Exact quantiles scale to any input size here. Valid usage has 4 decimal places and lies between 0
and 100, so a group has at most 1,000,001 distinct values, and only their counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat,
    exists,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
)

from ladderlake.functions.arithmetic import (
    sum_squared_deviations,
    null_to_zero,
    percent,
    decimal_divide,
    safe_divide,
)
from ladderlake.functions.bins import UNITS, axis_of, bin_number, in_units, upper_edge
from ladderlake.functions.scores import MEDIUM_USAGE
from ladderlake.marts.facts import (
    copies,
    count_facts,
    exact_viability,
    is_high_usage,
    sum_usage,
)
from ladderlake.operators.joins import skew_join
from ladderlake.operators.scratch import materialize
from ladderlake.schemas import PERIOD_COLUMNS

QUANTILES = {"p25": 0.25, "median_usage": 0.5, "p75": 0.75, "p99": 0.99}

# Diversity score: 3 points per high-usage fact and 2 per medium-usage fact, scaled to 100 facts.
HIGH_USAGE_POINTS = 3
MEDIUM_USAGE_POINTS = 2
HEALTHY_THRESHOLD = 60
STALE_THRESHOLD = 30
CENTRALIZED_THRESHOLD = 0.1

HISTOGRAM_BINS = {"usage": 30, "viability": 20}

# Quantile lookup first finds the range of this many values, then the value within that range.
_VALUES_PER_RANGE = 1000

# 2^14 HyperLogLog registers give a standard error of 0.8%, and exact counts for small sets.
SKETCH_SIZE = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _exact_quantiles(facts: DataFrame) -> dict[str, Column]:
    quantiles = percentile(
        col("usage_percentage").cast("double"), list(QUANTILES.values()), copies(facts)
    )
    return {name: quantiles[index].alias(name) for index, name in enumerate(QUANTILES)}


def _diversity_metrics(facts: DataFrame) -> list[Column]:
    total_count = count_facts(facts)
    high_count = count_facts(facts, is_high_usage())
    medium_count = count_facts(
        facts, (col("usage_percentage") >= MEDIUM_USAGE) & ~is_high_usage()
    )
    points = HIGH_USAGE_POINTS * high_count + MEDIUM_USAGE_POINTS * medium_count
    verdict = when(100 * points > HEALTHY_THRESHOLD * total_count, "healthy").when(
        100 * points < STALE_THRESHOLD * total_count, "stale"
    )
    return [
        high_count.alias("high_count"),
        medium_count.alias("medium_count"),
        percent(points, total_count).alias("diversity_score"),
        verdict.alias("verdict"),
    ]


def usage_distribution(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and interpolated quantiles of usage.

    Aggregates overall or by ``group_cols``. Window partitions are limited to about 1,000 rows:
    either the ranges of one group or the values of one range.
    """
    value = col("value")
    weight = col("copies").cast("decimal(20,0)")
    count = col("fact_count")
    value_counts = facts.groupBy(
        *group_cols, in_units(col("usage_percentage")).alias("value")
    ).agg(count_facts(facts).alias("copies"))
    value_counts = materialize(value_counts, "value-counts").withColumn(
        "range", floor(value / _VALUES_PER_RANGE)
    )
    sum_terms = {
        "fact_count": col("copies"),
        "total": weight * value,
        "squares": weight * (value * value),
    }
    ranges = value_counts.groupBy(*group_cols, "range").agg(
        *[F.sum(term).alias(name) for name, term in sum_terms.items()]
    )

    group_window = Window.partitionBy(*group_cols)
    end_rank = F.sum(count).over(group_window.orderBy("range"))
    ranges = ranges.select(
        *[
            *group_cols,
            "range",
            (end_rank - count).alias("start"),
            end_rank.alias("end"),
        ],
        *[F.sum(name).over(group_window).alias(name) for name in sum_terms],
    )
    probabilities = {"min_usage": 0, **QUANTILES, "max_usage": 1}
    positions = {
        name: lit(prob).cast("decimal(5,4)") * (count - 1)
        for name, prob in probabilities.items()
    }
    ranks = array(
        *[
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        ]
    )

    def contains_rank(rank: Column) -> Column:
        return (col("start") <= rank) & (rank < col("end"))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(rank), value))
            for rank in (floor(position), ceil(position))
        )
        return (lower + (upper - lower) * F.max(position % 1).cast("double")) / UNITS

    candidates = skew_join(
        value_counts,
        ranges.filter(exists(ranks, contains_rank)),
        [*group_cols, "range"],
        nulls_match=True,
    )
    end_rank = col("start") + F.sum("copies").over(
        Window.partitionBy(*group_cols, "range").orderBy(value)
    )
    n, total, sum_squares = map(F.max, sum_terms)
    return (
        candidates.withColumn("end", end_rank)
        .withColumn("start", col("end") - col("copies"))
        .groupBy(*group_cols)
        .agg(
            null_to_zero(n).alias("fact_count"),
            decimal_divide(total / UNITS, n).cast("double").alias("mean_usage"),
            (
                sqrt(safe_divide(sum_squared_deviations(n, total, sum_squares), n - 1))
                / UNITS
            ).alias("stddev_usage"),
            *[
                interpolate(position).alias(name)
                for name, position in positions.items()
            ],
        )
    )


def meta_health(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute usage diversity (0 to 300) and concentration, overall or by ``group_cols``."""
    high_share = safe_divide(count_facts(facts, is_high_usage()), count_facts(facts))
    concentration = when(high_share < CENTRALIZED_THRESHOLD, "centralized").when(
        high_share.isNotNull(), "diverse"
    )
    return facts.groupBy(*group_cols).agg(
        count_facts(facts).alias("fact_count"),
        *_diversity_metrics(facts),
        high_share.alias("high_share"),
        concentration.alias("concentration"),
    )


def monthly_meta_health(facts: DataFrame) -> DataFrame:
    """Compute usage distribution and diversity metrics per format and month."""
    quantiles = _exact_quantiles(facts)
    return facts.groupBy(PERIOD_COLUMNS).agg(
        count_facts(facts).alias("fact_count"),
        decimal_divide(sum_usage(facts), count_facts(facts))
        .cast("double")
        .alias("mean_usage"),
        quantiles["median_usage"],
        quantiles["p99"],
        *_diversity_metrics(facts),
    )


def _count_measure_values(facts: DataFrame) -> DataFrame:
    """Count facts per histogram ``measure`` and ``value``."""
    measures = {"usage": col("usage_percentage"), "viability": exact_viability()}
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            lit(HISTOGRAM_BINS[name]).alias("bins"),
            in_units(measure).alias("value"),
        )
        for name, measure in measures.items()
    ]
    return (
        facts.select("*", inline(array(*measure_structs)))
        .filter(col("value").isNotNull())
        .groupBy("measure", "bins", "value")
        .agg(count_facts(facts).alias("copies"))
    )


def fact_histograms(facts: DataFrame) -> DataFrame:
    """Build equal-width histograms of usage and viability.

    Empty bins are included, and the last bin's upper edge is inclusive.
    """
    value_counts = materialize(_count_measure_values(facts), "value-counts")
    value, weight, axis, num_bins = map(col, ("value", "copies", "axis", "bins"))
    measure_stats = value_counts.groupBy("measure", "bins").agg(
        axis_of(value).alias("axis"),
        (
            safe_divide(F.sum(value.cast("decimal(16,0)") * weight), F.sum(weight))
            / UNITS
        ).alias("mean"),
    )
    # Both are small: measure_stats has one row per measure, and bin_counts at most one per bin.
    bin_counts = (
        value_counts.join(broadcast(measure_stats), ["measure", "bins"])
        .groupBy("measure", bin_number(value, axis, num_bins).alias("bin_number"))
        .agg(F.sum(weight).alias("fact_count"))
    )
    all_bins = measure_stats.withColumn("bin_number", explode(sequence(lit(1), "bins")))
    return all_bins.join(bin_counts, ["measure", "bin_number"], "left").select(
        "measure",
        "bin_number",
        upper_edge(col("bin_number") - 1, axis, num_bins).alias("lower_edge"),
        upper_edge(col("bin_number"), axis, num_bins).alias("upper_edge"),
        null_to_zero("fact_count").alias("fact_count"),
        col("mean").alias("measure_mean"),
    )


def trend_direction_share(trends: DataFrame) -> DataFrame:
    """Return the count and percentage of rising, falling and stable trend rows."""
    counts = trends.groupBy("trend_direction").agg(F.count("*").alias("trend_count"))
    # The unpartitioned window is safe because there are at most three rows.
    total = F.sum("trend_count").over(Window.partitionBy())
    return counts.withColumn("share_percent", percent(col("trend_count"), total))


def approx_usage_cardinality(usage: DataFrame) -> DataFrame:
    """Estimate distinct names and formats, per month and overall. Only sketches are shuffled."""
    sketch_cols = {"approx_creatures": "creature_name", "approx_formats": "format_name"}
    # HLL sketches ignore empty strings, so add a prefix to count them like any other value.
    sketches = [
        hll_sketch_agg(concat(lit("="), column), SKETCH_SIZE).alias(name)
        for name, column in sketch_cols.items()
    ]
    monthly = usage.groupBy("month_year").agg(
        F.count("*").alias("total_records"), *sketches
    )
    overall = monthly.agg(
        lit("all").alias("grain"),
        lit(None).cast("string").alias("month_year"),
        null_to_zero(F.sum("total_records")).alias("total_records"),
        *[hll_union_agg(name).alias(name) for name in sketch_cols],
    )
    combined = overall.unionByName(monthly.withColumn("grain", lit("month")))
    # Union each sketch with itself: an unmerged sketch's running estimate depends on row order.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name)) for name in sketch_cols
    }
    return combined.withColumns(
        {name: null_to_zero(estimate) for name, estimate in estimates.items()}
    )


def approx_usage_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate usage quantiles per format, plus an overall rollup row with a null format.

    Expects the fact mart (one row per fact), because Spark's quantile sketch doesn't support weights.
    """
    usage = col("usage_percentage")
    quantiles = percentile_approx(
        usage.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return facts.rollup("format_name").agg(
        F.count("*").alias("fact_count"),
        F.min(usage).alias("min_usage"),
        *[
            quantiles[index].cast("decimal(8,4)").alias(name)
            for index, name in enumerate(QUANTILES)
        ],
        F.max(usage).alias("max_usage"),
    )
