"""Relationship between total base stats and usage, over all fact-creature pairs that share a name.

Creatures and usage rows are pre-aggregated separately by name and the results multiplied, which
avoids materializing the many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ladderlake.functions.arithmetic import null_to_zero, decimal_divide
from ladderlake.functions.bins import axis_of, bin_number, in_units, upper_edge
from ladderlake.marts.dimension import key_by_name
from ladderlake.operators.frames import join_single_row_results
from ladderlake.operators.joins import skew_join
from ladderlake.operators.scratch import materialize

GRID_BINS = 30


def _aggregate_moments(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Aggregate per name into a struct of row count, non-null count, mean, variance, min and max."""
    moments = struct(
        count("*").alias("rows"),
        count(value_col).alias("count"),
        decimal_divide(F.sum(value_col), count(value_col)).cast("double").alias("mean"),
        var_pop(value_col).alias("variance"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    return df.groupBy("creature_name").agg(moments.alias(output_col))


def _join_moments_by_name(cleaned_usage: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join the ``stats`` and ``usage`` moments for names that have values on both sides."""
    stats = _aggregate_moments(
        key_by_name(dimension, "total_stats"), "total_stats", "stats"
    ).filter("stats.count > 0")
    return materialize(
        _aggregate_moments(cleaned_usage, "usage_percentage", "usage").join(
            stats, "creature_name"
        ),
        "names",
    )


def stats_usage_correlation(
    cleaned_usage: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return one row with the Pearson correlation of total base stats and usage.

    The correlation is null if either is constant. Values are mean-centred before squaring to avoid
    catastrophic cancellation when usage has low variance.
    """
    moments = _join_moments_by_name(cleaned_usage, dimension)
    x = col("stats")
    y = col("usage")
    pair_count = x["rows"] * x["count"] * y["count"]

    def weighted_mean(value: Column) -> Column:
        return F.sum(pair_count * value) / F.sum(pair_count)

    def has_variance(measure: Column) -> Column:
        return F.min(measure["least"]) < F.max(measure["greatest"])

    global_means = moments.agg(
        weighted_mean(x["mean"]).alias("x_centre"),
        weighted_mean(y["mean"]).alias("y_centre"),
    )
    dx = x["mean"] - col("x_centre")
    dy = y["mean"] - col("y_centre")
    stddev_product = sqrt(
        weighted_mean(x["variance"] + dx * dx) * weighted_mean(y["variance"] + dy * dy)
    )
    correlation = greatest(
        lit(-1), least(lit(1), try_divide(weighted_mean(dx * dy), stddev_product))
    )
    return join_single_row_results(moments, global_means).agg(
        null_to_zero(F.sum(pair_count)).alias("pair_count"),
        when(has_variance(x) & has_variance(y), correlation).alias("correlation"),
    )


def stats_usage_grid(
    cleaned_usage: DataFrame, dimension: DataFrame, num_bins: int = GRID_BINS
) -> DataFrame:
    """Build a 2D histogram of total base stats by usage: pair count and edges per non-empty cell."""
    moments = _join_moments_by_name(cleaned_usage, dimension)
    num_bins_col = lit(num_bins)
    measures = ("stats", "usage")
    bound_structs = [
        struct(*[col(measure)[bound].alias(measure) for measure in measures])
        for bound in ("least", "greatest")
    ]
    bounds = moments.select(inline(array(*bound_structs)))
    axes = bounds.agg(
        *[
            axis_of(in_units(col(measure))).alias(f"{measure}_axis")
            for measure in measures
        ]
    )

    def count_by_bin(df: DataFrame, value_col: str, measure: str) -> DataFrame:
        bin_col = bin_number(
            in_units(col(value_col)), col(f"{measure}_axis"), num_bins_col
        ).alias(f"{measure}_bin")
        binned = join_single_row_results(df.filter(isnotnull(value_col)), axes).select(
            "creature_name", bin_col
        )
        return binned.groupBy(binned.columns).agg(count("*").alias(f"{measure}_rows"))

    def get_bin_edge(measure: str, suffix: str, offset: int) -> Column:
        return upper_edge(
            col(f"{measure}_bin") + offset, col(f"{measure}_axis"), num_bins_col
        ).alias(f"{measure}_{suffix}")

    name_counts = moments.select("creature_name", col("stats.rows").alias("namesakes"))
    stats_bins = count_by_bin(
        key_by_name(dimension, "total_stats"), "total_stats", "stats"
    ).join(name_counts, "creature_name")
    cells = (
        skew_join(
            count_by_bin(cleaned_usage, "usage_percentage", "usage"),
            stats_bins,
            ["creature_name"],
        )
        .groupBy("stats_bin", "usage_bin")
        .agg(
            F.sum(col("namesakes") * col("stats_rows") * col("usage_rows")).alias(
                "pair_count"
            )
        )
    )
    edges = [
        get_bin_edge(measure, suffix, offset)
        for measure in measures
        for suffix, offset in (("lower", -1), ("upper", 0))
    ]
    return join_single_row_results(cells, axes).select(
        "stats_bin", "usage_bin", *edges, "pair_count"
    )
