"""Summary statistics and KPIs for the raw tables and the marts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
)

from ladderlake.functions.arithmetic import (
    mean_usage,
    null_to_zero,
    percent,
    decimal_divide,
    safe_divide,
)
from ladderlake.marts.facts import count_facts, is_high_usage, sum_usage
from ladderlake.operators.frames import row_count, join_single_row_results, union_all
from ladderlake.operators.ranking import add_row_numbers


def _rounded_mean(column: Column | str) -> Column:
    return decimal_divide(F.sum(column), count(column)).cast("decimal(20,2)")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def creature_size_stats(creatures: DataFrame) -> DataFrame:
    """Return one row with the creature count, mean height and weight in source units, and id range."""
    return creatures.agg(
        count("*").alias("creature_count"),
        safe_divide(F.sum("height"), count("height")).alias("avg_height"),
        safe_divide(F.sum("weight"), count("weight")).alias("avg_weight"),
        F.min("creature_id").alias("min_id"),
        F.max("creature_id").alias("max_id"),
    )


def catalog_inventory(
    creatures: DataFrame, types: DataFrame, stats: DataFrame, abilities: DataFrame
) -> DataFrame:
    """Add type, stat and ability row counts and the base stat sum to each creature."""
    count_expr = count("*")
    child_tables = (
        (types, [count_expr.alias("type_rows")]),
        (
            stats,
            [count_expr.alias("stat_rows"), F.sum("base_stat").alias("base_stat_sum")],
        ),
        (abilities, [count_expr.alias("ability_rows")]),
    )
    inventory = creatures
    for table, aggs in child_tables:
        inventory = inventory.join(
            table.groupBy("creature_id").agg(*aggs), "creature_id", "left"
        )
    metric_cols = ("type_rows", "stat_rows", "ability_rows", "base_stat_sum")
    return inventory.select(
        *creatures.columns, *[null_to_zero(name).alias(name) for name in metric_cols]
    )


def type_counts(types: DataFrame) -> DataFrame:
    """Count rows per type name across all slots."""
    return types.groupBy("type_name").agg(count("*").alias("creature_count"))


def daily_summary(creatures: DataFrame, types: DataFrame, run_date: date) -> DataFrame:
    """Summarise the catalogue in one row. Means are weighted by type count, so dual types count twice."""
    row_weight = coalesce("count", lit(1))

    def weighted_mean(col_name: str) -> Column:
        mean = decimal_divide(
            F.sum(col(col_name) * row_weight),
            F.sum(when(isnotnull(col_name), row_weight)),
        )
        return nullif(mean.cast("decimal(12,2)"), lit(0))

    matched_types = (
        types.select("creature_id", "type_name")
        .distinct()
        .join(creatures, "creature_id", "left_semi")
    )
    summary = creatures.join(
        types.groupBy("creature_id").count(), "creature_id", "left"
    ).agg(
        lit(run_date).alias("run_date"),
        count("*").alias("creature_count"),
        null_to_zero(F.sum(row_weight)).alias("summary_rows"),
        weighted_mean("height").alias("avg_height"),
        weighted_mean("weight").alias("avg_weight"),
    )
    return summary.withColumn(
        "unique_types", matched_types.agg(count_distinct("type_name")).scalar()
    )


def usage_cardinality(usage: DataFrame) -> DataFrame:
    """Return one row with the raw usage row count and distinct name, format and month counts."""
    return usage.agg(
        count("*").alias("total_records"),
        count_distinct("creature_name").alias("unique_creatures"),
        count_distinct("format_name").alias("unique_formats"),
        count_distinct("month_year").alias("unique_months"),
    )


def viable_share(usage: DataFrame) -> DataFrame:
    """Return one row with the number of high-usage rows per 100 distinct names.

    The share can exceed 100 when the input spans multiple months.
    """
    high_count = count_if(is_high_usage())
    name_count = count_distinct("creature_name")
    return usage.agg(
        high_count.alias("high_usage_rows"),
        name_count.alias("unique_creatures"),
        percent(high_count, name_count).alias("viable_share"),
    )


def format_sizes(usage: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, mean usage and any ``extra_aggs`` per raw format name."""
    return usage.groupBy("format_name").agg(
        count("*").alias("row_count"),
        mean_usage(F.sum("usage_percentage"), count("usage_percentage")).alias(
            "avg_usage"
        ),
        *extra_aggs,
    )


def format_distribution(usage: DataFrame) -> DataFrame:
    """Return :func:`format_sizes` with each format's ``place`` by row count descending."""
    order = [desc("row_count"), asc_nulls_last("format_name")]
    numbered = add_row_numbers(format_sizes(usage), order, "place")
    return numbered.withColumn("place", col("place").cast("int"))


def dimension_summary(dimension: DataFrame) -> DataFrame:
    """Return one row with creature, primary type and generation counts, and mean total stats."""
    return dimension.agg(
        count("*").alias("total_creatures"),
        count_distinct("primary_type").alias("unique_types"),
        count_distinct("generation").alias("generations"),
        _rounded_mean(col("total_stats").cast("bigint"))
        .cast("double")
        .alias("avg_total_stats"),
    )


def fact_summary(facts: DataFrame) -> DataFrame:
    """Return one row with the fact count, distinct format and name counts, and mean usage."""
    mean = decimal_divide(sum_usage(facts), count_facts(facts))
    return facts.agg(
        count_facts(facts).alias("usage_records"),
        count_distinct("format_name").alias("format_count"),
        count_distinct("creature_name").alias("ranked_creatures"),
        F.round(mean, 2).cast("double").alias("avg_usage"),
    )


def dashboard_kpis(
    facts: DataFrame, type_scores: DataFrame, run_date: date
) -> DataFrame:
    """Compute the dashboard KPIs from the marts, in the format of :func:`kpi_rows`."""
    kpis = facts.agg(
        count_facts(facts).alias("total_creatures_tracked"),
        count_facts(facts, is_high_usage()).alias("high_usage_creatures"),
        decimal_divide(sum_usage(facts), count_facts(facts)).alias(
            "average_usage_percentage"
        ),
        F.max("usage_percentage").alias("meta_leader_usage"),
    )
    return kpi_rows(
        join_single_row_results(kpis, row_count(type_scores, "types_represented")),
        run_date,
    )


def kpi_rows(kpis: DataFrame, run_date: date) -> DataFrame:
    """Unpivot a row of KPIs and the run date into one row per metric. Empty if there are no facts."""

    def build_metric(name: str, value: Column, text: str | None = None) -> Column:
        return struct(
            lit(name).alias("metric"),
            value.cast("double").alias("metric_number"),
            lit(text).cast("string").alias("metric_text"),
        )

    metrics = [build_metric(name, col(name)) for name in kpis.columns]
    metrics.append(build_metric("analysis_date", lit(None), run_date.isoformat()))
    return kpis.filter(col("total_creatures_tracked") > 0).select(
        inline(array(*metrics))
    )
