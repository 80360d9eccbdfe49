"""Reports on usage rows that are rejected by cleaning, or left unmatched or duplicated by the name join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    replace,
    sort_array,
    when,
)

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.text import clean_name
from ladderlake.marts.dimension import key_by_name, creature_names
from ladderlake.marts.facts import usage_rules, filter_valid_usage
from ladderlake.operators.joins import skew_join


def usage_rejects(usage: DataFrame) -> DataFrame:
    """Return usage rows excluded from the fact table, each with the first validation rule it fails."""
    reason = coalesce(*[when(~rule, name) for name, rule in usage_rules().items()])
    return usage.select(
        "usage_id",
        "creature_name",
        "format_name",
        "month_year",
        "usage_percentage",
        reason.alias("reason"),
    ).filter(col("reason").isNotNull())


def _aggregate_usage_by_name(usage: DataFrame) -> DataFrame:
    """Aggregate valid usage by cleaned name, grouping by raw name first to clean each spelling only once."""
    usage_by_raw_name = (
        filter_valid_usage(usage)
        .groupBy("creature_name")
        .agg(
            count("*").alias("row_count"), F.max("usage_percentage").alias("max_usage")
        )
    )
    return usage_by_raw_name.groupBy(
        clean_name("creature_name").alias("creature_name")
    ).agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("spellings"),
        F.max("max_usage").alias("max_usage"),
    )


def unmatched_usage_names(usage: DataFrame, creatures: DataFrame) -> DataFrame:
    """Return usage names that match no creature, with candidate matches found by ignoring hyphens."""
    catalog = key_by_name(creature_names(creatures), "creature_id")
    unhyphenated = replace("creature_name", lit("-"), lit("")).alias("unhyphenated")
    candidates = catalog.groupBy(unhyphenated).agg(
        count("*").alias("candidates"), F.min("creature_id").alias("suggested_id")
    )
    catalog_names = catalog.select("creature_name").distinct()
    unmatched_df = _aggregate_usage_by_name(usage).join(
        catalog_names, "creature_name", "left_anti"
    )
    return (
        skew_join(
            unmatched_df.select("*", unhyphenated), candidates, ["unhyphenated"], "left"
        )
        .withColumn("candidates", null_to_zero("candidates"))
        .drop("unhyphenated")
    )


def name_collisions(creatures: DataFrame, usage: DataFrame) -> DataFrame:
    """Return cleaned names shared by multiple creatures, counting the extra fact rows from join fan-out."""
    collisions = (
        creature_names(creatures)
        .groupBy("name_clean")
        .agg(
            sort_array(collect_list("creature_id")).alias("creature_ids"),
            count("*").alias("creature_count"),
        )
        .filter(col("creature_count") > 1)
    )
    usage_counts = _aggregate_usage_by_name(usage).selectExpr(
        "creature_name name_clean", "row_count usage_rows"
    )
    return (
        collisions.join(usage_counts, "name_clean", "left")
        .withColumn("usage_rows", null_to_zero("usage_rows"))
        .withColumn("extra_facts", col("usage_rows") * (col("creature_count") - 1))
    )
