"""Tests for sorting facts without shuffling derived columns."""

from pyspark.sql.functions import col, desc, when

from ladderlake.marts.facts import fact_scores, with_scores
from ladderlake.operators.ranking import sort_without_derived_columns
from tests.helpers import collect_rows


def make_scored_facts(spark):
    usage_expr = "CAST(id * 7919 % 100000 / 1000 AS decimal(8,4)) AS usage_percentage"
    return with_scores(
        spark.range(3000).selectExpr(
            "id", usage_expr, "CAST(nullif(id % 997, 0) AS int) AS rank_position"
        )
    )


def test_sort_preserves_overridden_derived_values(spark, many_partitions):
    overrides = {
        "usage_tier": when(col("id") % 5 == 0, "Banned").otherwise(col("usage_tier")),
        "viability_score": when(col("id") % 7 > 0, col("viability_score")),
    }
    facts_df = make_scored_facts(spark).withColumns(overrides).localCheckpoint()
    sort_keys = [desc("usage_percentage"), "id"]
    assert collect_rows(
        sort_without_derived_columns(facts_df, sort_keys, fact_scores())
    ) == collect_rows(facts_df.orderBy(*sort_keys))


def test_sort_excludes_derived_columns_from_shuffle(spark, stages_of):
    def measure_shuffle_bytes(df):
        return sum(stage.shuffleWriteBytes() for stage in stages_of(df.collect))

    facts_df = make_scored_facts(spark).localCheckpoint()
    sort_keys = [desc("usage_percentage"), "id"]
    assert (
        0
        < measure_shuffle_bytes(
            sort_without_derived_columns(facts_df, sort_keys, fact_scores())
        )
        < 0.8 * measure_shuffle_bytes(facts_df.orderBy(*sort_keys))
    )
