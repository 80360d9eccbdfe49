"""Data quality reports over a folder of stored and landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from ladderlake.operators.scratch import materialize
from ladderlake.quality import constraints, gates, history, matching
from ladderlake.sources.tables import read_table, read_tables


def catalog_quality_gate(
    spark: SparkSession, folder: str, enforce: bool = False
) -> DataFrame:
    """Check that the catalog is non-empty, meets the completeness threshold and has no empty names."""
    checks = gates.evaluate_catalog_checks(
        gates.compute_catalog_metrics(read_table(spark, folder, "creatures"))
    )
    return gates.enforce_checks(checks) if enforce else checks


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count key, foreign key, not-null and length constraint violations per stored table."""
    table_names = list(constraints.CONSTRAINTS)
    return constraints.constraint_audit(
        dict(zip(table_names, read_tables(spark, folder, *table_names)))
    )


def usage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage rows excluded from the fact table, with the rejection reason."""
    return matching.usage_rejects(read_table(spark, folder, "usage_stats"))


def unmatched_usage_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage names that match no creature, with candidate matches found by ignoring hyphens."""
    return matching.unmatched_usage_names(
        *read_tables(spark, folder, "usage_stats", "creatures")
    )


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned names shared by multiple creatures, with the resulting duplicate fact counts."""
    return matching.name_collisions(
        *read_tables(spark, folder, "creatures", "usage_stats")
    )


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months missing from each format's history, flagging those with a landed report."""
    return history.missing_months(
        *read_tables(spark, folder, "usage_stats", "usage_reports")
    )
