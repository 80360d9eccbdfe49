"""Quality checks that a load must pass before its data is published.

A gate computes its table's metrics in one scan and returns every check as a row of ``check_name``,
``observed``, ``threshold`` and ``passed``, so one failure does not mask another.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from ladderlake.functions.arithmetic import decimal_divide, safe_divide
from ladderlake.functions.dates import timestamp_literal
from ladderlake.marts.facts import MAX_USAGE, MIN_USAGE

MIN_COMPLETENESS = 0.9
MIN_USAGE_RECORDS = 100
MIN_RANKED_CREATURES = 50
FRESHNESS_WINDOW = timedelta(days=1)


class QualityGateError(RuntimeError):
    """Raised when one or more quality gate checks fail."""


def _build_check(
    metric: str, threshold: float | None = None, condition: Column | None = None
) -> Column:
    """Build the check result for ``metric``. Without a condition, it is informational and always passes."""
    passed = lit(True) if condition is None else coalesce(condition, lit(False))
    return struct(
        lit(metric).alias("check_name"),
        col(metric).cast("double").alias("observed"),
        lit(threshold).cast("double").alias("threshold"),
        passed.alias("passed"),
    )


def _build_min_check(metric: str, threshold: float) -> Column:
    return _build_check(metric, threshold, col(metric) >= threshold)


def compute_catalog_metrics(creatures: DataFrame) -> DataFrame:
    """Return one row with the creature count, height and weight completeness, and empty name count."""
    return creatures.agg(
        count("*").alias("row_count"),
        safe_divide(least(count("height"), count("weight")), count("*")).alias(
            "completeness"
        ),
        count_if(coalesce("creature_name", lit("")) == "").alias("empty_names"),
    )


def evaluate_catalog_checks(
    metrics: DataFrame, min_completeness: float = MIN_COMPLETENESS
) -> DataFrame:
    """Check the row count, completeness and empty name count from :func:`compute_catalog_metrics`."""
    checks = array(
        _build_min_check("row_count", 1),
        _build_min_check("completeness", min_completeness),
        _build_check("empty_names", 0, col("empty_names") == 0),
    )
    return metrics.select(inline(checks))


def compute_usage_metrics(usage: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row of volume, cardinality, value range and freshness metrics for the raw usage table."""
    percentage = col("usage_percentage")
    is_recent = col("created_at") >= timestamp_literal(run_time - FRESHNESS_WINDOW)
    return usage.agg(
        count("*").alias("total_records"),
        count_distinct("creature_name").alias("unique_creatures"),
        count_distinct("format_name").alias("unique_formats"),
        F.max(percentage).alias("max_usage"),
        F.min(percentage).alias("min_usage"),
        decimal_divide(F.sum(percentage), count(percentage))
        .cast("double")
        .alias("avg_usage"),
        count_if(is_recent).alias("recent_records"),
    )


def evaluate_usage_checks(
    metrics: DataFrame,
    min_records: int = MIN_USAGE_RECORDS,
    min_creatures: int = MIN_RANKED_CREATURES,
) -> DataFrame:
    """Check :func:`compute_usage_metrics` output. Format count, mean usage and freshness are informational."""
    max_usage = col("max_usage")
    checks = array(
        _build_min_check("total_records", min_records),
        _build_min_check("unique_creatures", min_creatures),
        _build_check(
            "max_usage", MAX_USAGE, (max_usage > MIN_USAGE) & (max_usage <= MAX_USAGE)
        ),
        _build_min_check("min_usage", MIN_USAGE),
        _build_check("unique_formats"),
        _build_check("avg_usage"),
        _build_check("recent_records"),
    )
    return metrics.select(inline(checks))


def get_failure_messages(checks: DataFrame) -> list[str]:
    """Return one message per failed check. A gate has few checks, so collecting them is safe."""
    return [
        f"{check.check_name} is {check.observed} (threshold {check.threshold})"
        for check in checks.filter(~col("passed")).collect()
    ]


def enforce_checks(checks: DataFrame) -> DataFrame:
    """Return the checks if all passed, and raise :class:`QualityGateError` otherwise."""
    failures = get_failure_messages(checks)
    if failures:
        raise QualityGateError("; ".join(failures))
    return checks
