"""Incremental refresh of the published trend mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from ladderlake.ingest.reports import STORED
from ladderlake.marts import trends
from ladderlake.marts.facts import with_clean_keys
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.merge import replace_rows
from ladderlake.operators.scratch import materialize
from ladderlake.plans.usage import merge_reports
from ladderlake.sources.warehouse import Warehouse


def apply_trend_changes(
    warehouse: Warehouse, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Replace the affected series' ``old_df`` rows in the mart with ``new_df`` and return the diff.

    Only months that contain a changed row are rewritten.
    """
    diff_df = materialize(trends.differences(old_df, new_df), "differences")
    changed_keys = diff_df.select("key.*")
    upserts = diff_df.filter("new IS NOT NULL")
    shards = warehouse.shards_touched({"usage_trends": changed_keys})
    existing_df = warehouse.read_or_empty("usage_trends", shards["usage_trends"])
    merged_df = replace_rows(
        existing_df,
        upserts.select("key.*", "new.*"),
        trends.TREND_KEYS,
        cleared=changed_keys,
    )
    warehouse.publish({"usage_trends": merged_df}, shards)
    return diff_df


def refresh_trends(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Merge reports, incrementally refresh the trend mart, and return its changes.

    Only series that appear in the reports are recomputed. Each is recomputed over its full history,
    because a correction to one month also changes the following row.
    """
    existing_df = warehouse.read("usage_trends")
    accepted_reports = merge_reports(warehouse, reports).filter(
        col("verdict") == STORED
    )
    report_keys = accepted_reports.select(
        "format_name", explode("rankings.creature_name").alias("creature_name")
    )
    series = materialize(with_clean_keys(report_keys).distinct(), "series")

    formats = series.select("format_name").distinct()
    top_usage = lookup_join(
        trends.top_ranked_usage(warehouse.read("usage_stats")),
        formats,
        ["format_name"],
        "left_semi",
    )
    monthly_means = trends.monthly_means(top_usage)
    new_df = trends.with_changes(trends.filter_by_series(monthly_means, series))
    return trends.classify_changes(
        apply_trend_changes(
            warehouse, trends.filter_by_series(existing_df, series), new_df
        )
    )
