"""Reconcile the stored usage history with the landed reports to find revisions and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    upper,
    when,
)

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.dates import is_real_month, month_index, month_from_index
from ladderlake.ingest.reports import with_subject
from ladderlake.ingest.usage import FIGURES, KEY, split_by_reports
from ladderlake.operators.joins import skew_join
from ladderlake.schemas import PERIOD_COLUMNS


def preview_usage_changes(usage: DataFrame, latest_rankings: DataFrame) -> DataFrame:
    """Summarize what loading ``latest_rankings`` would change per format and month, as a dry run."""
    latest_record = col("winner")
    is_unchanged = struct(*FIGURES) == struct(
        *[latest_record[name].alias(name) for name in FIGURES]
    )
    usage_delta = F.abs(col("usage_percentage") - latest_record["usage_percentage"])
    affected_usage, _ = split_by_reports(usage, latest_rankings)
    change_summary = (
        skew_join(affected_usage, latest_rankings, KEY, "left")
        .groupBy(PERIOD_COLUMNS)
        .agg(
            count_distinct(when(latest_record.isNotNull(), col("creature_name"))).alias(
                "known"
            ),
            count_if(latest_record.isNull()).alias("omitted"),
            count_if(latest_record.isNotNull() & is_unchanged).alias("unchanged"),
            count_if(latest_record.isNotNull() & ~is_unchanged).alias("revised"),
            F.max(usage_delta).alias("largest_change"),
        )
    )
    incoming_counts = latest_rankings.groupBy(PERIOD_COLUMNS).agg(
        count("*").alias("incoming")
    )
    return incoming_counts.join(change_summary, PERIOD_COLUMNS, "left").select(
        *PERIOD_COLUMNS,
        (col("incoming") - null_to_zero("known")).alias("inserted"),
        *[
            null_to_zero(name).alias(name)
            for name in ("omitted", "unchanged", "revised")
        ],
        "largest_change",
    )


def missing_months(usage: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the months missing between each format's first and last, flagging those with a landed report."""
    stored_months = (
        usage.filter(col("format_name").isNotNull() & is_real_month(col("month_year")))
        .select(upper("format_name").alias("format_name"), "month_year")
        .distinct()
    )
    window = Window.partitionBy("format_name").orderBy("month_year")
    month_pairs = stored_months.select(
        "format_name",
        col("month_year").alias("previous_month"),
        lead("month_year").over(window).alias("next_month"),
    )
    gap_start = month_index(col("previous_month")) + 1
    gap_end = month_index(col("next_month")) - 1
    gaps = (
        month_pairs.filter(gap_start <= gap_end)
        .withColumn("month", explode(sequence(gap_start, gap_end)))
        .withColumn("month_year", month_from_index(col("month")))
    )
    landed_months = (
        with_subject(reports.filter(col("report_text").isNotNull()))
        .select(
            upper("format_name").alias("format_name"),
            "month_year",
            lit(1).alias("landed"),
        )
        .distinct()
    )
    return gaps.join(landed_months, PERIOD_COLUMNS, "left").select(
        *PERIOD_COLUMNS,
        "previous_month",
        "next_month",
        col("landed").isNotNull().alias("has_landed"),
    )
