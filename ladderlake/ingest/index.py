"""Extract published months from index pages and track which of their reports have landed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    when,
)

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.functions.dates import MONTH_PATTERN
from ladderlake.ingest.reports import RATING_CUTOFF, STORED, with_subject
from ladderlake.operators.frames import with_column_once

# Formats loaded by default, with the primary format first.
MAIN_FORMATS = ("gen9ou", "gen9uu", "gen9ru", "gen9nu", "gen9vgc2024")

# Comments, raw-text elements and other tags are matched too, so that their contents are skipped.
# The patterns don't backtrack, so malformed HTML takes no longer to parse than well-formed HTML.
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:{_VALUE})?+"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|textarea|title)[\s/>].*?(?:</\1|\z)"
    rf"|<a(?=[\s/])({_ATTRIBUTES})>"
    rf"|<[a-z][^\s/>]*+{_ATTRIBUTES}"
)
_MONTH_HREF = (
    rf"(?i)\A(?:(?![\s/]*+href(?![^\s/=])){_ATTRIBUTE})*+"
    rf"""[\s/]*+href\s*+=\s*+(?:"({MONTH_PATTERN})/"|'({MONTH_PATTERN})/'|({MONTH_PATTERN})/(?!\S))"""
)


def _extract_linked_months(html: Column) -> Column:
    """Extract the month from every ``a`` element whose ``href`` is exactly ``YYYY-MM/``."""

    def extract_month(attributes: Column) -> Column:
        href_match = regexp_extract(attributes, _MONTH_HREF, 0)
        return regexp_extract(href_match, rf"({MONTH_PATTERN})/.?\z", 1)

    anchors = array_remove(regexp_extract_all(html, lit(_MARKUP), 2), "")
    return array_remove(transform(anchors, extract_month), "")


def index_months(pages: DataFrame) -> DataFrame:
    """Count links per page and month, and rank each page's months by ``recency``."""
    pages_with_months = with_column_once(
        pages, "months", _extract_linked_months(col("html"))
    )
    deduplicated_pages = pages_with_months.select("page_id", "months").dropDuplicates(
        ["page_id"]
    )
    recency_window = Window.partitionBy("page_id").orderBy(desc("month_year"))
    return (
        deduplicated_pages.select("page_id", explode("months").alias("month_year"))
        .groupBy("page_id", "month_year")
        .agg(count("*").alias("link_count"))
        .withColumn("recency", row_number().over(recency_window))
    )


def published_months(pages: DataFrame, num_months: int | None = None) -> DataFrame:
    """Return the distinct linked months ranked by ``recency``, optionally only the latest ``num_months``."""
    months = pages.select(
        explode(_extract_linked_months(col("html"))).alias("month_year")
    ).distinct()
    # Six digits allow at most a million distinct months, so this unpartitioned window is bounded.
    ranked = months.withColumn(
        "recency", row_number().over(Window.orderBy(desc("month_year")))
    )
    return ranked if num_months is None else ranked.filter(col("recency") <= num_months)


def filter_reports(
    reports: DataFrame,
    formats: Sequence[str],
    months: Sequence[str] | None = None,
    cutoff: int = RATING_CUTOFF,
) -> DataFrame:
    """Filter reports by format and month, using their paths to avoid parsing excluded reports."""
    filtered = with_subject(reports, cutoff).filter(
        col("format_name").isin(list(formats))
    )
    if months is not None:
        filtered = filtered.filter(col("month_year").isin(list(months)))
    return filtered.select(reports.columns)


def report_manifest(
    months: DataFrame, parsed_reports: DataFrame, formats: Sequence[str]
) -> DataFrame:
    """Return the report fetch count for every format and month, and whether any fetch was usable."""
    is_stored = col("verdict") == STORED
    fetches = parsed_reports.select(
        "format_name", "month_year", "fetched_at", "report_id", "parsed_rows", "verdict"
    ).distinct()
    fetch_stats = fetches.groupBy("format_name", "month_year").agg(
        count("*").alias("fetch_count"),
        count_if(is_stored).alias("stored_count"),
        F.max(when(is_stored, struct("fetched_at", "report_id", "parsed_rows"))).alias(
            "latest"
        ),
    )
    format_names = array_distinct(lit(list(formats)).cast("array<string>"))
    expected_reports = months.withColumn("format_name", explode(format_names))
    return expected_reports.join(
        fetch_stats, ["format_name", "month_year"], "left"
    ).select(
        "format_name",
        "month_year",
        "recency",
        null_to_zero("fetch_count").alias("fetch_count"),
        null_to_zero("stored_count").alias("stored_count"),
        col("latest").isNotNull().alias("succeeded"),
        null_to_zero("latest.parsed_rows").alias("latest_rows"),
    )
