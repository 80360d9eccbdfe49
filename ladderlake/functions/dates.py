"""Column expressions for ``YYYY-MM`` months, seasons and run times, all independent of time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, lit, substring, substring_index

from ladderlake.functions.arithmetic import label_by_threshold
from ladderlake.functions.text import full_match

# Pattern for report folder names. It also matches invalid months, such as 2023-13.
MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"

# The month in which each season starts.
SEASONS = {3: "Spring", 6: "Summer", 9: "Fall", 12: "Winter"}


def is_real_month(month: Column) -> Column:
    """Check whether the entire string is a valid ``YYYY-MM`` calendar month."""
    return full_match(month, "[0-9]{4}-(?:0[1-9]|1[0-2])")


def year_of(month: Column) -> Column:
    """Extract the year from a valid ``YYYY-MM`` month."""
    return substring(month, 1, 4).try_cast("int")


def month_of(month: Column) -> Column:
    """Extract the month number (1 to 12) from a valid ``YYYY-MM`` month."""
    return substring(month, 6, 2).try_cast("int")


def month_index(month: Column) -> Column:
    """Convert a valid ``YYYY-MM`` month to an index in which consecutive months differ by one."""
    return year_of(month) * 12 + month_of(month) - 1


def month_from_index(index: Column) -> Column:
    """Convert an index from :func:`month_index` back to ``YYYY-MM``."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def month_from_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def season(month_number: Column) -> Column:
    """Map a month number to its season. December, January and February are all ``Winter``."""
    return label_by_threshold(month_number, SEASONS, otherwise="Winter")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, preserving its wall-clock time."""
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
