"""Star schema for reporting tools: facts reference the creature and date dimensions by surrogate key."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    quarter,
    rpad,
    when,
    year,
)

from ladderlake.functions.dates import is_real_month, month_of, season, year_of
from ladderlake.marts.facts import usage_facts
from ladderlake.operators.ranking import add_row_numbers
from ladderlake.schemas import TABLES

# Inclusive range of the date dimension.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Month names are right-padded with spaces to the length of the longest name.
MONTH_NAME_WIDTH = 9


def build_date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    pad_names: bool = True,
) -> DataFrame:
    """Build one row per day from ``start_date`` through ``end_date``, keyed by the integer ``yyyymmdd``."""
    day = date_add(lit(start_date), col("id").cast("int"))
    month_name = date_format(day, "MMMM")
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        (year(day) * 10000 + F.month(day) * 100 + F.day(day)).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        F.month(day).alias("month"),
        (rpad(month_name, MONTH_NAME_WIDTH, " ") if pad_names else month_name).alias(
            "month_name"
        ),
        quarter(day).alias("quarter"),
        season(F.month(day)).alias("season"),
    )


def in_calendar(month: Column) -> Column:
    """Return whether the string is a valid ``yyyy-MM`` month within the date dimension's range."""
    return month.between(f"{FIRST_DAY:%Y-%m}", f"{LAST_DAY:%Y-%m}") & is_real_month(
        month
    )


def build_star_creatures(dimension_df: DataFrame) -> DataFrame:
    """Build the star schema's creature dimension, numbering ``creature_key`` from 1 in id order."""
    surrogate_key, *columns = TABLES["star_creatures"].columns
    return add_row_numbers(
        dimension_df.select(columns), ["creature_id"], surrogate_key
    ).select(surrogate_key, *columns)


def build_star_facts(usage_df: DataFrame, creatures_df: DataFrame) -> DataFrame:
    """Build the fact table using the output of :func:`build_star_creatures`. Months map to their first day."""
    month = col("month_year")
    date_key = when(
        in_calendar(month), year_of(month) * 10000 + month_of(month) * 100 + 1
    )
    surrogate_key, *columns = TABLES["star_usage_facts"].columns
    facts_df = usage_facts(usage_df, creatures_df, "creature_key").withColumn(
        "date_key", date_key
    )
    numbered_df = add_row_numbers(
        facts_df.select(columns), ["usage_id", "creature_key"], surrogate_key
    )
    return numbered_df.select(surrogate_key, *columns)
