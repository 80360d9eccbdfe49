"""Queries that train the usage and forecast models directly from a folder of stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ladderlake.analytics.monthly import monthly_mean_usage
from ladderlake.marts.dimension import creature_names
from ladderlake.marts.facts import clean_usage, join_usage_to_dimension
from ladderlake.marts.queries import creature_dimension
from ladderlake.model import forecast
from ladderlake.operators.scratch import materialize, create_scratch_folder
from ladderlake.sources.tables import read_table, read_tables


def _load_marts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    dimension_df = creature_dimension(spark, folder)
    return (
        join_usage_to_dimension(read_table(spark, folder, "usage_stats"), dimension_df),
        dimension_df,
    )


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the forecast on the latest stored month, returning predicted and actual usage."""
    return forecast.usage_forecast(
        monthly_mean_usage(read_table(spark, folder, "usage_stats"))
    )


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast usage for the month after the latest stored month."""
    monthly_df = monthly_mean_usage(read_table(spark, folder, "usage_stats"))
    return forecast.usage_forecast(monthly_df, backtest=False).drop("actual_usage")
