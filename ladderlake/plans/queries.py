"""Dry runs of the jobs over a folder of stored and landing tables.

Each runs the full job but writes to scratch space, leaving the input folder unchanged.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from ladderlake.marts import queries as stored
from ladderlake.marts.facts import with_scores
from ladderlake.operators.scratch import create_scratch_folder
from ladderlake.plans import trends
from ladderlake.schemas import TABLES
from ladderlake.sources.tables import read_table, read_tables
from ladderlake.sources.warehouse import Warehouse


def incremental_trend_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trend mart, refresh it from the landed reports, and return the changes."""
    warehouse = Warehouse.temporary(spark, folder)
    warehouse.publish({"usage_trends": stored.usage_trends(spark, folder)})
    return trends.refresh_trends(warehouse, read_table(spark, folder, "usage_reports"))
