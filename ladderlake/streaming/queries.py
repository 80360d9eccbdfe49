"""Queries that run a streaming job over all available data in a folder and return the final result.

They write to a temporary warehouse and leave the input folder unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ladderlake.analytics.summaries import catalog_inventory
from ladderlake.marts.queries import creature_dimension
from ladderlake.schemas import CATALOG_TABLES
from ladderlake.sources.tables import read_table, stream_table
from ladderlake.sources.warehouse import Warehouse
from ladderlake.streaming import loaders, marts


def stream_usage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all reports and return the usage table, with ``stored_id`` set on pre-existing rows."""
    warehouse = Warehouse.temporary(spark, folder)
    loaders.follow_reports(
        warehouse, stream_table(spark, folder, "usage_reports")
    ).awaitTermination()
    max_existing_id = (
        read_table(spark, folder, "usage_stats").agg(F.max("usage_id")).scalar()
    )
    stored_id = when(col("usage_id") <= max_existing_id, col("usage_id"))
    return warehouse.read("usage_stats").select(stored_id.alias("stored_id"), "*")


def stream_report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change that a report made to the metrics for a name, format and month."""
    warehouse = Warehouse.temporary(spark, folder)
    loaders.follow_corrections(
        warehouse, stream_table(spark, folder, "usage_reports")
    ).awaitTermination()
    return warehouse.read_or_empty("report_corrections")


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all documents and return each creature with its type, stat and ability row counts."""
    warehouse = Warehouse.temporary(spark, folder)
    documents = stream_table(spark, folder, "creature_docs")
    loaders.follow_documents(warehouse, documents).awaitTermination()
    return catalog_inventory(*map(warehouse.read, CATALOG_TABLES))


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily success rates of the document and report loaders."""
    warehouse = Warehouse.temporary(spark)
    feeds = [
        stream_table(spark, folder, name) for name in ("creature_docs", "usage_reports")
    ]
    loaders.follow_load_rates(warehouse, *feeds).awaitTermination()
    return warehouse.read_or_empty("load_rates")


def stream_type_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all usage rows and return the resulting type scores."""
    warehouse = Warehouse.temporary(spark)
    usage = stream_table(spark, folder, "usage_stats")
    marts.follow_type_scores(
        warehouse, usage, creature_dimension(spark, folder)
    ).awaitTermination()
    return warehouse.read_or_empty("type_scores")


def stream_usage_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all usage rows and return the resulting usage trends."""
    warehouse = Warehouse.temporary(spark)
    usage = stream_table(spark, folder, "usage_stats")
    marts.follow_usage_trends(warehouse, usage).awaitTermination()
    return warehouse.read_or_empty("usage_trends")
