"""Individual ingestion steps, exposed as queries over a folder of landed and stored tables.

Merges write to a temporary warehouse and leave the input folder unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderlake.ingest import index
from ladderlake.operators.scratch import materialize
from ladderlake.sources.tables import read_table
from ladderlake.sources.warehouse import Warehouse


def index_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months that each landed index page links to."""
    return index.index_months(read_table(spark, folder, "index_pages"))


def latest_months(spark: SparkSession, folder: str, num_months: int = 3) -> DataFrame:
    """Return the latest published months, which a usage load ingests by default."""
    return index.published_months(read_table(spark, folder, "index_pages"), num_months)
