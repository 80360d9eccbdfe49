"""Read tables by name from a warehouse or a plain folder of ``NAME.parquet`` datasets."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from ladderlake.paths import SharedPath
from ladderlake.schemas import TABLES
from ladderlake.sources.landing import create_stream_reader
from ladderlake.sources.warehouse import MissingTableError, Warehouse


class Store(Protocol):
    """Interface for reading and overwriting whole tables, implemented by ``Warehouse`` and ``Database``."""

    def read(self, name: str) -> DataFrame: ...

    def count(self, name: str) -> int: ...

    def publish(self, tables: Mapping[str, DataFrame]) -> None: ...


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return Warehouse(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot, in the order given."""
    return list(map(Warehouse(spark, folder).frozen().read, names))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``FOLDER/NAME.parquet`` as a file stream.

    Warehouse-managed tables can't be streamed, because a rewritten shard would be ingested again.
    """
    if not (SharedPath(spark, folder) / f"{name}.parquet").exists():
        raise MissingTableError(f"There is no {name}.parquet to follow in {folder}.")
    reader = create_stream_reader(spark, files_per_batch).schema(TABLES[name].ddl())
    # The file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
