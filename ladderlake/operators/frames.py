"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

# Keep partitions large: each one adds its own statistics to aggregate in every training pass.
_ROWS_PER_PARTITION = 50_000


def literal_dataframe(
    spark: SparkSession, ddl: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a small or empty DataFrame from literals in the query plan, without starting a Python worker."""
    records = array(*[struct(*map(lit, row)) for row in rows])
    typed_records = records.cast(ArrayType(StructType.fromDDL(ddl)))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(inline(typed_records))
        .limit(len(rows))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_single_row_results(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Append the columns of single-row DataFrames to ``df``. An empty DataFrame contributes nulls."""
    subqueries = {
        f"_record_{index}": other_df.select(struct("*")).scalar()
        for index, other_df in enumerate(other_dfs)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *[f"{name}.*" for name in subqueries]
    )


def row_count(df: DataFrame, col_name: str) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(col_name))


def with_column_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Spark inlines a column's expression into every downstream filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(col_name, explode(array(expr)))


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Partition and sort about ``num_rows`` rows by a unique key, so seeded sampling matches on any cluster."""
    return df.repartition(
        ceil(num_rows / _ROWS_PER_PARTITION), *key_cols
    ).sortWithinPartitions(*key_cols)
