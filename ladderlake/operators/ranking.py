"""Top-k selection and consecutive row numbering. Every sort order passed in must break all ties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    row_number,
    split_part,
    struct,
    when,
)

from ladderlake.operators.joins import skew_join
from ladderlake.operators.scratch import materialize

Order = Sequence[Column | str]

# The offsets table for this many files is about 10 MB.
_MAX_BROADCAST_FILES = 100_000


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits at most ``k`` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def sort_without_derived_columns(
    df: DataFrame, order_by: Order, derived: Mapping[str, Column]
) -> DataFrame:
    """Sort ``df``, dropping the ``derived`` columns before the shuffle and recomputing them after.

    Rows that differ from the derived values carry their originals through the shuffle, so no data changes.
    """
    actual = struct(*derived)
    expected = struct(*[expr.alias(name) for name, expr in derived.items()])
    narrow_df = df.withColumn("_own", when(~actual.eqNullSafe(expected), actual)).drop(
        *derived
    )
    overrides = col("_own")
    restored = {
        name: when(overrides.isNull(), expr).otherwise(overrides[name])
        for name, expr in derived.items()
    }
    return narrow_df.orderBy(*order_by).withColumns(restored).select(df.columns)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or per group. Triggers a Spark job.

    A window would move the whole table or group into one partition. Instead, rows are range-sorted
    into files and numbered by their index in the file plus the row counts of all preceding files.
    Once the files are written, the numbers are stable across task retries.
    """
    sorted_df = materialize(df.orderBy(*by, *order_by), "sorted")
    num_files = len(sorted_df.inputFiles())
    if num_files > 1:
        indexed_df = sorted_df.selectExpr(
            "*", "_metadata.file_name _file", "_metadata.row_index _row"
        )
        numbered_df = add_row_numbers_across_files(indexed_df, num_files, output_col)
    else:
        numbered_df = sorted_df.withColumn(output_col, col("_metadata.row_index") + 1)
    if not by:
        return numbered_df
    group_starts = numbered_df.groupBy(*by).agg(F.min(output_col).alias("_start"))
    joined_df = skew_join(numbered_df, group_starts, by, nulls_match=True)
    return joined_df.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_start"
    )


def with_previous_value(
    df: DataFrame, by: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    """Add ``previous``, the preceding row's ``value_col`` within each group. Triggers a Spark job.

    Unlike ``lag``, this does not move a whole group into one partition.
    """
    numbered_df = add_row_numbers(df, [*by, *order_by], "_place")
    shifted_df = numbered_df.select(
        *by, (col("_place") + 1).alias("_place"), col(value_col).alias("previous")
    )
    return skew_join(
        numbered_df, shifted_df, [*by, "_place"], "left", nulls_match=True
    ).drop("_place")


def add_row_numbers_across_files(
    df: DataFrame,
    num_files: int,
    output_col: str,
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Convert ``_file`` and its zero-based ``_row`` index to a global row number, in write order.

    Pass ``count_source`` if it provides every row's ``_file`` more cheaply than ``df``.
    """
    row_counts = (
        (df if count_source is None else count_source)
        .groupBy("_file")
        .agg(count("*").alias("_size"))
    )
    # The window has only one row per file. Lexicographic order breaks once a file counter gains a digit.
    partition_id = split_part("_file", lit("-"), lit(2)).try_cast("int")
    window = Window.orderBy(partition_id, length("_file"), "_file")
    offsets = row_counts.select(
        "_file", (F.sum("_size").over(window) - col("_size")).alias("_offset")
    )
    if num_files <= _MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    numbered_df = df.join(offsets, "_file").withColumn(
        output_col, col("_offset") + col("_row") + 1
    )
    return numbered_df.drop("_file", "_row", "_offset")
