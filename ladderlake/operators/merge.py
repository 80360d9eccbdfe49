"""Idempotent, set-based equivalents of SQL ``ON CONFLICT`` clauses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderlake.operators.joins import skew_join


def replace_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    cleared: DataFrame | None = None,
) -> DataFrame:
    """Upsert source rows, replacing all target rows with the same key. Key matching is null-safe.

    Pass the full set of keys to delete as ``cleared`` when some of them have no source row.
    """
    delete_keys_df = (source_df if cleared is None else cleared).select(*keys)
    retained_df = skew_join(
        target_df, delete_keys_df, keys, "left_anti", nulls_match=True
    )
    return retained_df.unionByName(source_df.select(target_df.columns))


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert one source row for each key that is not already in the target."""
    deduplicated_df = source_df.select(target_df.columns).dropDuplicates(list(keys))
    return target_df.unionByName(
        deduplicated_df.join(target_df, list(keys), "left_anti")
    )
