"""Skew-tolerant equi-joins. Tables are only broadcast after a size check."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ladderlake.operators.scratch import is_broadcastable, materialize, measured

_BYTES_PER_HASHED_ROW = 64

# About 25 MB of hash table for rows of a name and a few numbers, before small partitions are coalesced.
_HASHED_ROWS_PER_TASK = 250_000


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join like ``rows.join(other, keys, how)``, with a plan that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from
    a shuffle and no downstream operator relies on its partitioning. A join adjacent to an aggregation on
    the same key shares that aggregation's shuffle, which would leave a hot key in a single task.
    ``greatest(key, key)`` and ``least(key, key)`` equal the key but are opaque to the planner.
    Joining on the former and returning the latter gives the join its own shuffles.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    key_pairs = [
        (greatest(key, key), greatest(alias, alias)) for key, alias in aliases.items()
    ]
    condition = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    joined_df = rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
    return joined_df.withColumns({key: least(key, key) for key in keys})


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Join wide rows that are expensive to shuffle to a typically small lookup table. Triggers Spark jobs.

    The lookup table is materialized and its uncompressed size estimated, since file size is a poor proxy
    for memory use. It is broadcast if it fits in ``max_broadcast_bytes`` and the session allows broadcasts.
    Otherwise, both sides are shuffled.
    """
    other = materialize(other, "lookup")
    estimated_bytes = F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_HASHED_ROW)
    broadcast_enabled = rows.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    if (
        broadcast_enabled
        and (other.agg(estimated_bytes).first()[0] or 0) <= max_broadcast_bytes
    ):
        other = broadcast(other)
    return skew_join(rows, other, keys, how)


def with_hash_join_hint(
    rows: DataFrame, size_proxy_df: DataFrame | None = None
) -> DataFrame:
    """Add a shuffle hash join hint to avoid sorting the join's larger side. Triggers a Spark job.

    Rows must be narrow, with evenly distributed keys. Hash tables can't spill, so too many rows per task means
    falling back to sort-merge. Pass ``size_proxy_df`` if a table of similar size is cheaper to count.
    """
    size_proxy_df = rows if size_proxy_df is None else size_proxy_df
    max_rows = _HASHED_ROWS_PER_TASK * rows.sparkSession._jconf.numShufflePartitions()
    return (
        rows
        if is_broadcastable(size_proxy_df) or size_proxy_df.count() > max_rows
        else rows.hint("shuffle_hash")
    )


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    rows_per_bucket: int = 64,
    narrow: bool = False,
) -> DataFrame:
    """Join to a smaller table that may also have hot keys, salting them as needed.

    Such keys produce large output from small input, which AQE can't anticipate. Their rows in
    ``other`` are salted into buckets of about ``rows_per_bucket``, and the matching ``rows`` are
    replicated to every bucket. Other keys aren't replicated, and a broadcast join needs no salting.
    If ``other`` is ``narrow`` and has no hot keys, :func:`with_hash_join_hint` is applied to it.
    """
    other = measured(other, "partners")
    if is_broadcastable(other):
        return skew_join(rows, broadcast(other), keys, how)
    bucket_counts_df = other.groupBy(*keys).agg(
        ceil(count("*") / rows_per_bucket).alias("_pieces")
    )
    hot_keys_df = materialize(
        bucket_counts_df.filter(col("_pieces") > 1), "crowded-keys"
    )
    if hot_keys_df.isEmpty():
        return skew_join(
            rows, with_hash_join_hint(other) if narrow else other, keys, how
        )

    num_buckets = coalesce("_pieces", lit(1))
    salted_df = skew_join(other, hot_keys_df, keys, "left").select(
        *other.columns,
        pmod(xxhash64(*other.columns), num_buckets).alias("_salt"),
        lit(1).alias("_found"),
    )
    replicated_df = skew_join(rows, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    # A salt bucket can be empty even though its key has matches; drop the resulting unmatched rows.
    is_valid = col("_found").isNotNull() | col("_pieces").isNull()
    return (
        skew_join(replicated_df, salted_df, [*keys, "_salt"], how)
        .filter(is_valid)
        .drop("_salt", "_pieces", "_found")
    )
