"""Exact pairwise overlap of item owner sets, computed without pairing a whole group in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from ladderlake.functions.arithmetic import null_to_zero
from ladderlake.operators.joins import skew_join
from ladderlake.operators.ranking import top_k
from ladderlake.operators.scratch import materialize

ITEMS_PER_BLOCK = 256

# Heavy owners are excluded from pair generation and must fit in a 64-bit mask.
_MAX_HEAVY_OWNERS = 62


def count_shared_owners(
    ownership: DataFrame, min_shared: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` with at least ``min_shared`` owners in common.

    ``ownership`` has ``owner`` and ``item`` columns; duplicates are ignored. The result has the
    ``shared`` owner count and each item's total in ``owners_a`` and ``owners_b``. This is a sparse
    matrix product with three optimizations, all of which keep the result exact:

    * Items with fewer than ``min_shared`` owners cannot qualify and are filtered out first.
    * The ``min_shared - 1`` largest owners cannot reach the threshold alone, so they generate no
      candidate pairs. Their contribution is added back from a per-item bitmask.
    * Any remaining long item list is split into blocks that are multiplied in separate tasks.

    Products are pre-aggregated within each task, so only counts per distinct pair are shuffled.
    """
    deduped_df = materialize(ownership.select("owner", "item").distinct(), "ownership")
    owner_sizes = deduped_df.groupBy("owner").agg(count("*").alias("size"))
    heavy_owners = top_k(
        owner_sizes, [desc("size"), "owner"], min(min_shared - 1, _MAX_HEAVY_OWNERS)
    )
    owner_bits = broadcast(
        heavy_owners.selectExpr("owner", "shiftleft(1L, place) AS bit")
    )
    items = materialize(
        deduped_df.join(owner_bits, "owner", "left")
        .groupBy("item")
        .agg(count("*").alias("owners"), null_to_zero(bit_or("bit")).alias("mask"))
        .filter(col("owners") >= min_shared),
        "items",
    )
    candidate_owners = owner_sizes.join(owner_bits, "owner", "left_anti").filter(
        col("size") > 1
    )
    candidates_df = skew_join(
        skew_join(deduped_df, items, ["item"], "left_semi"), candidate_owners, ["owner"]
    )

    pairs = _count_pairs_by_block(candidates_df, block_size)
    for side in "ab":
        suffixed_items = items.toDF(*[f"{name}_{side}" for name in items.columns])
        pairs = skew_join(pairs, suffixed_items, [f"item_{side}"])
    shared_count = col("count") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    return pairs.select(
        "item_a", "item_b", shared_count.alias("shared"), "owners_a", "owners_b"
    ).filter(col("shared") >= min_shared)


def _count_pairs_by_block(ownership: DataFrame, block_size: int) -> DataFrame:
    """Count owners per item pair. Each tile pairs two blocks of an owner's items, or a block with itself."""
    num_blocks = ceil(col("size") / block_size)
    item_block = col("own")
    other_block = col("other")
    tiles = (
        ownership.withColumn("own", pmod(xxhash64("item"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "row": least(item_block, other_block),
                "column": greatest(item_block, other_block),
            }
        )
        .groupBy("owner", "row", "column")
        .agg(
            collect_list(when(item_block == col("row"), col("item"))).alias(
                "row_items"
            ),
            collect_list(when(item_block != col("row"), col("item"))).alias(
                "column_items"
            ),
        )
    )
    is_diagonal = col("row") == col("column")
    later_items = F.slice("row_items", col("index") + 2, size("row_items"))
    return (
        tiles.select("*", posexplode("row_items").alias("index", "x"))
        .select(
            "x", explode(when(is_diagonal, later_items).otherwise(col("column_items")))
        )
        .groupBy(
            least("x", "col").alias("item_a"), greatest("x", "col").alias("item_b")
        )
        .count()
    )
