"""Set similarity join that groups candidates by prefix filtering and joins them in tiles of bounded size.

Two similar sets must share a token in their prefixes (their rarest tokens). A token's leader is the
lowest row with that token in its prefix, and a set belongs to the group of each of its leaders. A task
joins one or two tiles of a group and returns match counts and a spanning forest instead of all pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ladderlake.llm.prefix_tree import Tile, find_similar_sets
from ladderlake.operators.graph import connected_components
from ladderlake.operators.joins import lookup_join, skew_join
from ladderlake.operators.scratch import materialize

# Target number of tokens per tile, which keeps task memory below 200 MB.
TILE_TOKENS = 500_000

# Each set counts as at least this many tokens, which also bounds the number of sets per tile.
_MIN_TOKENS = 200

# Negative weight large enough to cancel any overlap and suppress the match.
_VETO = -(2**32)

_FOREST_SCHEMA = (
    "row long, doc_id long, n_partners long, root_row long, root_doc_id long"
)


def _prefix_tokens(percent: int) -> Column:
    """Return a set's prefix: the tokens at which the remaining weight can still reach the threshold."""

    def make_state(remaining_weight: Column, prefix_length: Column) -> Column:
        return struct(remaining_weight.alias("rest"), prefix_length.alias("taken"))

    def update_state(acc: Column, weight: Column) -> Column:
        in_prefix = 100 * acc["rest"] >= percent * col("n_shingles")
        return make_state(acc["rest"] - weight, acc["taken"] + in_prefix.cast("int"))

    return F.slice(
        "tokens",
        1,
        aggregate("weights", make_state(col("n_shared"), lit(0)), update_state)[
            "taken"
        ],
    )


def _link_tiles(table: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's count of matching documents and its component root within these tiles."""
    table = table.sort_by("is_probe")
    if table["stored_tile"][0] == table["probing_tile"][0]:
        probe_start = 0
        build_tile = probe_tile = Tile(table)
    else:
        probe_start = len(table) - pc.sum(table["is_probe"]).as_py()
        build_tile = Tile(table[:probe_start])
        probe_tile = Tile(table[probe_start:])

    row, doc_id, copies = (
        table[name].to_numpy() for name in ("row", "doc_id", "copies")
    )
    id_order = np.lexsort((row, doc_id))
    n_matches = np.zeros(len(table), np.int64)
    labels = np.argsort(id_order)
    for member, matches in find_similar_sets(build_tile, probe_tile, percent):
        matches = matches + probe_start
        n_matches[member] += copies[matches].sum()
        n_matches[matches] += copies[member]
        merge_mask = np.zeros(len(table), bool)
        merge_mask[labels[matches]] = merge_mask[labels[member]] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    root = id_order[labels]
    forest = {"row": row, "doc_id": doc_id, "n_partners": n_matches}
    forest |= {"root_row": row[root], "root_doc_id": doc_id[root]}
    return pa.table({name: values[n_matches > 0] for name, values in forest.items()})


def resolve_components(forest: DataFrame) -> DataFrame:
    """Label each matched ``row`` with its ``component``: the smallest reachable (``doc_id``, ``row``)."""
    edges = forest.filter("row != root_row").selectExpr(
        "0 AS graph",
        "struct(doc_id, row) AS a",
        "struct(root_doc_id AS doc_id, root_row AS row) AS b",
    )
    return connected_components(edges).select("node.row", "component")


def _assign_tile(n_tiles: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("row", lit(seed)), n_tiles)


@dataclass(frozen=True)
class TileJoin:
    """Tiled similarity self-join at a fixed threshold. Its methods trigger Spark jobs.

    The input is the output of ``shared_shingles``, plus each set's duplicate count in ``copies``.
    """

    percent: int
    tile_tokens: int = TILE_TOKENS

    def all_links(self, sets: DataFrame) -> DataFrame:
        """Join every pair of tiles in each group and return a forest that counts each match exactly once."""
        n_tiles = col("tiles")
        return self._joined(
            self._members(sets), _assign_tile(n_tiles), sequence(lit(0), n_tiles - 1)
        )

    def spanning_links(self, sets: DataFrame) -> DataFrame:
        """Return a forest with the same components as ``all_links``, at linear cost for near-duplicate clusters.

        A large group is first hash-partitioned into tiles with two seeds, and each tile is only self-joined.
        This connects dense clusters. Sets left outside the group's largest component are then joined with every tile.
        """
        members = self._members(sets)
        n_tiles = col("tiles")
        tile_ids = array(
            _assign_tile(n_tiles),
            when(n_tiles > 1, n_tiles + _assign_tile(n_tiles, seed=1)),
        )
        replicated = members.withColumn("tile", explode(array_compact(tile_ids)))
        forest = self._joined(replicated, col("tile"), array("tile"))
        multi_tile = members.filter(n_tiles > 1)
        if multi_tile.isEmpty():
            return forest

        labels = materialize(
            resolve_components(forest).selectExpr("row", "component.row AS component"),
            "reached",
        )
        multi_tile = multi_tile.join(labels, "row", "left").withColumn(
            "component", coalesce("component", "row")
        )
        component_loads = multi_tile.groupBy("leader", "component").agg(
            F.sum("load").alias("load")
        )
        group_stats = component_loads.groupBy("leader").agg(
            F.max(struct("load", "component"))["component"].alias("main"),
            ceil((F.sum("load") - F.max("load")) / self.tile_tokens).alias(
                "outer_tiles"
            ),
        )
        in_main = col("component") == col("main")
        n_outer_tiles = col("outer_tiles")
        unresolved = lookup_join(
            multi_tile, group_stats.filter(n_outer_tiles > 0), ["leader"], "inner"
        )
        tile = when(in_main, n_outer_tiles + _assign_tile(n_tiles)).otherwise(
            _assign_tile(n_outer_tiles)
        )
        other_tiles = sequence(
            lit(0), when(in_main, n_outer_tiles).otherwise(n_outer_tiles + n_tiles) - 1
        )
        return forest.union(self._joined(unresolved, tile, other_tiles))

    def _members(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and ``leader``, with the number of ``tiles`` in that leader's group.

        Two sets may share several groups. To deduplicate matches, each set's lower leaders are prepended
        as tokens with weight ``_VETO``, so a pair only matches under its lowest common leader. A group
        whose members all have the same lower minimum leader can't produce a match, and is pruned.
        """
        sets = sets.withColumn("load", greatest(size("tokens"), lit(_MIN_TOKENS)))
        prefixes = sets.select(
            "row", "load", _prefix_tokens(self.percent).alias("prefix")
        )
        prefixes = prefixes.select("row", "load", explode("prefix").alias("token"))
        leaders = prefixes.groupBy("token").agg(
            F.min("row").alias("leader"), count("*").alias("holders")
        )
        by_set = skew_join(prefixes, leaders.filter("holders > 1"), ["token"]).groupBy(
            "row", "load"
        )
        by_set = materialize(
            by_set.agg(collect_set("leader").alias("leaders")), "leaders"
        )

        exploded = by_set.select(
            "row",
            "load",
            array_min("leaders").alias("first"),
            explode("leaders").alias("leader"),
        )
        groups = exploded.groupBy("leader").agg(
            least(ceil(F.sum("load") / self.tile_tokens), count("*")).alias("tiles"),
            (
                (F.min("first") < F.max("first")) | (F.max("first") == col("leader"))
            ).alias("is_needed"),
        )
        retained = lookup_join(
            exploded, groups.filter("is_needed").drop("is_needed"), ["leader"], "inner"
        )
        set_groups = retained.groupBy("row").agg(
            sort_array(collect_list(struct("leader", "tiles"))).alias("groups")
        )
        members = sets.join(set_groups, "row").select(
            "*", posexplode("groups").alias("place", "group")
        )
        return members.select(
            *["group.*", "row", "doc_id", "copies", "load", "n_shingles", "n_shared"],
            concat(F.slice("groups.leader", 1, col("place")), "tokens").alias("tokens"),
            concat(array_repeat(lit(_VETO), col("place")), "weights").alias("weights"),
        )

    def _joined(
        self, members: DataFrame, tile: Column, other_tiles: Column
    ) -> DataFrame:
        """Join each member's ``tile`` with the ``other_tiles`` of its group and return the forest."""

        def join_tile_pair(table: pa.Table) -> pa.Table:
            return _link_tiles(table, percent)

        percent, other = self.percent, col("other")
        sides = {
            "stored_tile": least(tile, other),
            "probing_tile": greatest(tile, other),
            "is_probe": tile > other,
        }
        paired = members.withColumn("other", explode(other_tiles)).withColumns(sides)
        forest = paired.groupBy("leader", "stored_tile", "probing_tile").applyInArrow(
            join_tile_pair, _FOREST_SCHEMA
        )
        return materialize(forest, "forest")
