"""Prefix-tree similarity join of two bounded tiles of weighted token sets, within a single task.

One tile's sets are stored in the tree, with tokens in the corpus-wide order. The other tile's sets
probe the tree as a batch, each tracking its accumulated overlap, so a common prefix is compared once
for all sets that share it. A probe is pruned when even a subtree's maximum remaining weight cannot
reach the required overlap, and subtrees with no remaining probes are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ladderlake.llm.arrays import lengths_to_offsets, concat_ranges


class Tile:
    """Rows of ``n_shingles``, ``n_shared``, ``tokens`` and ``weights`` as flat arrays."""

    def __init__(self, table: pa.Table):
        self.sizes = table["n_shingles"].to_numpy()
        self.shared = table["n_shared"].to_numpy()
        self.tokens, self.weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("tokens", "weights")
        )
        self.offsets = lengths_to_offsets(
            pc.list_value_length(table["tokens"]).to_numpy()
        )


@dataclass(slots=True)
class _Node:
    """A prefix tree node whose incoming edge is the tile's tokens from ``start`` to ``end``.

    Across the sets in its subtree, ``smallest`` is the minimum size, ``longest_rest`` is the maximum
    remaining weight, and ``last`` is the highest set index.
    """

    start: int
    end: int
    smallest: float = np.inf
    longest_rest: int = 0
    last: int = 0
    members: list[int] = field(default_factory=list)
    children: dict[int, "_Node"] = field(default_factory=dict)


def _build_prefix_tree(tile: Tile) -> _Node:
    root = _Node(0, 0)
    tokens = tile.tokens
    prefix_weights = lengths_to_offsets(np.maximum(tile.weights, 0))
    for set_index, size in enumerate(tile.sizes.tolist()):
        start, end = tile.offsets[set_index : set_index + 2].tolist()
        node, pos = root, start
        while True:
            node.smallest, node.last = min(node.smallest, size), set_index
            node.longest_rest = max(
                node.longest_rest, prefix_weights[end] - prefix_weights[pos]
            )
            if pos == end:
                break
            # New edges get longer with depth, so probes are pruned early while long sets need few nodes.
            new_node = _Node(pos, min(end, pos + 32 + 3 * (pos - start)))
            child = node.children.setdefault(tokens[pos], new_node)
            n_common = min(child.end - child.start, end - pos)
            mismatches = np.flatnonzero(
                tokens[child.start : child.start + n_common]
                != tokens[pos : pos + n_common]
            )
            n_common = int(mismatches[0]) if len(mismatches) else n_common
            if child.start + n_common < child.end:
                suffix = replace(child, start=child.start + n_common)
                child.end, child.members, child.children = (
                    suffix.start,
                    [],
                    {tokens[suffix.start]: suffix},
                )
                child.longest_rest += (
                    prefix_weights[suffix.end] - prefix_weights[suffix.start]
                )
            node, pos = child, pos + n_common
        node.members.append(set_index)
    return root


class _InvertedIndex:
    """Maps each token of the stored tile to the probes that contain it.

    If most probes contain a token, its posting list stores the complement instead, so the cost for
    near-duplicates is proportional to their differences.
    """

    def __init__(self, stored: Tile, probes: Tile):
        self._count = len(probes.sizes)
        encoded = pa.array(
            np.concatenate([stored.tokens, probes.tokens])
        ).dictionary_encode()
        stored_codes, probe_codes = np.split(
            encoded.indices.to_numpy(), [len(stored.tokens)]
        )
        probe_ids = np.repeat(np.arange(self._count), np.diff(probes.offsets))
        is_frequent = (
            2 * np.bincount(probe_codes, minlength=len(encoded.dictionary))
            > self._count
        )
        frequent_codes = np.flatnonzero(is_frequent)
        is_rare = ~is_frequent[probe_codes]
        is_missing = np.ones((len(frequent_codes), self._count), bool)
        is_missing[
            np.searchsorted(frequent_codes, probe_codes[~is_rare]), probe_ids[~is_rare]
        ] = False
        missing_token_indices, missing_probe_ids = np.nonzero(is_missing)

        posting_codes = np.concatenate(
            [probe_codes[is_rare], frequent_codes[missing_token_indices]]
        )
        self._probes = np.concatenate([probe_ids[is_rare], missing_probe_ids])[
            np.argsort(posting_codes)
        ]
        lengths = np.bincount(posting_codes, minlength=len(is_frequent))
        self._starts = lengths_to_offsets(lengths)[stored_codes]
        self._lengths = lengths[stored_codes]
        self._changes = np.where(
            is_frequent[stored_codes], -stored.weights, stored.weights
        ).astype(float)
        self._granted = np.where(is_frequent[stored_codes], stored.weights, 0)

    def overlaps(self, edge: slice) -> np.ndarray:
        """Return each probe's weighted overlap with a slice of the stored tokens."""
        lengths = self._lengths[edge]
        probe_ids = self._probes[concat_ranges(self._starts[edge], lengths)]
        deltas = np.bincount(
            probe_ids, np.repeat(self._changes[edge], lengths), self._count
        )
        return deltas + self._granted[edge].sum()


def find_similar_sets(
    stored: Tile, probes: Tile, threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each stored set that has matches, with the indices of its matching probes.

    A pair matches if its Jaccard similarity is at least ``threshold_percent``. A self-join yields each
    pair once. A token with a large negative weight prevents matches between all sets that share it.
    """
    inverted_index = _InvertedIndex(stored, probes)
    n_probes = len(probes.sizes)

    def meets_threshold(
        overlap: np.ndarray, size: float, index_limit: int, candidates: np.ndarray
    ) -> np.ndarray:
        is_similar = 100 * overlap >= threshold_percent * (
            size + probes.sizes[candidates] - overlap
        )
        return (
            is_similar & (candidates < index_limit) if stored is probes else is_similar
        )

    stack = [(_build_prefix_tree(stored), np.arange(n_probes), np.zeros(n_probes))]
    while stack:
        node, candidates, overlap = stack.pop()
        overlap = (
            overlap + inverted_index.overlaps(slice(node.start, node.end))[candidates]
        )
        for set_index in node.members:
            matches = candidates[
                meets_threshold(overlap, stored.sizes[set_index], set_index, candidates)
            ]
            if len(matches):
                yield set_index, matches
        max_overlap = np.minimum(overlap + node.longest_rest, probes.shared[candidates])
        can_match = meets_threshold(max_overlap, node.smallest, node.last, candidates)
        if can_match.any():
            candidates, overlap = candidates[can_match], overlap[can_match]
            stack += [(child, candidates, overlap) for child in node.children.values()]
