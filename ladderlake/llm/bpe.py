"""Vectorized byte-pair encoding (BPE) and decoding of the texts in a partition.

Instead of merging word by word, an inverted index maps each pair to its positions across all words
in a block. Merges are applied in ascending rank order, each to all its positions in one vectorized
step, which also indexes the pairs that it creates.
"""

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ladderlake.llm.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    to_object_array,
    run_offsets,
    iter_text_blocks,
    utf8_buffers,
)
from ladderlake.llm.columns import (
    null_to_empty,
    restore_input_columns,
    nest_input_columns,
)
from ladderlake.llm.vocabulary import Vocabulary

# Larger partitions are indexed in several blocks. A block of this size needs about 100 MB of memory.
_BLOCK_BYTES = 12 << 20

_INDEX_BATCH_SIZE = 1 << 17
_NO_SYMBOL = -1


class PairIndex:
    """A doubly linked list of symbols, with the positions of mergeable pairs indexed by merge rank.

    In ``symbols``, ``_NO_SYMBOL`` separates pieces and pads both ends. It also marks symbols removed by a merge.
    """

    def __init__(self, symbols: np.ndarray, merges: np.ndarray):
        self._merges, self._pairs = merges, Index(
            self._keys(merges[:, 0], merges[:, 1])
        )
        positions = np.arange(len(symbols), dtype=np.int32)
        # Access is random, so store each position's fields contiguously for cache locality.
        records = np.stack(
            [symbols, positions - 1, positions + 1, np.full_like(symbols, _NO_SYMBOL)],
            axis=1,
        )
        self._symbols, self._before, self._after, self._rank_at = records.T
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for batch in np.array_split(
            positions[:-1], len(symbols) // _INDEX_BATCH_SIZE + 1
        ):
            self._enter(batch)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at these positions. Their previous entries become stale."""
        keys = self._keys(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks = self._pairs.get_indexer(keys)
        entries = np.sort(self._keys(ranks, positions)[ranks != _NO_SYMBOL])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[offsets[:-1]].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs in runs of one symbol by keeping every other position, from the left."""
        positions = np.sort(positions)
        run_ids = np.cumsum(self._before[positions] != np.roll(positions, 1))
        return positions[positions_in_runs(run_offsets(run_ids)) % 2 == 0]

    def merge_all(self) -> np.ndarray:
        """Apply all applicable merges in rank order and return the symbols."""
        while self._active_ranks:
            rank = heappop(self._active_ranks)
            left, right, merged = self._merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if not len(positions):
                continue
            if left == right:
                positions = self._leftmost(positions)
            removed = self._after[positions]
            self._symbols[positions] = merged
            self._symbols[removed] = self._rank_at[removed] = _NO_SYMBOL
            self._after[positions] = successors = self._after[removed]
            self._before[successors] = positions
            # A predecessor that still has this rank was just merged, so it is already in ``positions``.
            predecessors = self._before[positions]
            self._enter(
                np.concatenate(
                    [positions, predecessors[self._rank_at[predecessors] != rank]]
                )
            )
        return self._symbols


def _encode_block(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    pieces = vocabulary.splitter.split(texts)
    data, offsets = utf8_buffers(pieces.distinct)
    symbols = vocabulary.byte_ids[data]
    last_positions = offsets[1:] - 1
    symbols[last_positions] = vocabulary.last_byte_ids[data[last_positions]]
    is_special = pieces.special_ids != _NO_SYMBOL
    symbols[np.repeat(is_special, np.diff(offsets))] = _NO_SYMBOL
    symbols[last_positions[is_special]] = pieces.special_ids[is_special]

    symbols = np.insert(symbols, offsets, _NO_SYMBOL)
    offsets = offsets + np.arange(len(offsets))
    symbols = PairIndex(symbols, vocabulary.merges).merge_all()
    token_positions = np.flatnonzero(symbols != _NO_SYMBOL)
    return pieces.concatenated(
        to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, offsets)
        )
    )


def encode_batches(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Encode a task's Arrow text batches, yielding token ids one block at a time."""
    return (
        _encode_block(texts, vocabulary)
        for texts in iter_text_blocks(batches, _BLOCK_BYTES)
    )


def _decode_block(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(_NO_SYMBOL).to_numpy()
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    )
    valid_prefix_counts = lengths_to_offsets(to_object_array(tokens.is_valid()))
    offsets = valid_prefix_counts[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    joined = pc.binary_join(
        to_list_array(tokens.drop_null(), offsets), vocabulary.separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in to_object_array(joined)], pa.string()
    )


def _iter_id_blocks(batches: Iterable[pa.ListArray]) -> Iterator[pa.ListArray]:
    return (
        id_lists[block]
        for id_lists in batches
        for block in bounded_slices(id_lists.value_lengths(), 500_000)
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add the ``token_ids`` of the full text to every row, including duplicates.

    Null or empty text gives an empty array. Special tokens in the text map to their ids, but none
    are inserted. Does not shuffle.
    """

    @arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encode_batches(batches, vocabulary)

    return documents.withColumn("token_ids", bpe_encode(null_to_empty(text)))


def decode(
    documents: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Add the ``decoded`` text to every row.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes U+FFFD.
    If the tokenizer declares no decoder, the raw vocabulary tokens are joined with spaces.
    """

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _iter_id_blocks(batches):
            yield _decode_block(id_lists, vocabulary)

    return documents.withColumn("decoded", bpe_decode(token_ids))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(documents))`` with one Python worker per task instead of two."""

    @arrow_udf("token_ids array<int>, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _iter_id_blocks(encode_batches(batches, vocabulary)):
            decoded = _decode_block(id_lists, vocabulary)
            yield pa.StructArray.from_arrays(
                [id_lists, decoded], ["token_ids", "decoded"]
            )

    return restore_input_columns(
        nest_input_columns(documents, both=bpe_round_trip(null_to_empty(text))),
        "both.*",
    )
