"""Order MinHash: short signatures whose similarity decreases as the edit distance between texts grows.

See Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). Plain MinHash uses a
set of k-mers, so it misses repetition and reordering. Here each k-mer is numbered by its occurrence,
and each cell of the signature hashes several minimal k-mers in text order.
All cells share one hash function: its top bits select a k-mer's cell, and the rest rank it within that cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    arrow_udf,
    lit,
    regexp_extract_all,
    when,
    zip_with,
)

from ladderlake.functions.binding import evaluate_once
from ladderlake.llm.arrays import (
    mix64,
    positions_in_runs,
    to_object_array,
    run_offsets,
    iter_text_blocks,
    window_hashes,
)
from ladderlake.llm.columns import null_to_empty

_POSITION_MASK = np.uint64(2**32 - 1)
_EMPTY_CELL = "0000"


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch with ``cells`` cells, each hashing ``tuple_size`` k-mers of ``k`` code points."""

    k: int = 8
    tuple_size: int = 2
    cells: int = 64
    seed: int = 0

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.cells) < 1:
            raise ValueError("k, tuple_size and cells must be positive.")

    def signature(self, text: str) -> str:
        """Return four hex digits per cell. Text shorter than ``k`` is one k-mer; empty text has none."""
        if not text:
            return _EMPTY_CELL * self.cells
        char_hashes = mix64(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
            + np.uint64(self.seed << 32)
        )
        kmers = window_hashes(char_hashes, min(self.k, len(text)))

        # Pack the hash (high bits) and position (low bits) into one integer: sort is much faster than argsort.
        by_kmer = np.sort(
            kmers & ~_POSITION_MASK | np.arange(len(kmers), dtype=np.uint64)
        )
        occurrence = positions_in_runs(run_offsets(by_kmer >> 32)).astype(np.uint64)
        ranked = np.sort(
            mix64(by_kmer & ~_POSITION_MASK | occurrence) & ~_POSITION_MASK
            | by_kmer & _POSITION_MASK
        )

        cell_offsets = np.searchsorted(
            (ranked >> 32) * self.cells >> 32,
            np.arange(self.cells + 1, dtype=np.uint64),
        )
        min_indices = cell_offsets[:-1, None] + np.arange(self.tuple_size)
        is_filled = min_indices < cell_offsets[1:, None]
        positions = np.sort(
            np.where(
                is_filled,
                ranked.take(min_indices, mode="clip") & _POSITION_MASK,
                _POSITION_MASK,
            )
        )
        tuples = kmers.take(positions.astype(np.int64), mode="clip") * is_filled

        hashes = mix64(tuples + np.arange(self.tuple_size, dtype=np.uint64)).sum(axis=1)
        return ((hashes % 0xFFFF + 1) * is_filled[:, 0]).astype(">u2").tobytes().hex()


def fingerprint(text: Column | str, sketch: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the signature of each full text. Null is treated as empty, and equal texts get equal signatures."""

    @arrow_udf("string")
    def order_min_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, 4 << 20):
            yield pa.array(
                [sketch.signature(value) for value in to_object_array(texts)],
                pa.string(),
            )

    return order_min_hash(null_to_empty(text))


def with_fingerprints(
    documents: DataFrame, text: str = "text", sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``fingerprint`` to every row, including duplicates. Does not shuffle."""
    return documents.withColumn("fingerprint", fingerprint(text, sketch))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching cells among those that are non-empty in either signature.

    Two empty texts have similarity 1, and a null signature gives null.
    """

    def compare_cells(left_cell: Column, right_cell: Column) -> Column:
        return when(
            (left_cell != _EMPTY_CELL) | (right_cell != _EMPTY_CELL),
            left_cell == right_cell,
        )

    def compute_match_ratio(matches: Column) -> Column:
        n_filled = array_size(matches)
        return when(n_filled == 0, 1.0).otherwise(
            array_size(array_remove(matches, False)) / n_filled
        )

    cells = [
        regexp_extract_all(signature, lit("...."), 0) for signature in (left, right)
    ]
    return evaluate_once(
        array_compact(zip_with(*cells, compare_cells)), compute_match_ratio
    )
