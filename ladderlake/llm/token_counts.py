"""Count tokens without materializing them, for token budgets and length limits."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from ladderlake.llm.arrays import to_object_array, iter_text_blocks
from ladderlake.llm.columns import null_to_empty
from ladderlake.llm.vocabulary import Vocabulary

# Larger blocks benefit more from word deduplication. A block of this size takes about 200 MB to process.
_BLOCK_BYTES = 12 << 20


class MergeCounter:
    """BPE token counter for one pre-token, using a linked list of symbols and a heap of candidate pairs."""

    def __init__(self, vocabulary: Vocabulary):
        left_ids, right_ids, self._merged = vocabulary.merges.T.tolist()
        self._ranks = {pair: rank for rank, pair in enumerate(zip(left_ids, right_ids))}
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._last_byte_ids = vocabulary.last_byte_ids.tolist()

    def count(self, pretoken: bytes) -> int:
        """Return the token count: bytes minus merges applied. Merges run lowest rank first, leftmost on ties."""
        get_rank = self._ranks.get
        n_bytes = len(pretoken)
        n_merges = 0
        # The trailing None never merges. It is also at index -1, so it acts as a sentinel for both ends.
        symbols = [
            *map(self._byte_ids.__getitem__, pretoken[:-1]),
            self._last_byte_ids[pretoken[-1]],
            None,
        ]
        prev_pos = list(range(-1, n_bytes))
        next_pos = list(range(1, n_bytes + 1))
        ranks = list(map(get_rank, pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            n_merges += 1
            symbols[pos] = self._merged[rank]
            ranks[next_pos[pos]] = None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                ranks[left] = rank = get_rank((symbols[left], symbols[next_pos[left]]))
                if rank is not None:
                    heappush(heap, (rank, left))
        return n_bytes - n_merges


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text, without truncation. Special tokens count as one each; none are added."""

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = MergeCounter(vocabulary)
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            pretokens = vocabulary.splitter.split(texts)
            distinct = to_object_array(pretokens.distinct.cast(pa.binary()))
            counts = np.fromiter(map(counter.count, distinct), np.int64)
            yield pa.array(
                pretokens.summed(np.where(pretokens.special_ids < 0, counts, 1))
            )

    return count_tokens(null_to_empty(text))


def with_token_counts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row, including duplicates.

    Both are 0 for null or empty text. A word of n bytes takes O(n log n) time. No shuffle is required.
    """
    n_bytes = octet_length(null_to_empty(text)).cast("long")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text, vocabulary)}
    )
