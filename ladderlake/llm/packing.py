"""Pack tokenized documents into training sequences by concatenating them and splitting at a fixed length.

The first pass encodes each partition and records each document's offset within it. Prefix sums over
the partition token counts then give each partition's global offset, and the second pass splits the
documents at sequence boundaries. Only the last sequence can be partially filled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from ladderlake.llm.arrays import lengths_to_offsets
from ladderlake.llm.bpe import encode_batches
from ladderlake.llm.columns import null_to_empty
from ladderlake.llm.vocabulary import Vocabulary
from ladderlake.operators.joins import lookup_join
from ladderlake.operators.scratch import materialize

_TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = (
    "doc_id long, part int, local_offset long, doc_tokens long, token_bytes binary"
)


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for id_lists in encode_batches([batch["text"]], vocabulary):
                lengths = id_lists.value_lengths().to_numpy()
                ids = np.insert(
                    id_lists.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
                    np.cumsum(lengths),
                    end_id,
                )
                offsets = lengths_to_offsets(lengths + 1)
                buffers = [
                    None,
                    pa.py_buffer(offsets * _TOKEN_ID_DTYPE.itemsize),
                    pa.py_buffer(ids),
                ]
                token_bytes = pa.Array.from_buffers(
                    pa.large_binary(), len(id_lists), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(id_lists)],
                        "part": np.full(len(id_lists), partition_id, np.int32),
                        "local_offset": token_offset + offsets[:-1],
                        "doc_tokens": np.diff(offsets),
                        "token_bytes": token_bytes.cast(pa.binary()),
                    }
                )
                doc_ids = doc_ids[len(id_lists) :]
                token_offset = token_offset + len(ids)

    return documents.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per piece. Triggers Spark jobs.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``token_bytes`` stores the ids as little-endian uint32.

    Documents keep their input order and each ends with ``end_id``, so a null or empty text yields only
    that token. Every row is packed, even if its id is null or duplicated; other columns are ignored.
    The first pass is materialized so that offsets stay stable across task retries.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    texts = documents.select(
        col(doc_id).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    encoded = materialize(_encode_documents(texts, vocabulary, end_id), "token-ids")

    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # This global window only processes one row per input partition.
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    with_offsets = lookup_join(
        encoded,
        totals.select("part", partition_offset.alias("part_offset")),
        ["part"],
        "inner",
    )

    first_pos = col("part_offset") + col("local_offset")
    last_pos = first_pos + col("doc_tokens") - 1
    sequence_ids = sequence(
        *[
            call_function("div", pos, lit(sequence_length))
            for pos in (first_pos, last_pos)
        ]
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(first_pos, sequence_start)
    start = piece_start - first_pos
    length = least(last_pos + 1, sequence_start + sequence_length) - piece_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substr(
            "token_bytes",
            start * _TOKEN_ID_DTYPE.itemsize + 1,
            length * _TOKEN_ID_DTYPE.itemsize,
        ).alias("token_bytes"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``n_padding``, ``boundaries`` and ``token_bytes``.

    A short sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    fields = ("offset", "doc_id", "start", "length")
    sorted_pieces = sort_array(
        collect_list(struct(struct(*fields).alias("boundary"), "token_bytes"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = col("n_tokens")
    n_padding = when(bit_count(n_tokens) == 1, 0).otherwise(sequence_length - n_tokens)
    tokens_hex = array_join(
        transform("pieces.token_bytes", lambda piece_bytes: F.hex(piece_bytes)), ""
    )
    padding_hex = repeat(
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), n_padding.cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        n_padding.alias("n_padding"),
        col("pieces.boundary").alias("boundaries"),
        unhex(concat(tokens_hex, padding_hex)).alias("token_bytes"),
    )
