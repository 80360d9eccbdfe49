"""Build each document's word shingle set, keeping only the shingles shared with other documents.

A shingle unique to one document can't contribute to any overlap, so it is only counted. Shingles that
occur in exactly the same documents are collapsed into one token, weighted by their count. A long
shared passage therefore becomes a single token, and all overlap sizes are preserved.

Documents are processed in blocks of bounded size. A block emits each distinct shingle once to its
hash bucket, however many of its documents contain it. Each bucket returns the tokens for its shared
shingles. Shingles are shuffled in arrays, at about ten bytes each; the text is never shuffled.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ladderlake.llm.arrays import (
    bounded_slices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_object_array,
    concat_ranges,
    run_offsets,
    window_hashes,
)

# Bytes of input text per block and per shingle bucket. Processing either takes about 100 MB of memory.
_BLOCK_BYTES = 4 << 20

# A posting list (``holder_set``) lists the documents in a block that contain a shingle. List ids are 16-bit.
_MAX_POSTING_LISTS = 2**15

_LONGS = pa.list_(pa.int64())
_SHORTS = pa.list_(pa.int16())

# Each block has one metadata-only row (``roster``), which is passed through to the final group-by on block.
_BLOCK_METADATA_TYPE = pa.struct(
    {"doc_ids": _LONGS, "sizes": _LONGS, "holder_sets": pa.list_(_SHORTS)}
)
_BLOCK_HEADER_FIELDS = {"block": pa.int64(), "roster": _BLOCK_METADATA_TYPE}
_POSTINGS_SCHEMA = pa.schema(
    {
        **_BLOCK_HEADER_FIELDS,
        "bucket": pa.int64(),
        "shingle": _LONGS,
        "holder_set": _SHORTS,
        "holders": _SHORTS,
    }
)
_TOKEN_STATS_KEYS = ("holder_set", "frequency", "token")
_TOKEN_STATS_SCHEMA = pa.schema(
    {
        **_BLOCK_HEADER_FIELDS,
        "holder_set": _SHORTS,
        "frequency": _LONGS,
        "token": _LONGS,
        "weight": _LONGS,
    }
)
_SHINGLE_SETS_SCHEMA = "row long, doc_id long, n_shingles long, n_shared long, tokens array<long>, weights array<long>"


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash and then index."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    lengths = np.bincount(
        split.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    vocab = to_object_array(words.dictionary.cast(pa.binary()))

    # Zero-pad each text so that a text shorter than the window still produces one shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = np.fromiter(
        map(xxh3_64_intdigest, vocab), np.uint64
    )[words.indices]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]

    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.int16), counts)[order]
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = (hashes[1:] != hashes[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return hashes[is_new], doc_idx[is_new]


def _build_block_postings(
    block: pa.RecordBatch, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    hashes, doc_idx = _hash_shingles(block["text"], width)
    offsets = run_offsets(hashes)
    starts, n_docs = offsets[:-1], np.diff(offsets)
    list_hashes = pa.array(np.add.reduceat(mix64(doc_idx), starts)).dictionary_encode()
    if len(list_hashes.dictionary) > _MAX_POSTING_LISTS:
        for half in (block[: len(block) // 2], block[len(block) // 2 :]):
            yield from _build_block_postings(half, width, n_buckets)
        return

    list_ids = list_hashes.indices.to_numpy()
    exemplars = np.zeros(len(list_hashes.dictionary), np.int64)
    exemplars[list_ids] = np.arange(len(starts))
    postings = to_list_array(
        doc_idx[concat_ranges(starts[exemplars], n_docs[exemplars])],
        lengths_to_offsets(n_docs[exemplars]),
    )
    fields = (block["doc_id"], np.bincount(doc_idx, minlength=len(block)), postings)
    metadata = pa.StructArray.from_arrays(
        [to_list_array(arr, [0, len(arr)]) for arr in fields], type=_BLOCK_METADATA_TYPE
    )
    block_id = block["row"][:1].to_numpy()
    yield _rows(
        _POSTINGS_SCHEMA,
        block=block_id,
        roster=metadata,
        bucket=mix64(block_id) % n_buckets,
    )

    bucket_ids = (hashes[starts] >> 32) * n_buckets >> 32
    bucket_offsets = run_offsets(bucket_ids)
    yield _rows(
        _POSTINGS_SCHEMA,
        block=np.repeat(block_id, len(bucket_offsets) - 1),
        bucket=bucket_ids[bucket_offsets[:-1]],
        shingle=to_list_array(hashes[starts].view(np.int64), bucket_offsets),
        holder_set=to_list_array(list_ids, bucket_offsets),
        holders=to_list_array(n_docs, bucket_offsets),
    )


def _rows(schema: pa.Schema, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch, filling any missing columns with nulls."""
    n_rows = len(columns["block"])
    filled = {
        field.name: columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in schema
    }
    return pa.record_batch(filled).cast(schema)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _sum_weights(**columns: np.ndarray) -> pa.Table:
    keys = [name for name in columns if name != "weight"]
    sums = (
        pa.table(columns)
        .group_by(keys, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    return sums.rename_columns({"weight_sum": "weight"})


def _aggregate_bucket_postings(postings: pa.Table) -> pa.Table:
    """Compute a bucket's token stats. A shingle's token is the sum of its posting list hashes across blocks."""
    shingles = _flatten_column(postings, "shingle")
    order = np.argsort(shingles)
    lengths = pc.list_value_length(postings["shingle"]).fill_null(0).to_numpy()
    block_ids = np.repeat(postings["block"].to_numpy(), lengths)[order]
    list_ids = _flatten_column(postings, "holder_set")[order]
    offsets = run_offsets(shingles[order])

    def sum_by_shingle(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.add.reduceat(values.astype(np.int64), offsets[:-1]), np.diff(offsets)
        )

    frequency = sum_by_shingle(_flatten_column(postings, "holders")[order])
    token = sum_by_shingle(mix64(mix64(block_ids) + list_ids.astype(np.uint64)))
    shared_idx = np.flatnonzero(frequency > 1)
    token_stats = _sum_weights(
        block=block_ids[shared_idx],
        holder_set=list_ids[shared_idx],
        frequency=frequency[shared_idx],
        token=token[shared_idx],
        weight=np.ones_like(shared_idx),
    ).sort_by("block")
    blocks = token_stats["block"].to_numpy()
    bounds = run_offsets(blocks)
    lists = {
        name: to_list_array(token_stats[name].to_numpy(), bounds)
        for name in (*_TOKEN_STATS_KEYS, "weight")
    }
    metadata_rows = postings.filter(postings["roster"].is_valid())
    headers = {
        name: metadata_rows[name].combine_chunks() for name in _BLOCK_HEADER_FIELDS
    }
    return pa.Table.from_batches(
        [
            _rows(_TOKEN_STATS_SCHEMA, block=blocks[bounds[:-1]], **lists),
            _rows(_TOKEN_STATS_SCHEMA, **headers),
        ]
    )


def _build_block_sets(answers: pa.Table) -> pa.Table:
    """Build a block's token sets by assigning each token to the documents in its posting list."""
    doc_ids, sizes, posting_lists = (
        field.values for field in answers["roster"].drop_null()[0].values()
    )
    token_stats = _sum_weights(
        **{
            name: _flatten_column(answers, name)
            for name in (*_TOKEN_STATS_KEYS, "weight")
        }
    )
    token_stats = token_stats.sort_by(
        [("frequency", "ascending"), ("token", "ascending")]
    )
    postings = posting_lists.take(token_stats["holder_set"].to_numpy())
    doc_idx = postings.flatten().to_numpy()
    token_idx = postings.value_parent_indices().to_numpy()[
        np.argsort(doc_idx, kind="stable")
    ]
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(sizes)))
    weights = token_stats["weight"].to_numpy()[token_idx]
    return pa.table(
        {
            "row": answers["block"][0].as_py() + np.arange(len(sizes)),
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "n_shared": np.diff(lengths_to_offsets(weights)[offsets]),
            "tokens": to_list_array(
                token_stats["token"].to_numpy()[token_idx], offsets
            ),
            "weights": to_list_array(weights, offsets),
        }
    )


def shared_shingles(
    documents: DataFrame, width: int, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return a unique ``row`` id and a shingle set for each (``doc_id``, ``text``) row. Triggers a Spark job.

    ``n_shared`` counts how many of a row's ``n_shingles`` also occur in other rows. These are encoded as
    ``tokens`` and ``weights``, in a single global order of ascending document frequency.
    """
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = documents.sparkSession._jconf.numShufflePartitions()
    n_buckets = max(ceil(total_bytes / block_bytes), n_partitions)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bounded_slices(pc.binary_length(batch["text"]), block_bytes):
                yield from _build_block_postings(batch[block], width, n_buckets)

    # Sort so that a retried task builds the same blocks, even if its rows arrive in a different order.
    indexed = documents.sortWithinPartitions("doc_id", "text").withColumn(
        "row", monotonically_increasing_id()
    )
    return (
        indexed.mapInArrow(emit_postings, from_arrow_schema(_POSTINGS_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_bucket_postings, from_arrow_schema(_TOKEN_STATS_SCHEMA)
        )
        .groupBy("block")
        .applyInArrow(_build_block_sets, _SHINGLE_SETS_SCHEMA)
    )
