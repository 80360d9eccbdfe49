"""Tests comparing token counting, encoding and decoding with the tokenizers library."""

import json
from hashlib import sha256

import pyarrow as pa
import pytest

from ladderlake.llm.bpe import decode, encode, encode_batches, round_trip
from ladderlake.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
    token_round_trips,
)
from ladderlake.llm.token_counts import with_token_counts
from ladderlake.llm.vocabulary import load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_random_strings,
    generate_text,
    tokenizer_pair,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
)

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\u00a0\u2028'stAé\u0301Σ1.!<中😀",
    "the",
    "ll",
    "aa",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *generate_random_strings(TEXT_FRAGMENTS, 1500, 25),
    generate_text(1, 30_000),
    "na" * 50_000,
]


def encode_with_reference(reference, texts):
    return [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@parametrize_tokenizers
def test_token_and_byte_counts_match_reference(spark, name):
    vocabulary, reference = tokenizer_pair(name)
    rows = collect_sorted(
        with_token_counts(documents(spark, TEXTS, n_tokens=TEXTS), vocabulary)
    )
    assert [row["n_tokens"] for row in rows] == list(
        map(len, encode_with_reference(reference, TEXTS))
    )
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]


@parametrize_tokenizers
def test_encode_and_decode_match_reference(spark, configured, name):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    vocabulary, reference = tokenizer_pair(name)
    df = documents(spark, TEXTS, token_ids=TEXTS, both=TEXTS)
    expected = encode_with_reference(reference, TEXTS)
    rows = collect_sorted(decode(encode(df, vocabulary), vocabulary))
    assert [row["token_ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == reference.decode_batch(
        expected, skip_special_tokens=False
    )
    assert collect_sorted(round_trip(df, vocabulary)) == rows


@parametrize_tokenizers
def test_encoding_matches_reference_across_unicode_ranges(name):
    vocabulary, reference = tokenizer_pair(name)
    chars = map(
        chr, [*range(0x400), *range(0x1670, 0x3010), *range(0xE000, 0x20000, 13)]
    )
    texts = [f"a{char}b {char}1  {char}. {char}{char}\n'{char} x" for char in chars]
    encoded = pa.chunked_array(encode_batches([pa.array(texts)], vocabulary))
    assert encoded.to_pylist() == encode_with_reference(reference, texts)


@parametrize_tokenizers
def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, name):
    vocabulary, reference = tokenizer_pair(name)
    input_rows = [
        (0, None),
        (1, []),
        (2, [64, None, -5, 999_999, 65]),
        (3, [172, 253, 64, 127]),
    ]
    rows = collect_sorted(
        decode(
            spark.createDataFrame(input_rows, "doc_id long, token_ids array<int>"),
            vocabulary,
        )
    )
    assert [row["decoded"] for row in rows] == reference.decode_batch(
        [[], [], [64, 65], input_rows[3][1]]
    )


@parametrize_tokenizers
@pytest.mark.parametrize("texts", [[], [None], [" "]])
def test_handles_empty_null_and_whitespace_input(spark, name, texts):
    vocabulary, reference = tokenizer_pair(name)
    rows = collect_sorted(
        round_trip(with_token_counts(documents(spark, texts), vocabulary), vocabulary)
    )
    expected = encode_with_reference(reference, texts)
    assert [(row["n_tokens"], row["token_ids"]) for row in rows] == [
        (len(ids), ids) for ids in expected
    ]


def test_token_queries_match_reference_on_sample_data(spark, sample, sample_documents):
    texts = [
        row["text"] for row in sorted(sample_documents, key=lambda row: row["doc_id"])
    ]
    counts = map(
        len, encode_with_reference(tokenizer_pair(COUNTING_TOKENIZER)[1], texts)
    )
    rows = collect_sorted(document_token_counts(spark, sample))
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (count, count > 512) for count in counts
    ]

    _, reference = tokenizer_pair(TRAINING_TOKENIZER)
    for row, ids in zip(
        collect_sorted(token_round_trips(spark, sample)),
        encode_with_reference(reference, texts),
        strict=True,
    ):
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row["decoded_sha256"]
            == sha256(reference.decode(ids, False).encode()).hexdigest()
        )


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    spec = json.loads(tokenizer_pair(COUNTING_TOKENIZER)[1].to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Unsupported tokenizer"):
        load_vocabulary("other.json", str(tmp_path))
