"""Tests that operators accept all-null columns, which may have lost their data type upstream."""

import pytest

from ladderlake.llm.bpe import round_trip
from ladderlake.llm.extraction import extract_main_text
from ladderlake.llm.fingerprints import with_fingerprints
from ladderlake.llm.jaccard import jaccard_components
from ladderlake.llm.packing import pack_documents
from ladderlake.llm.personal_data import mask_personal_data
from ladderlake.llm.quality import judge_documents
from ladderlake.llm.queries import TRAINING_TOKENIZER
from ladderlake.llm.token_counts import with_token_counts
from ladderlake.llm.urls import judge_urls
from tests.llm.corpora import tokenizer_pair


@pytest.fixture
def nulls(spark):
    return spark.range(2).selectExpr(
        *[
            f"int(NULL) AS {name}"
            for name in ("doc_id", "text", "source", "url", "html")
        ]
    )


@pytest.mark.parametrize(
    "operator",
    [
        judge_documents,
        with_fingerprints,
        mask_personal_data,
        judge_urls,
        extract_main_text,
        jaccard_components,
    ],
)
def test_operator_preserves_row_count_with_all_null_columns(nulls, operator):
    assert len(operator(nulls).collect()) == 2


def test_tokenization_and_packing_handle_all_null_columns(nulls):
    vocabulary, _ = tokenizer_pair(TRAINING_TOKENIZER)
    rows = round_trip(with_token_counts(nulls, vocabulary), vocabulary).collect()
    assert [(row.n_tokens, row.token_ids, row.decoded) for row in rows] == [
        (0, [], "")
    ] * 2
    assert [
        chunk.length for chunk in pack_documents(nulls, vocabulary, 2).collect()
    ] == [1, 1]
