"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from ladderlake.llm.jaccard import drop_near_duplicates, jaccard_components
from ladderlake.llm.prefix_tree import Tile, find_similar_sets
from ladderlake.llm.queries import near_duplicate_groups
from ladderlake.llm.shingles import shared_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_words,
    documents,
    collect_sorted,
    generate_random_strings,
    generate_text,
)


def shingle_set(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def compute_expected_clusters(texts, width=5, percent=75):
    sets = [shingle_set(text, width) for text in texts]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if are_similar(sets[a], sets[b], percent):
            degrees[a], degrees[b], labels_to_merge = (
                degrees[a] + 1,
                degrees[b] + 1,
                (labels[a], labels[b]),
            )
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return [(i, len(sets[i]), labels[i], degrees[i]) for i in range(len(texts))]


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_sorted(df, "doc_id", "n_shingles")]


def generate_near_duplicates(seed, count, word_count):
    """Generate texts by randomly editing earlier ones, so similarities fall on both sides of any threshold."""
    rng = Random(seed)
    texts = [generate_text(seed, word_count).split()]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        position = rng.randrange(word_count)
        variant[position : position + rng.randrange(3)] = generate_text(
            rng.random(), rng.randrange(3)
        ).split()
        texts.append(variant)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("seed", range(10))
@pytest.mark.parametrize("percent", [40, 75, 100])
def test_prefix_tree_pairs_match_brute_force(seed, percent):
    rng = Random(seed)
    weights = [rng.choice([1, 1, 1, 4]) for _ in range(rng.choice([6, 90]))]
    rows, sets = [], []
    for i in range(60):
        density, unique_count = rng.choice([0.3, 0.9, 0.98]), rng.choice([0, 0, 2])
        tokens = [token for token in range(len(weights)) if rng.random() < density] or [
            0
        ]
        shared = {(token, part) for token in tokens for part in range(weights[token])}
        sets.append(shared | {(-1 - i, part) for part in range(unique_count)})
        token_columns = {
            "tokens": tokens,
            "weights": [weights[token] for token in tokens],
        }
        rows.append(
            {"n_shingles": len(sets[-1]), "n_shared": len(shared), **token_columns}
        )
    table = pa.Table.from_pylist(rows)
    expected = [
        (a, b)
        for a, b in combinations(range(60), 2)
        if are_similar(sets[a], sets[b], percent)
    ]

    full_tile = Tile(table)
    assert (
        sorted(
            (a, b)
            for b, matches in find_similar_sets(full_tile, full_tile, percent)
            for a in matches
        )
        == expected
    )
    cross_tile_matches = find_similar_sets(Tile(table[:25]), Tile(table[25:]), percent)
    assert sorted(
        (a, b + 25) for a, matches in cross_tile_matches for b in matches
    ) == [(a, b) for a, b in expected if a < 25 <= b]


def test_weighted_tokens_preserve_pairwise_overlap_across_blocks(spark):
    texts = [
        *generate_near_duplicates(1, 25, 40),
        *generate_random_strings(["a ", "b ", "B\n"], 25, 12),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted(shared_shingles(documents(spark, texts), 5, block_bytes=700))
    token_weights = [dict(zip(row["tokens"], row["weights"])) for row in rows]
    sets = list(map(shingle_set, texts))
    assert [row["n_shingles"] for row in rows] == list(map(len, sets))
    for a, b in combinations(range(len(texts)), 2):
        common_tokens = [
            token for token in token_weights[a] if token in token_weights[b]
        ]
        assert sum(map(token_weights[a].get, common_tokens)) == len(sets[a] & sets[b])
        assert common_tokens == [
            token for token in token_weights[b] if token in token_weights[a]
        ]


def test_block_with_too_many_distinct_posting_lists_is_split(spark):
    texts = [
        " ".join(str(word) for word in range(1, 2**16) if word >> bit & 1)
        for bit in range(16)
    ]
    rows = collect_sorted(
        shared_shingles(documents(spark, texts, 1), 1).drop("tokens", "weights")
    )
    assert [(row["n_shingles"], row["n_shared"]) for row in rows] == [
        (2**15, 2**15 - 1)
    ] * 16


@pytest.mark.parametrize(
    ("width", "percent", "tile_tokens"), [(5, 75, 4000), (2, 50, 500_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, many_partitions, width, percent, tile_tokens
):
    passage = generate_text("passage", 60)
    texts = [
        *generate_near_duplicates(1, 120, 70),
        *generate_near_duplicates(2, 40, 30),
        *generate_random_strings(["a ", "b ", "B\n"], 80, 9),
    ]
    texts += (
        [f"{passage} {generate_text(i, i)}" for i in range(30)]
        + EDGE_CASE_TEXTS * 2
        + [generate_text(7)] * 100
    )
    Random(0).shuffle(texts)
    result = jaccard_components(
        documents(spark, texts, row=texts), width, percent, tile_tokens=tile_tokens
    )
    assert collect_tuples(result) == compute_expected_clusters(texts, width, percent)


def test_components_stay_connected_across_tiles_without_link_counts(spark):
    base_words = generate_text(3, 60).split()
    # Mix a dense cluster, texts that share most of its words but fall below the threshold, and sparse chains.
    texts = [
        " ".join(base_words[:a] + base_words[a + 1 : b] + base_words[b + 1 :])
        for a in range(0, 9)
        for b in range(50, 60)
    ]
    for i in range(25):
        edited_words = [
            generate_text(f"{i % 5}.{position}", 1) if position % 20 == 10 else word
            for position, word in enumerate(base_words)
        ]
        texts += [
            " ".join(
                [
                    *edited_words,
                    generate_text(i // 5, 25),
                    *[generate_text(i, 1)] * extra_count,
                ]
            )
            for extra_count in (0, 1)
        ]
    texts += generate_near_duplicates(1, 100, 30)
    Random(0).shuffle(texts)
    result = jaccard_components(
        documents(spark, texts), count_links=False, tile_tokens=800
    )
    assert collect_tuples(result) == [
        row[:3] for row in compute_expected_clusters(texts)
    ]


def test_handles_threshold_boundary_long_texts_and_duplicate_or_null_ids(spark):
    long_text = generate_text(1, 100_004)
    rows = [
        *[(1, "a b c d e f g"), (2, "A B\tc d e f g h"), (3, "a b c d e f g y z")],
        *[(4, "É"), (5, "é"), (6, long_text + " more"), (7, long_text)],
        *[(8, "twice"), (8, "twice"), (None, "twice"), (9, None), (10, None)],
    ]
    ids, texts = zip(*rows)
    df = documents(spark, texts, doc_id=ids, stays=texts)
    assert collect_tuples(jaccard_components(df)) == [
        *[(1, 3, 1, 1), (2, 4, 1, 1), (3, 5, 3, 0)],
        *[(4, 1, 4, 0), (5, 1, 5, 0), (6, 100_001, 6, 1), (7, 100_000, 6, 1)],
        *[(8, 1, 8, 1), (8, 1, 8, 1), (9, 0, 9, 0), (10, 0, 10, 0), (None, 1, None, 0)],
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated_df)] == [
        1,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        None,
    ]


def test_texts_with_same_doc_id_are_kept_or_dropped_together(spark):
    ids, texts = zip((1, "a"), (2, "a"), (2, "b"), (3, "a"), (3, "b"))
    deduplicated_rows = collect_sorted(
        drop_near_duplicates(documents(spark, texts, doc_id=ids)), "doc_id", "text"
    )
    assert [tuple(row.values()) for row in deduplicated_rows] == [
        (1, "a"),
        (2, "a"),
        (2, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_near_duplicate_groups_match_brute_force_on_sample_data(
    spark, sample, sample_documents
):
    rows = sorted(sample_documents, key=lambda row: row["doc_id"])
    ids = [row["doc_id"] for row in rows]
    expected = compute_expected_clusters([row["text"] for row in rows])
    assert collect_tuples(near_duplicate_groups(spark, sample)) == [
        (ids[i], shingle_count, ids[label], degree)
        for i, shingle_count, label, degree in expected
    ]
