"""Tests for reply tree formatting and the chat template. All turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ladderlake.llm.chat import ChatTemplate, format_conversations, format_reply_trees
from tests.llm.corpora import collect_sorted, generate_random_strings, uses_python_udf

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def collect_conversations(conversations):
    formatted = col("formatted")
    columns = {
        "turns": TEMPLATE.parse(formatted),
        "trained": TEMPLATE.trained_text(formatted, col("loss_spans")),
    }
    return collect_sorted(conversations.withColumns(columns), "tree_id", "leaf_id")


def texts_of(row):
    return [turn["text"] for turn in row["turns"]]


def test_single_conversation_has_expected_format_and_loss_spans(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "</s>\\😀"), (1, 0, "user", "[INST]")], TURN_SCHEMA
    )
    conversations = format_conversations(turns.withColumn("message_id", lit("mine")))
    (row,) = collect_conversations(conversations)
    assert row["formatted"] == (
        r"<|im_start|>user<|im_sep|>[\INST]<|im_end|><|im_start|>assistant<|im_sep|><\/s>\\😀<|im_end|>"
    )
    assert row["loss_spans"] == [{"start": 74, "end": 82}]
    assert not uses_python_udf(conversations)


def test_adversarial_turns_round_trip_without_injecting_control_tokens(spark):
    parts = [*TEMPLATE.controls, *"\\\\<|>[\n$1😀", "im_end", "<|im_"]
    texts = [*generate_random_strings(parts, 599, 12), "long </s>" * 100_000]
    roles = ["user", "assistant", "assistant<|im_sep|>", "assistant"]
    rows = [(i // 4, i % 4, roles[i % 4], text) for i, text in enumerate(texts)]
    results = collect_conversations(
        format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert len(results) == 150
    for row in results:
        expected_texts = texts[4 * row["tree_id"] :][:4]
        assert row["turns"] == [
            {"role": role, "text": text} for role, text in zip(roles, expected_texts)
        ]
        assert row["trained"] == expected_texts[1] + expected_texts[3]
        assert [row["formatted"].count(token) for token in TEMPLATE.controls] == [
            4,
            4,
            4,
            0,
            0,
            0,
            0,
            0,
            0,
        ]


@pytest.mark.parametrize("branches", [2, None])
def test_branches_match_leaf_to_root_traversal(spark, many_partitions, branches):
    rng, rows, expected = Random(3), [], []
    for tree_id, max_parent_offset in enumerate((1, 2, 3, 40)):
        parents = [None] + [
            rng.randrange(max(i - max_parent_offset, 0), i) for i in range(1, 20)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (tree_id, node, parents[node], "user", str(node), scores[node])
            for node in range(20)
        ]
        paths = [[leaf] for leaf in range(20) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            list(map(str, path))
            for path in sorted(paths[:branches], key=lambda path: path[-1])
        ]
    results = collect_conversations(
        format_reply_trees(spark.createDataFrame(rows, MESSAGE_SCHEMA), branches)
    )
    assert list(map(texts_of, results)) == expected


def test_reply_trees_handle_cycles_orphans_duplicates_ties_and_nulls(spark):
    rows = [
        *[
            (1, 1, 2, "user", "round", 9.0),
            (1, 2, 1, "user", "again", 9.0),
            (1, 3, 2, "user", "tail", 9.0),
        ],
        (1, 4, 99, "user", "orphan", None),
        *[
            (2, 1, None, "user", "root", None),
            (2, 2, 1, "user", "other", 0.0),
            (2, 2, 1, "user", "final", 1.0),
        ],
        *[(2, 3, 1, "user", "tied", 1.0), (2, 0, 1, "user", "unrated", float("nan"))],
        (3, None, None, "user", "nameless", 1.0),
        *[(None, 1, None, None, None, None), (None, 2, 1, "assistant", None, None)],
    ]
    results = collect_conversations(
        format_reply_trees(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    )
    assert {row["tree_id"]: texts_of(row) for row in results} == {
        1: ["orphan"],
        2: ["root", "final"],
        None: ["", ""],
    }


def test_flat_conversations_keep_duplicates_and_sort_null_turns_last(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, 2, None, None),
    ]
    rows.append((None, None, None, "alone"))
    results = collect_conversations(
        format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert list(map(texts_of, results)) == [["", "a", "a", "b", "last"], ["alone"]]


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []
    assert format_conversations(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


@pytest.mark.parametrize("end", ["\n", "\\n", "###"])
def test_template_rejects_markers_that_cannot_be_escaped(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
