"""Tests for document quality rules and host-level blocking."""

import pytest
from pyspark.sql.functions import col

from ladderlake.llm.quality import (
    drop_poor_documents,
    host_failure_rates,
    judge_documents,
    text_metrics,
)
from ladderlake.llm.queries import document_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    generate_random_strings,
    generate_text,
    uses_python_udf,
)


def test_text_metrics_match_reference_sql(spark, tmp_path, sample_documents):
    texts = [row["text"] for row in sample_documents] + EDGE_CASE_TEXTS
    texts += generate_random_strings(
        ["a ", "b ", "c\n", "A\r\n", "#é ", "\n"], 200, 90
    ) + ["to and fro " * 100_000]
    df = documents(spark, texts, source=["web"] * len(texts))
    df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = run_corpus_sql("document_measures", documents=df.toArrow())
    assert (
        collect_sorted(document_quality(spark, str(tmp_path)).select(*expected[0]))
        == expected
    )


def test_text_metrics_match_expected_values(spark):
    metrics_df = documents(spark, ["a b c\n \nx#\na b c\n \né é é é"]).select(
        text_metrics(col("text"))
    )
    assert tuple(metrics_df.first()[0]) == (11, 12, 1, 1, 10, 4)
    assert not uses_python_udf(metrics_df)


def test_rule_thresholds_with_nulls_duplicates_and_column_name_collisions(spark):
    cases = [
        (generate_text(1, 50), []),
        (generate_text(1, 50), []),
        (generate_text(1, 49), ["too_short"]),
        (None, ["too_short"]),
        (f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}", []),
        (
            f"{generate_text(2, 15)} {generate_text(3, 29)} {generate_text(2, 15)}",
            ["repeated_words"],
        ),
        (generate_text(4, 50) + "#" * 10, []),
        (generate_text(4, 50) + "#" * 11, ["symbols"]),
        (generate_text(5) + "\nmore" * 3, []),
        (generate_text(5) + "\nmore" * 4, ["duplicate_lines"]),
        (generate_text(6, 50) + "z" * 351, ["word_length"]),
    ]
    colliding_columns = {
        name: ["mine"] * len(cases) for name in ("KEPT", "host", "input", "measures")
    }
    df = documents(
        spark,
        [text for text, _ in cases],
        source=[None] * len(cases),
        **colliding_columns,
    )
    rows = collect_sorted(judge_documents(df))
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        (rules, not rules) for _, rules in cases
    ]
    assert {(row["host"], row["input"], row["host_blocked"]) for row in rows} == {
        ("mine", "mine", False)
    }
    assert "KEPT" not in rows[0]


def test_blocks_low_quality_host_unless_sample_is_small(spark, many_partitions):
    hosts = {
        "farm": (2, 98),
        "tiny": (1, 3),
        "hot": (270, 30),
        "blog": (40, 2),
        "news": (60, 9),
        None: (1, 50),
    }
    rows = [
        (host, text)
        for host, (n_passed, n_failed) in hosts.items()
        for text in [generate_text(0)] * n_passed + ["buy"] * n_failed
    ]
    df = documents(spark, [text for _, text in rows], source=[host for host, _ in rows])
    filtered_df = drop_poor_documents(df)
    assert filtered_df.columns == df.columns
    counts = dict(filtered_df.groupBy("source").count().collect())
    assert counts == {"tiny": 1, "hot": 270, "blog": 40, "news": 60, None: 1}


def test_host_failure_rates_shrink_toward_prior(spark):
    rows = [
        (host, ["symbols"] * (n < n_failed))
        for host, n_failed in (("a", 2), ("b", 6))
        for n in range(10)
    ]
    rates_df = host_failure_rates(
        spark.createDataFrame(rows, "host string, failed_rules array<string>")
    )
    # The overall failure rate is 0.4 and the within-host correlation is (0.8 - 0.24) / (0.24 * 9) = 7/27,
    # giving a prior weight of 20/7.
    expected = [(n_failed + 0.4 * 20 / 7) / (10 + 20 / 7) for n_failed in (2, 2, 6, 6)]
    assert [
        row["shrunk_rate"] for row in collect_sorted(rates_df, "host", "rule")
    ] == pytest.approx(expected)


def test_host_with_average_failure_rate_is_not_blocked(spark):
    df = documents(spark, [generate_text(0), *["buy"] * 199], source=["only"] * 200)
    assert [row["doc_id"] for row in collect_sorted(drop_poor_documents(df))] == [0]


def test_empty_input_returns_no_rows(spark):
    assert judge_documents(documents(spark, [], source=[])).count() == 0
