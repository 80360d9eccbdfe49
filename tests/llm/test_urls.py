"""Tests for URL filtering and for the glob automaton against a regex reference. All hosts are fictitious."""

import posixpath
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ladderlake.llm.globs import GlobAutomaton, escape_glob
from ladderlake.llm.queries import SITE_RULES, url_verdicts
from ladderlake.llm.urls import GlobRule, SiteRule, canonical_url, judge_urls
from tests.llm.corpora import (
    run_corpus_sql,
    documents,
    collect_sorted,
    generate_random_strings,
)

EXPECTED_RULE_MATCHES = {
    "https://example.com/en/1": ("example.com/en/", "block"),
    "HTTP://Blog.EXAMPLE.com/en/": ("example.com/en/", "block"),
    "http://example.com/EN/": ("com/", "allow"),
    "http://a.www.example.com/en/x?y#z": ("www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("com/", "allow"),
    "http://com/": ("com/", "allow"),
    "http://example.com": (None, "allow"),
    "http://example.com?/en/": (None, "allow"),
    "http://example.org?to=a.example.com/en/": (None, "allow"),
    "http://example.org/a.example.com/en/": (None, "allow"),
    "http://example.net:80/es/": (None, "allow"),
    "x://É.example.net/fr/\n": ("net/fr/", "block"),
    "http://casino.example.com/": ("com/", "allow"),
    "http://www.casino-win.example.org/": (None, "block"),
    "http://roads.example.org/": (None, "allow"),
    "http://example.org/a/b.exe?c": (None, "block"),
    "http://example.org/en/login/": (None, "block"),
    "http://guest@casino.example.org/": (None, "block"),
    "http://my.casino.name@example.org/": (None, "allow"),
    "http://example.org/a/b/../..//%4Cogin/": (None, "block"),
    "http://example.org/login/../news": (None, "allow"),
    "http://example.org/SETUP%2eEXE": (None, "block"),
    "http://example.org/" + "a/" * 10_000 + "b.zip": (None, "block"),
    "example.com/en/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def glob_to_regex(glob):
    wildcards = {"*": "[^/?]*", "?": "[^/?]"}
    tokens = re.findall(r"\\.|\*\*+|.", glob)
    return "".join(
        ".*" if t.startswith("**") else wildcards.get(t) or re.escape(t[-1])
        for t in tokens
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_returns_first_matching_glob(seed):
    globs = generate_random_strings([*"aabb/é😀*?", "**", r"\?", r"\*"], 60, 8, seed)
    globs.sort(key=lambda glob: -len(glob.replace("*", "")))
    strings = generate_random_strings("aabb/?*é😀", 400, 8, seed)
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), None)
        for text in strings
    ]
    assert GlobAutomaton(globs).first_match(pa.array(strings)).to_pylist() == expected


def test_automaton_matches_glob_spanning_multiple_bitset_words():
    text = "ab*?\\" * 60
    matches = GlobAutomaton(["x", escape_glob(text)]).first_match(
        pa.array([text, text[1:], text + "a", "x"])
    )
    assert matches.to_pylist() == [1, None, None, 0]


def test_canonical_url_matches_expected_values(spark):
    cases = {
        "HTTPS://a:b@c@Example.ORG.:8080": ".example.org/",
        "s://[::1]:80/%41%7e%2F%zz+%#top": ".[::1]/a~%2f%zz+%",
        "s://%45x.org/%2541/%C3%A9/É😀?Q=%61/../b": ".ex.org/%2541/%c3%a9/É😀?q=a/../b",
        "s://h/a/%2E%2e/.b/...": ".h/.b/...",
        "s://h" + "." * 200_000 + "x/": ".h" + "." * 200_000 + "x/",
        "s://h" + "/a" * 30_000 + "/.." * 29_999: ".h/a/",
        None: "./",
    }
    rows = collect_sorted(
        documents(spark, list(cases)).select(
            "doc_id", canonical_url("text").alias("canonical")
        )
    )
    assert [row["canonical"] for row in rows] == list(cases.values())


def test_dot_segment_resolution_matches_posix_normpath(spark):
    paths = [
        f"/r{segments}/end"
        for segments in generate_random_strings(
            ["/a", "/b", "/", "/.", "/..", "/..", "/.c"], 500, 12
        )
    ]
    df = documents(spark, [f"s://h{path}" for path in paths])
    rows = collect_sorted(df.select("doc_id", canonical_url("text").alias("canonical")))
    assert [row["canonical"] for row in rows] == [
        f".h{posixpath.normpath(path)}" for path in paths
    ]


def test_url_rules_with_duplicates_and_column_name_collisions(spark):
    urls = list(EXPECTED_RULE_MATCHES) * 2
    rows = collect_sorted(
        judge_urls(
            documents(spark, urls, url=urls, Verdict=urls, outcome=urls), SITE_RULES
        )
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == list(
        EXPECTED_RULE_MATCHES.values()
    ) * 2
    assert [row["outcome"] for row in rows] == urls


def test_first_rule_takes_precedence_on_ties(spark):
    site_rules = [SiteRule("block", "b.org"), SiteRule("allow", "org", "/xy")]
    glob_rules = [GlobRule("allow", "*.net**"), GlobRule("block", "*.net/**")]
    df = documents(spark, ["s://b.org/xy", "s://b.net/", "s://b.edu/"])
    rows = collect_sorted(
        judge_urls(df, site_rules, glob_rules, url="text", otherwise="block")
    )
    assert [row["verdict"] for row in rows] == ["block", "allow", "block"]


def test_site_rules_match_reference_sql(spark, tmp_path, sample_pages):
    urls = [row["url"] for row in sample_pages] + list(EXPECTED_RULE_MATCHES)
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = run_corpus_sql("url_site_rules", pages=pages)
    assert (
        collect_sorted(
            url_verdicts(spark, str(tmp_path)).select(*expected[0]), "page_id"
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(documents(spark, [], url=[])).collect() == []
