"""Tests for wrapper inference and article extraction. All pages are synthetic."""

import re
from functools import reduce
from html import unescape
from random import Random

import pytest

from ladderlake.llm.articles import extract_article_text, content_digest
from ladderlake.llm.extraction import extract_main_text, infer_wrappers
from ladderlake.llm.markup import TEXT, read_page
from ladderlake.llm.queries import page_texts
from ladderlake.llm.wrappers import Term
from tests.llm.corpora import (
    documents,
    collect_sorted,
    generate_random_strings,
    generate_text,
)

# One layout uses semantic tags, one uses descriptive classes and IDs, and the rest have only structural cues.
LAYOUTS = {
    "tags": """<!doctype html><html><head><title>{title}</title></head><body><header><h1>The Site</h1>
        <nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}<aside>{advert}</aside>
        <form><label>Mail <input></label></form></article><section id="comments">{comments}</section></main>
        <dialog>We use cookies.</dialog><footer>{advert}</footer>""",
    "names": """<form id="page"><div class="wrap has-sidebar"><div id="header">The Site</div>
        <div class="topMenu">{menu}</div><div class="post post-{number}"><h1>{title}</h1><div class="entry">{body}
        <div class="ad-slot">{advert}</div></div></div><div class="sidebar"><p>{advert}</p></div>
        <div class="comment-list">{comments}</div></div></form>""",
    "bare": """<div class="k"><div class="q">The Site, where all is told</div><div class="m">{menu}</div>
        <div class="w"><div class="t"><h1>{title}</h1></div><div class="b">{body}<div class="s">Tell a friend</div>
        </div></div><div class="c">{comments}</div><div class="z"><p>{advert}</p></div>
        <div>All rights kept</div></div>""",
    "cells": """<table><tr><td>The Site<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{lines}<td><p>{advert}
        <tr><td>{comments}</table>""",
    "boxes": """<div><div><ul>{menu}</ul></div><div>{advert}</div><div><h1>{title}</h1>{body}
        <div><h3>{number} remarks</h3>{comments}</div></div><div><p>{advert}</p></div></div>""",
    "untitled": """<div class="a">{menu}</div><div class="b"><div class="c"><div>{title}</div>{boxes}</div>
        <div class="d">{advert}</div></div><div class="e">{comments}</div>""",
}


def page(layout, page_id):
    """Return a generated page's HTML and its expected article text."""
    blocks = [
        generate_text(f"{page_id}.{i}", 4 + 36 * bool(i))
        for i in range(2 + page_id % 4)
    ]
    html = LAYOUTS[layout].format(
        number=page_id,
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        boxes="".join(f"<div>{block}</div>" for block in blocks[1:]),
        lines="<br> <br/>".join(blocks[1:]),
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_text(page_id, 30).split()
        ),
        advert=generate_text(-page_id, 12),
        comments="".join(
            f'<div class="r">{i}<p>{generate_text(i + page_id, 25)}</div>'
            for i in range(page_id % 9)
        ),
    )
    return html, "\n\n".join(blocks)


def infer_wrapper(*pages):
    wrapper = Term()
    for root in map(read_page, pages):
        wrapper.learn(root, content_digest(root))
    return wrapper


def test_mismatches_generalize_to_optionals_repetitions_and_slots():
    wrapper = infer_wrapper(
        "<div>Menu</div><h1>A</h1><ul><li>a</ul>",
        "<div>Menu</div><h1>B</h1><pre>new</pre><ul><li>b<li>c</ul>",
        "<div>Menu</div><h1>C</h1><ul><li>d</ul><h2>e</h2><p>f<h2>g</h2><p>h",
    )
    assert wrapper.expression() == (
        "<div:text>#fixed</div:text><h1>#slot</h1>(<pre>#slot</pre>)?<ul>(<li>#slot</li>)+</ul>"
        "((<h2>#slot</h2>)?(<p>#slot</p>)?)+"
    )
    assert Term.from_json(wrapper.to_json()) == wrapper


@pytest.mark.parametrize("seed", range(30))
def test_wrapper_matches_all_training_pages(seed):
    def serialize(element):
        inner = "".join(map(serialize, element.children))
        return (
            "#"
            if element.tag == TEXT
            else f"<{element.label}>{inner}</{element.label}>"
        )

    pages = generate_random_strings(
        ["<p>x", "<h1>y</h1>", "<h2></h2>", "<ul><li>z</ul>", "<div>", "</div>", "w"],
        6,
        7,
        seed,
    )
    merged = reduce(Term.merge, [infer_wrapper(*pages[i::3]) for i in range(3)])
    for wrapper in (infer_wrapper(*pages), merged):
        pattern = re.sub("#[a-z]+", "#", wrapper.expression())
        assert all(
            re.fullmatch(f"<>{pattern}</>", serialize(read_page(html)))
            for html in pages
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_extracts_all_layouts_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    cases = [
        (f"http://{layout}.example/{page_id}", *page(layout, page_id))
        for layout in LAYOUTS
        for page_id in range(20)
    ]
    Random(1).shuffle(cases)
    urls, pages, articles = zip(*cases)
    rows = collect_sorted(
        extract_main_text(
            documents(spark, urls, partitions, url=urls, html=pages, wrapper=urls)
        )
    )
    assert [(row["text"], row["wrapper"]) for row in rows] == list(zip(articles, urls))


def test_unmarked_boilerplate_is_removed_only_with_a_wrapper(spark):
    training_pages = [page("bare", page_id)[0] for page_id in range(6)]
    wrappers = infer_wrappers(
        documents(spark, training_pages, url=["http://bare.example/"] * 6), html="text"
    )
    html, article = page("bare", 7)
    df = documents(
        spark, [html] * 2, url=["http://BARE.example/7", "http://other.example/7"]
    )
    with_wrapper, without_wrapper = (
        row["text"]
        for row in collect_sorted(extract_main_text(df, wrappers, html="text"))
    )
    assert (with_wrapper, without_wrapper) == (article, article + "\n\nTell a friend")


def make_random_class_divs(seed, count, inner_html=""):
    return "".join(
        f'<div class="x{word}">{inner_html}</div>'
        for word in generate_text(seed, count).split()
    )


def run_extraction(spark, pages_by_host, partitions=3):
    """Extract the main text of each page and return the texts grouped by host."""
    urls, pages = zip(
        *[
            (f"http://{host}.example/", html)
            for host in pages_by_host
            for html in pages_by_host[host]
        ]
    )
    rows = iter(
        collect_sorted(
            extract_main_text(documents(spark, urls, partitions, url=urls, html=pages))
        )
    )
    return {
        host: [next(rows)["text"] for _ in pages_by_host[host]]
        for host in pages_by_host
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_high_cardinality_class_names_do_not_affect_extraction(
    spark, many_partitions, partitions
):
    pages, articles = zip(*[page("bare", page_id) for page_id in range(100)])
    boilerplate = '<div class="s">Tell a friend</div>'
    pages_by_host = {
        "beside": [make_random_class_divs(html, 1, "Hello") + html for html in pages],
        "around": [make_random_class_divs(html, 1, html) for html in pages],
        "notices": [
            html.replace(boilerplate, make_random_class_divs(html, 1, "Tell a friend"))
            for html in pages
        ],
        "odd": [*pages, make_random_class_divs("odd", 65, "Odd")],
        "wide": [
            html.replace(
                boilerplate, make_random_class_divs("wide", 70, "Tell a friend")
            )
            for html in pages
        ],
        "pairs": [
            make_random_class_divs(i // 2, 2) + html for i, html in enumerate(pages)
        ],
    }
    texts = run_extraction(spark, pages_by_host, partitions)
    assert [host for host in pages_by_host if texts[host][:100] != list(articles)] == []


def test_unique_class_names_share_a_wildcard_term_despite_duplicate_pages(spark):
    pages = [
        f"<div class=k>Site</div>{make_random_class_divs(page_id, 2, page_id)}"
        for page_id in range(100)
    ] * 3
    (row,) = infer_wrappers(
        documents(spark, pages, url=["s://a/"] * 300), html="text"
    ).collect()
    assert (
        Term.from_json(row.wrapper).expression()
        == "<div.k>#fixed</div.k>(<*div>#slot</*div>)+"
    )


def test_divs_with_unique_class_names_are_not_classified_as_comments(spark):
    cases = [(page_id, generate_text(page_id, 3)) for page_id in range(100)]
    pages = [
        f"<article><h1>{page_id}</h1><p>{text}<p>{text}{make_random_class_divs(page_id, 2, f'{text}<p>{text}')}</article>"
        for page_id, text in cases
    ]
    articles = ["\n\n".join([str(page_id), *[text] * 6]) for page_id, text in cases]
    assert run_extraction(spark, {"many": pages, "one": pages[:1]}) == {
        "many": articles,
        "one": articles[:1],
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  words", "just words"),
        (
            "<p>a<b>b</b> &amp;amp; &lt;i&gt;&nbsp;&#x1F600;\n c<br>d<p>1 < 2",
            "ab &amp; <i> 😀 c d\n\n1 < 2",
        ),
        (
            '<P title="a>b">x<script>s="</p>"</script><!-- <p>no -->y<STYLE>p{}</STYLE>',
            "xy",
        ),
        (
            "<p>see <span class=ad>buy <span>it</span></span><a href=/>this</a><button>Go</button>",
            "see this",
        ),
        (
            "<article><p>a</p><noscript><p>b</p></noscript><p hidden>c</p>d</article>e",
            "a\n\nd",
        ),
        (
            "<article><h2 id=menu>a</h2><table><tr><td>b<td>c</table><ul><li><a href=/>d</a></ul>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<div><section><h2>a</h2><p>b</section><section><p>c d e f g h</section></div>",
            "a\n\nb\n\nc d e f g h",
        ),
        ("<nav>a</nav><footer>b</footer>", ""),
        ("<p>a<!-->b<!--->c<!-- x --!>d", "abcd"),
        ("<p>a<script>x</scripts>y</script type=z>b<style>p{}</style/>c", "abc"),
        ("<p>a</br>b", "a b"),
        (
            '<p>a<noembed>x</noembed><datalist><option>y</datalist></p><p style="DISPLAY:\tNone">z',
            "a",
        ),
        ("<p>a</div></span><p>b<script>never closed", "a\n\nb"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep"),
        pytest.param(
            "<p>ab" * 50_000 + "<a " * 50_000, "\n\n".join(["ab"] * 50_000), id="long"
        ),
    ],
)
def test_extracts_single_page_without_a_wrapper(html, text):
    assert extract_article_text(read_page(html), None) == text


@pytest.mark.parametrize(
    ("opening", "depth"), [("<div>", 60), ("<div>", 2000), ("<form><div>", 1000)]
)
@pytest.mark.parametrize(
    "html",
    [
        "<article><header><h1>Title</h1></header><p>Story</article><p>Else",
        "<main><h1>Title</h1><p>Story</main><p>Else",
        "<form><article><h1>Title</h1><p>Story</article></form>",
        "<main><h1>Title</h1><form><main>{deep}<p>Story",
        '<div class="has-sidebar"><h1>Title</h1><p>Story</p><div class="sidebar">Else</div></div>',
        "<article><h1>Title</h1><aside>{deep}Else</aside><form>{deep}Else</form>{deep}<p>Story</article><p>Else",
    ],
)
def test_extracts_article_nested_in_unclosed_tags(opening, depth, html):
    html = opening * depth + html.format(deep="<div>" * depth)
    wrapper = Term.from_json(infer_wrapper(html).merge(infer_wrapper(html)).to_json())
    assert [
        extract_article_text(read_page(html), candidate)
        for candidate in (None, wrapper)
    ] == ["Title\n\nStory"] * 2


@pytest.mark.parametrize("tag", ["div", "article", "main", "header", "blockquote"])
def test_deeply_nested_article_preserves_text_at_every_level(tag):
    words = generate_text(0, 2000).split()
    html = "<article>" + "".join(f"<{tag}><p>{word}" for word in words)
    assert extract_article_text(read_page(html), None).split() == words


def test_handles_nulls_duplicates_and_hosts_without_a_template(spark):
    rows = [
        (None, "<p>lost"),
        ("s://a/", None),
        ("s://a/", ""),
        *[("s://b/", "<div class=x>same</div>")] * 4,
    ]
    rows += [
        ("s://c/", f"<div class=x{word}><p>{word}</div>")
        for word in generate_text(0, 100).split()
    ]
    urls, pages = zip(*rows)
    texts = [
        row["text"]
        for row in collect_sorted(
            extract_main_text(documents(spark, pages, url=urls, html=pages))
        )
    ]
    assert texts == ["lost", "", "", *["same"] * 4, *generate_text(0, 100).split()]
    assert extract_main_text(documents(spark, [], url=[], html=[])).collect() == []


def test_page_texts_matches_reference_on_sample_data(
    spark, larger_sample, sample_pages
):
    def extract_expected_text(html):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("</?br?>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        return "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    texts = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, larger_sample).collect()
    }
    assert texts == {
        row["page_id"]: (text := extract_expected_text(row["html"]), len(text))
        for row in sample_pages
    }
