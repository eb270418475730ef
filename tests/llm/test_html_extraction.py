"""Tests for main-text extraction using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm import queries
from loadloom.llm.html_extraction import extract_main_text, extract_host, vote_on_paths
from loadloom.llm.html_page import Page
from loadloom.operators.skew import lookup_side
from tests.llm.support import (
    collect_ordered_by_id,
    load_dataset_rows,
    generate_prose,
    create_df,
)
from tests.support import data_dir, get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <b> </b> <h1> <br/> </html> x <".split()


def extract_single_page_text(source: str) -> str:
    page = Page(source)
    return page.text_at(page.best_container().path)


def line(seed: int, n_words: int) -> str:
    return " ".join(generate_prose(seed, n_words).split())


def build_unlabelled_page(page_id: int, article: str, sidebar: str) -> str:
    columns = f'<div class="col-8 item-{1000 + page_id}"><p>{article}</p></div><div class="col-4"><p>{sidebar}</p></div>'
    return f'<div class="a">{columns}</div>'


def count_wrong_texts(spark, sources: list[str], expected: list[str]) -> int:
    pages_df = create_df(
        spark,
        [(page_id, "http://h/", source) for page_id, source in enumerate(sources)],
        PAGE_SCHEMA,
    )
    actual = collect_ordered_by_id(extract_main_text(pages_df), "text", "page_id")
    return sum(text != article for text, article in zip(actual, expected, strict=True))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("just  words", "just words"),
        ("<p>a <b>b</b>c\n\t d</p><p> </p><ul><li>e<li>f</ul>", "a bc d\ne\nf"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F642; a&nbsp;b &bogus; 1 < 2</p>",
            "<b> &amp; é🙂 a b &bogus; 1 < 2",
        ),
        (
            '<script>if (a<b) "</p>"</script><style>p{}</style><!-- <p>no</p> --><P title="a>b">yes</P>',
            "yes",
        ),
        (
            "<article><h1>T</h1><p><b>open<br><p>next</article><footer>f",
            "T\nopen\nnext",
        ),
        (
            "<article><header><h1>T</h1></header><section><p>a</p></section><section>long</section>",
            "T\na\nlong",
        ),
        (
            '<article><p><a href="/x">a whole link</a></p><p hidden>no</p></article>',
            "a whole link",
        ),
        ("<table><tr><td><a>a</a><a>b</a><a>c</a><td><p>story</p></table>", "story"),
        ('<form id="all"><h1>T</h1><p>wrapped story</p></form>', "T\nwrapped story"),
        (
            '<div class="has-sidebar"><p>story</p><div class="leftSidebar">a longer side note</div></div>',
            "story",
        ),
        (
            "<div><h1>T</h1><div><p>the story itself</p></div></div><div>other</div>",
            "T\nthe story itself",
        ),
        (
            "<article><header><h1>T</h1>by me</header><p>a</p><article>a long comment</article></article>",
            "T\na",
        ),
        ('<p>one<br>two</p><p class="ad">buy<br>now</p>', "one\ntwo"),
        (
            '<article class="comments-open"><h1>T</h1><p>a</p></article><footer>more than that</footer>',
            "T\na",
        ),
        (
            '<div><div class="post-header"><h1>T</h1></div><p>story</p></div><div class="header">x</div>',
            "T\nstory",
        ),
        ("<nav>menu</nav><footer>legal</footer>", ""),
        ("</div></p><p>cut off<a href='", "cut off"),
        (f"<p>&#{'9' * 5000};</p>", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(source, text):
    assert extract_single_page_text(source) == text


def test_removes_boilerplate_inside_and_outside_article():
    noise = line(0, 200)
    boilerplate = (
        f'<nav>{noise}</nav><aside>{noise}</aside><div class="ad">{noise}</div><form><p>{noise}</p></form>'
        f'<div id="cookie-notice">{noise}</div><div role="navigation">{noise}</div><footer>{noise}</footer>'
        f'<section class="comments"><article><p>{noise}</p></article></section>'
    )
    assert (
        extract_single_page_text(
            f"<header>{noise}</header>{boilerplate}<article><p>one</p>{boilerplate}<p>two</p></article>"
        )
        == "one\ntwo"
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<p><i>", "<a x='", "<!--", "<", "<li><ul>", "</b>", "<p a=", "&"],
)
def test_pathological_nesting_takes_linear_time(opening):
    assert (
        extract_single_page_text(f"<article>story</article><aside>{opening * 30_000}")
        == "story"
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_single_page_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://u:p@Example.org:80/a?b",
        "//example.org",
        "http://[::1]:8/",
        "no host",
        None,
    ]
    hosts_df = create_df(spark, enumerate(urls), "page_id long, url string").withColumn(
        "host", extract_host("url")
    )
    assert collect_ordered_by_id(hosts_df, "host", "page_id") == [
        "example.org",
        "example.org",
        "[::1]",
        None,
        None,
    ]


def test_host_path_voting_recovers_short_articles_despite_duplicate_sidebars(spark):
    sidebar = line(99, 80)
    articles = (
        [line(i, 400) for i in range(3)] + [f"brief {i}" for i in range(9)] + [""]
    )
    sources = [
        build_unlabelled_page(page_id, article, sidebar)
        for page_id, article in enumerate(articles)
    ]
    assert extract_single_page_text(sources[5]) == sidebar
    rows = [
        (page_id, f"http://a.example/{page_id}", source)
        for page_id, source in enumerate(sources)
    ]
    rows += [
        (20 + i, "http://b.example/", build_unlabelled_page(i, "box", line(i, 90)))
        for i in range(2)
    ]
    rows += [(30, "http://a.example/other", "<main><p>another template</p></main>")]
    pages_df = create_df(spark, rows, PAGE_SCHEMA)

    content_paths_df = vote_on_paths(pages_df)
    assert collect_ordered_by_id(content_paths_df, "readable_path", "host") == [
        "div.a>div.col-8.item-*",
        "div.a>div.col-4",
    ]
    extracted_df = extract_main_text(pages_df, content_paths_df)
    assert collect_ordered_by_id(extracted_df, "text", "page_id") == [
        *articles,
        line(0, 90),
        line(1, 90),
        "another template",
    ]
    assert "Exchange hashpartitioning" not in get_physical_plan(extracted_df)


def test_selects_content_path_per_template_and_removes_repeated_blocks(spark):
    articles = [[line(i, 50), line(i + 50, 50)] for i in range(12)]
    plain_pages = [f"<p>{first}</p><p>{second}</p>" for first, second in articles[:8]]
    boilerplate_pages = [
        f'<div class="k">Top</div><div class="m"><p>{first}</p><p class="q">Buy now</p><p class="r">{second}</p></div>'
        for first, second in articles[8:]
    ]
    pages_df = create_df(
        spark,
        [
            (page_id, "http://h/", source)
            for page_id, source in enumerate(plain_pages + boilerplate_pages)
        ],
        PAGE_SCHEMA,
    )
    assert collect_ordered_by_id(
        extract_main_text(pages_df), "text", "page_id"
    ) == list(map("\n".join, articles))


@pytest.mark.parametrize("broadcast_rows", [1_000, 1])
def test_keeps_content_paths_for_all_host_templates(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(
        "loadloom.llm.html_extraction.lookup_side",
        lambda df: lookup_side(df, broadcast_rows),
    )
    articles = [
        text
        for i in range(40)
        for text in (line(2 * i, 400), line(2 * i + 1, 400), f"brief {i}")
    ]
    sources = [
        f'<div class="category-{page_id // 3}">{build_unlabelled_page(page_id, article, line(99, 80))}</div>'
        for page_id, article in enumerate(articles)
    ]
    assert count_wrong_texts(spark, sources, articles) == 0


def test_preserves_text_when_body_is_duplicated_under_many_titles(spark):
    bodies = [line(i, 60) for i in range(100)] + [line(100, 60)] * 300
    sources = [
        f'<article><h1>T{i}</h1><div class="body">{body}</div></article>'
        for i, body in enumerate(bodies)
    ]
    assert (
        count_wrong_texts(
            spark, sources, [f"T{i}\n{body}" for i, body in enumerate(bodies)]
        )
        == 0
    )


def test_removes_block_only_where_its_text_is_duplicated(spark):
    bodies = [line(i, 400) for i in range(12)] + [line(12, 20), line(13, 20)]
    notes = ["Own note"] + ["Buy now"] * 12 + ["Other note"]
    sources = [
        build_unlabelled_page(page_id, f'{body}<p class="q">{note}', line(99, 80))
        for page_id, (body, note) in enumerate(zip(bodies, notes))
    ]
    expected = [
        body if note == "Buy now" else f"{body}\n{note}"
        for body, note in zip(bodies, notes)
    ]
    assert count_wrong_texts(spark, sources, expected) == 0


def test_boilerplate_removal_preserves_same_class_block_in_other_container():
    first_container = f'<div><p>{line(0, 200)}</p><p class="q">Buy now</p></div>'
    second_container = f'<div><p>{line(1, 150)}</p><p class="q">Own note</p></div>'
    page = Page(f'<div class="m">{first_container}{second_container}</div>')
    boilerplate_paths = {path for _, path, text in page.boxes() if text == "Buy now"}
    assert boilerplate_paths and "Own note" in page.text_at(
        page.best_container().path, boilerplate_paths
    )


def test_preserves_small_blocks_shared_by_near_duplicates(spark):
    retitled = [[f"T{i}", line(0, 10), line(1, 200)] for i in range(8)]
    edited = [
        ["T", *(line(10 + part, 20) for part in range(8)), line(20 + i, 60)]
        for i in range(8)
    ]
    sources = [
        f"<article><h1>{title}</h1>"
        + "".join(f'<p class="part-{i}">{part}</p>' for i, part in enumerate(parts))
        for title, *parts in retitled + edited
    ]
    assert (
        count_wrong_texts(spark, sources, list(map("\n".join, retitled + edited))) == 0
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = line(1, 200_000)
    rows = [
        (0, None, "<p>a</p>"),
        (1, "http://h/", None),
        (2, "", ""),
        (3, "http://h/", f"<p>{long_text}"),
    ]
    rows += [(4, "http://h/", "<p>b</p>")] * 2 + [(None, None, None)]
    pages_df = create_df(spark, rows, PAGE_SCHEMA).withColumns(
        dict.fromkeys(("text", "host", "paths", "row"), F.lit(7))
    )
    extracted_df = extract_main_text(pages_df)
    assert collect_ordered_by_id(extracted_df, "text", "page_id") == [
        "a",
        "",
        "",
        long_text,
        "b",
        "b",
        "",
    ]
    assert set(collect_ordered_by_id(extracted_df, "paths", "page_id")) == {7}
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_dataset(spark):
    def extract_expected_text(source):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        extract_expected_text(page["html"]) for page in load_dataset_rows("pages")
    ]
    actual = (
        queries.html_main_text(spark, data_dir("sf0.01")).toArrow().sort_by("page_id")
    )
    assert actual["text"].to_pylist() == expected
    assert actual["n_chars"].to_pylist() == list(map(len, expected))
