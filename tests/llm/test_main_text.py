"""Tests for article extraction across page layouts. All pages, ads and comments are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from firmatlas.llm.main_text import extract_main_text, extract_page_text
from firmatlas.llm.queries import page_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    get_executed_plan,
    generate_text,
    query,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def generate_sentences(seed: int, count: int) -> str:
    return " ".join(
        f"{generate_text(100 * seed + i, 6)}, {generate_text(-100 * seed - i, 7)}."
        for i in range(count)
    )


LINES = [
    "The headline",
    generate_sentences(1, 4),
    "Short.",
    "A subheading",
    "one",
    "two",
    generate_sentences(2, 6),
    generate_sentences(3, 3),
]
BODY = "<p>{1}</p><p>{2}</p><h2>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p><p>{7}</p>".format(
    *LINES
)
PARTS = {
    "title": f"<h1>{LINES[0]}</h1>",
    "body": BODY,
    "menu": "<ul>"
    + "".join(
        f'<li><a href="/{n}">{generate_sentences(n, 1)}</a></li>' for n in range(12)
    )
    + "</ul>",
    "notice": f"<p>{generate_sentences(7, 2)}</p>",
    "thread": "".join(
        f"<div class=q><div class=u>user {n}</div><p>{generate_sentences(n, 3)}</p></div>"
        for n in range(20, 50)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1>{notice}</header><nav>{menu}</nav><main><article><header>{title}<p>By me</p>
        </header>{body}<aside>{notice}</aside><form>{notice}<input></form><footer>{notice}</footer></article>
        <section id="comments"><h2>Replies</h2><article>{body}</article></section></main><footer>{notice}</footer>""",
    "named": """<div id="siteHeader"><h1>Site</h1></div><div class="cookie-bar">{notice}</div>
        <div class="page with-sidebar"><div class="story">{title}<div class="text">{body}<div class="ad">{notice}</div>
        </div></div><div class="sidebar">{body}</div></div><div class="comments">{thread}</div>""",
    "meaningless names": """<div class=a>{menu}</div><div class=b>{notice}</div><div class=c><div class=d>{title}{body}
        </div><div class=e><h3>More</h3>{menu}{notice}</div></div>
        <div class=f>{thread}</div><div class=g>{notice}</div>""",
    "no names": "<div>{menu}</div><div>{notice}</div><div>{title}{body}</div><div>{thread}</div><div>{notice}</div>",
    "headline apart": "<div class=a>{menu}</div><div class=b>{title}<div class=c>{body}</div><div class=d>{thread}",
    "table": "<table><tr><td colspan=2>{notice}<tr><td>{menu}<td>{title}{body}<tr><td>{notice}</table>",
    "all in a form": "<form><div class=a>{menu}</div><div class=b>{title}{body}</div><div>{notice}</div></form>",
    "bare": "<div>{menu}</div>{title}{body}<div>{notice}</div>",
    "links within": """<article>{title}<div class=y>Cheap made-up pills, <a href=x>buy now</a></div>{body}
        <div class=z><h3>Read on</h3>{menu}</div></article>""",
    "misleading wrapper": """<div class="fixed-header sidebar-left"><div class=content><h2>The headline</h2>{body}</div>
        <div class=sidebar>{notice}</div></div>""",
    "articles as comments": """<div class=a><h2>The headline</h2>{body}</div>
        <div class=comments><article><div class=content>{body}{body}</div></article></div>""",
    "nested replies": "<article>{title}{body}<div><article>{notice}</article><article>{notice}</article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{layout.format(**PARTS)}</body></html>"
    assert extract_page_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t b&nbsp; <b>c</b>d <a href=x>e</a> fgh </p>", "a b cd e fgh"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy &unknown;",
            "<p> &amp; é😀 © &unknown;",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd"),
        ("<p>a<script>b = '</p><p>c'</script>d<style>e{}</style><!-- <p>f -->g", "adg"),
        ("<p><b>a<br><p>b</b>c<br>d</p>e", "a\nbc\nd\ne"),
        ("<b><p>a</b>b</p></i></div><h2>c</h3><p>d", "ab\nc\nd"),
        (
            "<p>a<span hidden>b</span><button><div>c</div></button>d<p style='DISPLAY: none'>e<p>f",
            "ad\nf",
        ),
        ("<p>a<![if x]>b<![odd]>c", "abc"),
        ("\ufeffplain words, 1 < 2", "plain words, 1 < 2"),
        (
            "<article><h1>Hi</h1><p>ok</p></article><div>{notice}</div>".format(
                **PARTS
            ),
            "Hi\nok",
        ),
        (
            "<nav>{menu}</nav><div>{menu}</div><footer>{notice}</footer>".format(
                **PARTS
            ),
            "",
        ),
        (
            "<div class=a><p>one, two.<p>3</div><div class=b><p>one, two.<p>4</div>",
            "one, two.\n3\none, two.\n4",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_small_pages_match_expected_text(page, text):
    assert extract_page_text(page) == text


def test_preserves_sections_tables_and_wrapped_paragraphs():
    long_text = generate_sentences(1, 9)
    table = "<div class=w><table><tr><th>k<td>1</table></div>"
    sectioned_page = f"<div class=a><h1>T</h1><section><p>{long_text}</p>{table}</section><section><h2>S</h2><p>x</section></div>"
    assert extract_page_text(sectioned_page).split("\n") == [
        "T",
        long_text,
        "k",
        "1",
        "S",
        "x",
    ]
    wrapped_page = f"<div class=a><h2>T</h2><div><p>{long_text}</p></div><div><p>x</p></div></div><div class=b>{generate_sentences(2, 1)}"
    assert extract_page_text(wrapped_page).split("\n") == ["T", long_text, "x"]


def test_punctuation_breaks_tie_between_equal_length_texts():
    text = generate_sentences(1, 12)
    keywords = re.sub("[.,]", "s", text)
    assert (
        extract_page_text(
            f"<div class=a><p>{keywords}<p>b</div><div class=b><p>{text}<p>c</div>"
        )
        == f"{text}\nc"
    )


_TAGS = "p li td a div h1 article nav script svg table form header br".split()
_HTML_FRAGMENTS = [*'<>&"=/ \n\x00', "<!--", "<![", "<a href", "w.", "&#"]
_HTML_FRAGMENTS += [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")]


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_arbitrary_markup_produces_whitespace_normalized_lines(page):
    text = extract_page_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows_long_pages_and_empty_input(spark):
    lines = [f"line {i}." for i in range(100_000)]
    pages = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", "<p>😀 twice", "😀 twice"),
        (3, "u", "<p>😀 twice", "😀 twice"),
        (4, "u", "<p>".join(["", *lines]), "\n".join(lines)),
        (5, "u", "<div><i>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        (None, "u", "<p>no id", None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([page[:3] for page in pages], PAGES_SCHEMA)
    )
    actual_df = extract_main_text(
        pages_df.withColumns({"text": lit("mine"), "n_chars": lit(-1)})
    )
    assert_same_rows(
        actual_df,
        [(page_id, url, text, len(text)) for page_id, url, _, text in pages[:-1]],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS page_id, 'u' AS url, string(X'61FF62') AS html"
    )
    assert extract_main_text(invalid_utf8_df).first().text == "a\ufffdb"


def test_extracts_sample_articles_without_shuffle(spark, large):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    actual_df = page_texts(spark, large)
    pages = query(large, "pages", "SELECT page_id, url, html FROM pages")
    assert_same_rows(
        actual_df,
        [
            (
                page_id,
                url,
                extract_expected_text(page),
                len(extract_expected_text(page)),
            )
            for page_id, url, page in pages
        ],
    )
    assert "Exchange" not in get_executed_plan(actual_df)
