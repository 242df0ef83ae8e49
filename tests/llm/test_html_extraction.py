"""These tests use synthetic HTML pages, some of which are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dashledger.llm.html_extraction import extract_main_text
from dashledger.llm.queries import page_main_texts
from dashledger.llm.wrappers import extract_articles
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    sample,
    twice,
    add_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>var p = "</p>";</script></head><body>
        <header><h1>The Site</h1><nav>{links}</nav></header><div class="cookieBanner">{noise}</div>
        <main><article><header><h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{noise}</div>
        <footer>{noise}</footer></article><section id="comments">{comments}</section></main>
        <aside><article><p>{noise}</p></article></aside><form><label>Mail</label><input></form>""",
    "unnamed": """<div><div>{links}</div>{optional}</div><div><div><h1>{title}</h1>{paragraphs}
        <p>Thank you for reading The Site.</p><div>{links}</div></div><div><p>{noise}</p>{links}</div></div>
        <div>{comments}</div><div>{legal}</div>""",
    "headline apart": """<div class="x1">{links}</div><div class="q"><h1>{title}</h1></div>
        <div class="z has-comments tag-social">{paragraphs}</div>
        <div class="y">{noise}</div><div class="w">{legal}</div>""",
    "comments beside the text": """<main><header><h1>{title}</h1></header>{paragraphs}
        <div class="t"><h3>{noise}</h3>{comments}</div></main>""",
    "table in a form": """<form><div class="has-sidebar"><table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}
        <td>{noise}<tr><td>{legal}</table></div></form>""",
}
MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div",
    ">",
    "</div>",
    "<a href='",
    "<li>",
    "<td>",
    "<![",
    "<!--",
    "&#",
    "x",
    "<br>",
    "<h1>",
]


def make_sentence(seed, length):
    return " ".join(generate_words(seed, length))


def make_page_and_article(layout, seed):
    blocks = [
        make_sentence(f"title {seed}", 5),
        *(make_sentence(f"{seed}/{n}", 40) for n in range(1 + seed % 4)),
    ]
    comments = (
        f"<div><div>reader {n}</div><p>{make_sentence(f'{seed}:{n}', 30)}</p></div>"
        for n in range(seed % 3)
    )
    page = layout.format(
        title=blocks[0],
        paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links="".join(
            f'<a href="/{word}">{word}</a> ' for word in generate_words(seed, 8)
        ),
        noise=make_sentence(f"noise {seed}", 12),
        comments="".join(comments),
        optional="<div>We are closed on Sundays.</div>" * (seed % 2),
        legal=make_sentence("legal", 400),
    )
    return page, "\n\n".join(blocks)


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(page_main_texts(spark, sample_dir))
    for page in sample(sample_dir, "pages"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        assert actual[page["page_id"]] == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


@pytest.mark.parametrize(
    "names", [*([name] for name in LAYOUTS), list(LAYOUTS)], ids="+".join
)
def test_separates_articles_from_page_template(names):
    htmls, articles = zip(
        *(
            make_page_and_article(LAYOUTS[name], seed)
            for seed in range(12)
            for name in names
        )
    )
    assert extract_articles(htmls, 0.8) == list(articles)


def test_duplicate_articles_are_not_treated_as_template():
    duplicated, unique = (
        make_page_and_article(LAYOUTS["semantic"], seed) for seed in (3, 6)
    )
    assert extract_articles([duplicated[0]] * 20 + [unique[0]], 0.8) == [
        duplicated[1]
    ] * 20 + [unique[1]]


def test_preserves_heading_shared_by_two_articles():
    htmls = [
        f"<article><p>story {n}</p>{'<h2>Summary</h2>' * (n < 2)}</article>"
        for n in range(9)
    ]
    assert extract_articles(htmls, 0.8)[1:3] == ["story 1\n\nSummary", "story 2"]


def test_extracts_all_block_types_from_single_page():
    page = """<nav>Home</nav><article>Lead<h2>A &amp; B&#33;</h2><p>one <b>t</b>wo\n <a href="/">three</a><br>four
        <p>five<ul><li>six<li>seven</ul>
        <table><tr><td>eight<td>nine</table><p hidden>secret</p>ten<br> <br>eleven</article>"""
    blocks = [
        "Lead",
        "A & B!",
        "one two three four",
        "five",
        "six",
        "seven",
        "eight",
        "nine",
        "ten",
        "eleven",
    ]
    assert extract_articles([page], 0.8) == ["\n\n".join(blocks)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_malformed_html_does_not_raise(htmls):
    assert len(extract_articles(htmls, 0.8)) == len(htmls)


def test_handles_edge_cases_duplicates_and_hot_host(spark):
    hot_host_cases = [
        ("https://hot.example/", *make_page_and_article(LAYOUTS["unnamed"], seed))
        for seed in range(200)
    ]
    edge_cases = [
        (None, None, ""),
        ("", "", ""),
        ("not a url", "plain  text", "plain text"),
        ("https://deep.example/", "<div>" * 5000 + "bottom", "bottom"),
        (
            "https://long.example/",
            "<h2>a</h2><div>b</div>" * 20_000,
            "\n\n".join("ab" * 20_000),
        ),
    ]
    pages_df = pages(
        spark,
        [
            (page_id, url, page)
            for page_id, (url, page, _) in enumerate(hot_host_cases + edge_cases)
        ],
    )
    actual = collect_by_id(extract_main_text(twice(pages_df)), repeats=2)
    assert [actual[page_id].text for page_id in range(len(actual))] == [
        text for _, _, text in hot_host_cases + edge_cases
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()
