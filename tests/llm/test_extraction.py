"""Tests for main-text extraction. All pages are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.extraction import extract_main_text, extract_article_text
from clinicmart.llm.queries import page_texts
from tests.llm.corpora import documents, collect_records, add_conflicting_columns
from tests.llm.layouts import ARTICLE_STRUCTURES, MARKUP_STYLES, generate_page

FIRST_PARAGRAPH = "The kettle, which had been on since dawn, finally boiled, and the cook, relieved, poured the tea for all."
SECOND_PARAGRAPH = "Nobody drank it, because the cups, as it turned out, had been lent to a neighbour, who had moved away."
READER_COMMENT = (
    "I disagree, strongly, with all of this, and I will say so, at length, again, and again, until heard. "
    * 3
)
LINKS = "".join(
    f'<li><a href="/{i}">Another story, number {i}, worth reading</a></li>'
    for i in range(9)
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
FRAGMENTS = "< > </ <![ <!-- --> &# ; p li td tr a div form svg script <p> <li> <td> <b> x".split()

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{READER_COMMENT}</footer>",
    "class names": (
        f'<div class="cookieNotice"><p>{READER_COMMENT}</p></div><div id="a">{BODY}</div><div class="side-bar">{READER_COMMENT}'
    ),
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights reserved</div>",
    "longer comments": f'<div class="post">{BODY}</div><section id="comments">{f"<article><p>{READER_COMMENT}</article>" * 9}',
    "unnamed comments": (
        f'<div class="a">{BODY}</div><div class="b">{"<div><p>Well said, I think so too.</p></div>" * 4}'
    ),
    "split by an advert": (
        f'<div class="c"><p>{FIRST_PARAGRAPH}</p></div><div class="ad">{READER_COMMENT}</div><div class="c"><p>{SECOND_PARAGRAPH}</p></div>'
    ),
    "sections": (
        f"<article><section><div><p>{FIRST_PARAGRAPH}</p></div></section><section><div><p>{SECOND_PARAGRAPH}</p></div></section></article>"
    ),
    "furniture inside": (
        f"<article><p>{FIRST_PARAGRAPH}<aside>{READER_COMMENT}</aside><form><p>{READER_COMMENT}</form><p>{SECOND_PARAGRAPH}<ul>{LINKS}</ul></article>"
    ),
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "hidden": f'<div><p>{FIRST_PARAGRAPH}<span hidden>{READER_COMMENT}</span></p><p style="display: none">{READER_COMMENT}</p><p>{SECOND_PARAGRAPH}</p></div>',
    "scripts": (
        f'<title>T</title><div><p>{FIRST_PARAGRAPH}<script>a="</p>"</script></p><!-- <p>x</p> --><style>p{{}}</style><p>{SECOND_PARAGRAPH}'
    ),
    "unclosed": f"<div><p><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND_PARAGRAPH}</b></div></span></p>",
    "page state": f'<body class="comments-open"><div class="layout has-sidebar"><div>{BODY}</div></div>',
    "unnamed notice": f"<div><p>We use cookies, sadly, to count you.</p></div><div>{BODY}</div>",
    "form around the page": f'<form><ul>{LINKS}</ul><div id="content">{BODY}</div><input name="q"></form>',
    "wrapper named after its sidebar": (
        f'<style>{"p{margin:0}" * 99}</style><div class="sidebar-left"><main>{BODY}</main></div><footer>{READER_COMMENT * 3}'
    ),
    "titled comments inside": f"<article>{BODY}<div><h3>1 Kommentar</h3><div><b>Jo</b><p>{READER_COMMENT}</p></div></div>",
    "signed comments, no headline": f"<div>{BODY}</div><ol>{f'<li><cite>Jo</cite><p>{READER_COMMENT}</p>' * 40}</ol>",
    "no markup": f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_article_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("shape", ARTICLE_STRUCTURES)
@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_extracts_exact_article_from_at_least_90_percent_of_generated_pages(
    style, shape
):
    pages = [
        generate_page(random.Random(seed), style, shape) for seed in range(100, 140)
    ]
    assert sum(
        extract_article_text(page.html) == page.article for page in pages
    ) >= 0.9 * len(pages)


def test_steps_and_section_titled_comments_are_not_treated_as_comment_threads():
    steps = f"<div><div><b>Step 1</b><p>{FIRST_PARAGRAPH}</p></div><div><b>Step 2</b><p>{SECOND_PARAGRAPH}</p></div></div>"
    page = f"<div><h1>Tea</h1>{BODY}{steps}<section><h2>Comments</h2>{BODY}</section></div>"
    assert (
        extract_article_text(page)
        == f"Tea {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Step 1 {FIRST_PARAGRAPH} Step 2 {SECOND_PARAGRAPH} Comments {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_title_tag_distinguishes_headline_from_site_name():
    article = f"<div><h2>Tea at dawn</h2><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>"
    page = f"<title>Tea at dawn | Site</title><div><h1>Site</h1><ul>{LINKS}</ul>{article}<div>Imprint</div></div>"
    assert (
        extract_article_text(page)
        == f"Tea at dawn {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_preserves_short_blocks_headings_lists_and_inline_links():
    page = (
        f'<form><article><header><h1>Tea</h1><p>By a writer</p></header><p>{FIRST_PARAGRAPH} See <a href="/">this</a>.</p>'
        f"<h2>Cups</h2><ul><li>One<li>Two</ul><blockquote>No.</blockquote><p>{SECOND_PARAGRAPH}</p></article></form>"
    )
    assert (
        extract_article_text(page)
        == f"Tea {FIRST_PARAGRAPH} See this. Cups One Two No. {SECOND_PARAGRAPH}"
    )


def test_html_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<p> un<b>bro</b>ken &amp;lt; &#233;&#x1F43E; &lt;p&gt;\n\t end </p>"
    assert extract_article_text(page) == "unbroken &lt; é🐾 <p> end"


def test_preserves_div_paragraphs_of_very_different_lengths():
    page = f"<div>Menu</div><div><div>Yes.</div><div>{READER_COMMENT}</div><div>No.</div></div>"
    assert extract_article_text(page) == f"Yes. {READER_COMMENT}No."


def test_prefers_text_under_headline_to_longer_unlabelled_comment_thread():
    comment_thread = f"<div><b>Someone</b><p>{FIRST_PARAGRAPH}</p></div>" * 5
    assert (
        extract_article_text(
            f'<div class="a"><h1>Tea</h1>{BODY}</div><div class="b">{comment_thread}</div>'
        )
        == f"Tea {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_link_density_outweighs_content_score():
    teasers = f'<div>{f"<p><a href=/>{READER_COMMENT}</a></p>" * 5}</div>'
    assert (
        extract_article_text(f'{teasers}<div class="x">{BODY}</div>')
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(max_examples=500, deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "<div>" * 20_000 + FIRST_PARAGRAPH,
        BODY * 10_000,
        BODY,
        BODY,
    ]
    pages_df = add_conflicting_columns(
        documents(spark, ["replaced"] * 7, [None, 1, 2, 3, 4, 5, 5], html=pages)
    )
    body_text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    actual = [row["text"] for row in collect_records(extract_main_text(pages_df))]
    assert actual == [
        "",
        "",
        FIRST_PARAGRAPH,
        " ".join([body_text] * 10_000),
        body_text,
        body_text,
        "",
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, small):
    pages = collect_records(spark.read.parquet(f"{small}/pages.parquet"), "page_id")
    for page, actual in zip(
        pages, collect_records(page_texts(spark, small), "page_id"), strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected_text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": expected_text,
            "n_chars": len(expected_text),
        }
