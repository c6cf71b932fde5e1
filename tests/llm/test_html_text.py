"""Test full article extraction from layouts with and without semantic tags or class names. The pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxbeat.llm.corpus import read_table
from rxbeat.llm.html_text import extract_main_text, smooth, upper_cluster_mask
from rxbeat.llm.queries import page_texts
from tests.llm.corpora import TextGenerator

LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}</header>{body}"
    "<footer>{note}</footer></article><section id=comments>{comments}</section></main><aside><p>{long}</aside>",
    "named": "<div class=cookieNotice>{long}</div><div id=top-menu>{menu}</div><div class='page has-sidebar'>"
    "<div class=post>{title}{start}<div class=ad>{long}</div>{end}</div><div class=sidebar><p>{long}</div></div>",
    "nameless": "<div><div>{menu}</div><div>{note}</div><div>{title}{body}</div><div>{comments}</div></div>",
    "scrambled": "<div class=x1>{menu}</div><div class=k9>{note}<button>OK</button></div><div class=q2><div class=z4>"
    "{title}<div class=m5>{body}</div></div><div class=c7><h3>More</h3>{menu}<p>{note}</div></div>"
    "<div class=r3>{comments}</div><div class=f8>{note}</div>",
    "sections": "<div>{menu}</div><div>{title}<section>{start}</section><section>{end}</section></div>{note}",
    "table": "<table><tr><td colspan=2>{note}<tr><td>{menu}<td>{title}{body}<tr><td colspan=2>{note}</table>",
    "in a form": "<form><div>{menu}</div><div>{title}{body}</div><label>Name</label><input></form>",
    "flat": "{menu}{title}{body}<div>{note}</div>",
    "main": "<div>{note}</div><main>{title}{body}{menu}<form><p>{note}</form><div>{comments}</div></main>",
    "head box": "<div>{menu}</div><div class=post-header>{title}</div><div class=text>{body}</div><div>{note}</div>",
    "tagged": "<article class='post has-comments'>{title}{start}<span class=ad>{note}</span>{end}</article>{comments}",
    "teasers": "<article><p>{note}</article><article>{title}{body}</article><article><p>{long}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "lengths", [(8, 1, 5, 0, 12, 0), (3, 2), (9,), (0, 200, 1, 1, 0, 0, 0, 2)]
)
def test_extracts_full_article_without_boilerplate(layout, lengths):
    gen = TextGenerator(len(lengths))
    title = gen.sentence(5)
    paragraphs = [gen.prose(length) or "Yes." for length in lengths]
    blocks = [f"<p>{text}</p>\n" for text in paragraphs]
    comment_template = "<div><div><a href=/u>{}</a> <span>2 days ago</span></div><p>{}</p><a href=#>Reply</a></div>"
    body = LAYOUTS[layout].format(
        title=f"<h1>{title}</h1>",
        body="".join(blocks),
        start="".join(blocks[: len(blocks) // 2]),
        end="".join(blocks[len(blocks) // 2 :]),
        menu="<ul>"
        + "".join(f"<li><a href=/{word}>{word}</a>" for word in gen.words(6))
        + "</ul>",
        note=gen.sentence(12),
        long=gen.prose(6),
        comments="".join(
            comment_template.format(gen.sentence(1), gen.prose(3)) for _ in range(5)
        ),
    )
    page = f"<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>'</p>'</script></head><body>{body}"
    assert extract_main_text(page).split("\n") == [title, *paragraphs]


@pytest.mark.parametrize(
    "box",
    ["<div>{1}</div>", "<div class=c{0}><p>{1}</div>", "<div><div><p>{1}</div></div>"],
)
@pytest.mark.parametrize("lengths", [(40, 40, 40), (40, 400, 2, 40)])
def test_extracts_full_article_with_one_container_per_paragraph(box, lengths):
    gen = TextGenerator(3)
    paragraphs = [gen.sentence(length) for length in lengths]
    first, *rest = (
        box.format(*indexed_paragraph) for indexed_paragraph in enumerate(paragraphs)
    )
    advert = f"<div class=ad>{gen.prose(4)}</div>"
    comments = f"<div><p>{gen.prose(3)}</div>" * 3
    page = f"<div><h1>Title</h1>{first}{advert}{''.join(rest)}<div>{comments}</div></div><div>{gen.prose(3)}</div>"
    assert extract_main_text(page).split("\n") == ["Title", *paragraphs]


def test_prefers_short_article_over_long_unlabelled_comments():
    comments = "".join(f"<div><p>{TextGenerator(n).prose(4)}</div>" for n in range(6))
    page = f"<div><h1>Closed today</h1><p>The shop is closed.<p>Back on Monday.</div><div>{comments}</div>"
    assert (
        extract_main_text(page) == "Closed today\nThe shop is closed.\nBack on Monday."
    )


def test_keeps_lead_in_headline_container_and_drops_site_name():
    lead, *body = (TextGenerator(n).prose(4) for n in range(4))
    body_html = "<div><p>" + "<p>".join(body) + "</div>"
    assert extract_main_text(f"<div><h1>Title</h1><p>{lead}</div>{body_html}").split(
        "\n"
    ) == ["Title", lead, *body]
    titled_html = body_html.replace("<p>", "<h2>Title</h2><p>", 1)
    assert extract_main_text(f"<div><h1>Site</h1></div>{titled_html}").split("\n") == [
        "Title",
        *body,
    ]


def test_handles_block_elements_entities_and_whitespace():
    page = """<article><h1>Caf&eacute; &amp; bar</h1>
        <p>One <b>bo</b>ld,\n\t <a href=x>linked</a> word &#8364;5 &lt;b&gt;
        <p hidden>unseen<p>Two<br>lines<!-- no --><script>no()</script><ul><li>first<li>second</ul>
        <p><a href=y>A source</a></p><table><tr><td>a<td>b</table><blockquote><p>Quoted.</blockquote></article>"""
    lines = [
        "Café & bar",
        "One bold, linked word €5 <b>",
        "Two",
        "lines",
        "first",
        "second",
        "A source",
        "a",
        "b",
    ]
    assert extract_main_text(page).split("\n") == [*lines, "Quoted."]


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<html></html>",
        "<nav><p>Home</nav><footer>Bye",
        "<a href=x>Link</a>",
        "<![x]>",
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert extract_main_text(page) == ""


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.log1p([1, 2, 1, 0, 1, 300, 400, 3, 350, 500, 1, 0, 2, 1])
    assert np.flatnonzero(upper_cluster_mask(ratios)).tolist() == [5, 6, 8, 9]
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios))).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_large_page_with_unclosed_tags_is_fully_parsed():
    assert (
        extract_main_text(
            "<div>" * 20_000 + "<p><b><i>Some words here.</u>" * 20_000
        ).count("\n")
        == 19_999
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                "text ",
                "long " * 30,
                "&",
                "<",
                "<!--",
                "<![",
                " ",
                "<br/>",
                "<a href=x>",
                "<div class=a>",
            ]
        )
        | st.builds(
            "<{}{}>".format,
            st.sampled_from(["", "", "/"]),
            st.sampled_from(
                "p div h1 li td tr a b nav form main article section button svg script body".split()
            ),
        ),
        min_size=5,
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_main_text("".join(fragments)).split("\n")
    )


def test_extracts_article_blocks_from_every_sample_page(spark, sample):
    pages = (
        page_texts(spark, sample)
        .join(read_table(spark, sample, "pages"), "page_id")
        .collect()
    )
    assert pages
    for page in pages:
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("</?b>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        assert page.text == "\n".join(" ".join(words) for words in blocks if words)
        assert page.n_chars == len(page.text)
