"""Tests for main-text extraction on synthetic HTML pages."""

from html import escape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tickertone.llm.extraction import select_content, with_main_text
from tickertone.llm.html_blocks import parse_blocks

MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News, views.", "Sport")
    )
    + "</ul>"
)
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><p>{noise}</header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    '</header>{body}<aside>{noise}</aside><footer>{noise}</footer><section id="comments">{comments}</section></article>'
    "</main><form><p>{noise}<button>Send.</button></form><footer>{noise}</footer>",
    "named": '<div class="cookie-notice">{noise}</div><div class="page has-sidebar"><div class="post"><h1>{title}</h1>'
    '<div class="text">{body}<div class="adSlot">{noise}</div></div></div><div id="sidebar"><p>{noise}</div>'
    '<div class="comments">{comments}</div></div>',
    "unnamed": '<div class="k">{menu}</div><div class="q">{noise}</div><div class="w"><h1>{title}</h1>{body}</div>'
    '<div class="z">{comments}</div><div class="y"><p>{noise}</p></div>',
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</table></form>",
}


def extract_main_text(html):
    return [block.text for block in select_content(parse_blocks(html), 0.45)]


@pytest.mark.parametrize("paragraphs", [1, 3, 30])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, paragraphs):
    rng = Random(paragraphs)
    texts = [generate_prose(rng, rng.randint(15, 28)) for _ in range(paragraphs)]
    body = "".join(f"<p>{text}</p>" for text in texts)
    body += "<h2>Part two</h2><ul><li>one<li>two</ul><blockquote><p>So.</blockquote><table><tr><td>7<td>8</table>"
    comments = "".join(
        f"<div><b>Reader</b><p>{generate_prose(rng, 25)}</p></div>" for _ in range(12)
    )
    page = LAYOUTS[layout].format(
        title="A title",
        body=body,
        menu=MENU,
        noise=generate_prose(rng, 12),
        comments=comments,
    )
    assert extract_main_text(page) == [
        "A title",
        *texts,
        "Part two",
        "one",
        "two",
        "So.",
        "7",
        "8",
    ]


def test_ratios_identify_article_without_heading_or_class_hints():
    rng = Random(1)
    texts = [generate_prose(rng, 28) for _ in range(4)]
    comments = "".join(
        f'<div class="v"><p>{generate_prose(rng, 20)}</p></div>' for _ in range(20)
    )
    body = "".join(f'<p>{text}</p><div class="u">Buy now.</div>' for text in texts)
    assert (
        extract_main_text(
            f'<div>{MENU}</div><div class="w">{body}{MENU}</div>{comments}<p>{generate_prose(rng, 9)}'
        )
        == texts
    )


@pytest.mark.parametrize(
    "page",
    [
        '<div class="w"><div>{0}</div><h2>{1}</h2><div>{2}</div></div><div class="x">{noise}</div>',
        '<div class="w">{0}<br><br>{1}<br>\n<br/>{2}</div><div class="x">{noise}</div>',
        "<table><tr><td>{noise}<td><p>{0}<h2>{1}</h2><p>{2}</table>",
        '<article><div class="lead"><p>{0}</div><h2>{1}</h2><div class="rest"><p>{2}<div>{noise}</div></div></article>',
        "<article><p>{0}<p>{1}<p>{2}</article><div><article><p>{2}{2}{2}</article><article><p>{noise}</article></div>",
    ],
    ids=["div paragraphs", "line breaks", "columns", "lead", "comments as articles"],
)
def test_extracts_article_without_top_level_heading(page):
    rng = Random(2)
    texts = [
        generate_prose(rng, 20),
        "Part two",
        generate_prose(rng, 120).replace("\n", " "),
    ]
    assert (
        extract_main_text(page.format(*texts, noise=generate_prose(rng, 12))) == texts
    )


MISLEADING_LAYOUTS = {
    "comments in a list": "<div><div class=w><h1>T</h1>{body}</div><div class=z><ol>{items}</ol></div></div>",
    "comments under a heading": "<article><h1>T</h1>{body}<h3>Comments (12)</h3><ul>{items}</ul></article>",
    "comments in a section": "<article><h1>T</h1>{body}<section><div><h3>2 responses</h3></div><p>{noise}</article>",
    "comments as inner articles": "<article><h1>T</h1>{body}<section><article><p>{noise}</article></section></article>",
    "one long comment": "<div><div class=w><h1>T</h1>{body}</div><div class=z><p>{essay}</div></div>",
    "class of a feature": '<div><h1>T</h1><div class="entry-content has-comments">{body}</div></div>',
    "class of a topic": '<article class="post category-social tag-ads"><h2>T</h2>{body}</article>',
    "class of a layout": '<div class="layout with-sidebar"><div><h2>T</h2>{body}</div><div id=sidebar>{noise}</div>',
    "wrapper named for a sidebar": "<div class=content-sidebar><article><h1>T</h1>{body}</div><ol id=comments>{items}",
    "form around the page": "<form><div>{menu}</div><div class=c><h2>T</h2>{body}</div></form>",
    "header left open": "<header>{menu}<article><h2>T</h2>{body}</article><footer>{noise}</footer>",
    "adverts within a block": "<article><h1>T<span class=ad>{noise}</span></h1><ins class=adsbygoogle>Buy</ins>{body}",
    "heading of a list of links": "<article><h1>T</h1>{body}<h3>More</h3>{menu}</article>",
    "teaser as an article": "<div><h1>T</h1>{body}</div><div class=z><article><h3>Next</h3><p>{noise}</article></div>",
    "title before the article": "<main><h1>T</h1><article>{body}</article><p>{noise}</main>",
    "alerts": '<article><h1>T</h1>{body}<div aria-hidden="true"><p>{noise}</div><p role=alert>{noise}</article>',
    "a site's own tags": "<site-nav>{noise}</site-nav><cookie-bar><p>{noise}</cookie-bar><h1><my-b>T</my-b></h1>{body}",
    "heading with an anchor": '<article><h1 id="social-media-ads">T</h1>{body}</article>',
}


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_exact_article_despite_misleading_markup(layout):
    rng = Random(3)
    texts = [generate_prose(rng, 28) for _ in range(4)]
    items = "".join(
        f"<li><b>Reader</b><p>{generate_prose(rng, 25)}</p><a href=#r>Answer</a></li>"
        for _ in range(12)
    )
    boilerplate = {
        "menu": MENU,
        "items": items,
        "noise": generate_prose(rng, 25),
        "essay": generate_prose(rng, 400),
    }
    page = MISLEADING_LAYOUTS[layout].format(
        body="".join(f"<p>{text}</p>" for text in texts), **boilerplate
    )
    assert extract_main_text(page) == ["T", *texts]


def test_keeps_article_text_after_comment_count_heading():
    text = generate_prose(Random(4), 28)
    assert (
        extract_main_text(
            f"<div class=notice>{text}</div><article><h1>T</h1><h4>3 comments</h4><p>{text}"
        )[-1]
        == text
    )


def test_html_parsing_matches_browser_behavior():
    html = (
        '<title>T</title><style>p{}</style><script>var a = "</p><p>no";</script><!-- <p>no -->'
        '<P title="a>b">A&amp;B &lt;i&gt;&#233;&nbsp;&amp un<b>bro</b>ken<br>\n line 1 < 2<span hidden>no</span>'
        "<p>open <a href=x>link</a><svg><text>no</text></svg>"
        '<div style="display: none"><div>no</div>no</div>end<p class="cut'
    )
    assert [block.text for block in parse_blocks(html)] == [
        "A&B <i>é & unbroken line 1 < 2",
        "open link",
        "end",
    ]


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "<p>",
    "<div",
    "</div>",
    "<li hidden>",
    "<a href>",
    "<!--",
    '="',
    "x. ",
    "&#",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        text == text.strip() != "" for text in extract_main_text("".join(fragments))
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_prose(Random(seed), 20) for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><article></article><footer>All ours.</footer>": "",
        "Just \U0001f600 text": "Just \U0001f600 text",
        "<div>" * 20_000 + "Deep.": "Deep.",
        f"<p>&#{'9' * 5000};</p>": "�",
        "".join(f"<p>{escape(text)}" for text in paragraphs): "\n\n".join(paragraphs),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, "html string", zip([*cases] * 2)), "text", "n_chars"
    )
    actual = with_main_text(pages_df).select("text", "n_chars").collect()
    assert (
        list(map(tuple, actual)) == [(text, len(text)) for text in cases.values()] * 2
    )
    assert with_main_text(create_df(spark, "html string", [])).collect() == []
