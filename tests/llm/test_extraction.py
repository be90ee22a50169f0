"""Tests for main-text extraction on synthetic HTML pages, including deliberately malformed ones."""

import random

import pytest

from colsight.llm.extraction import extract_text, select_blocks
from colsight.llm.html_blocks import Page
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame

FIRST, SECOND, THIRD, REMARK = (
    generate_prose(random.Random(seed), 60) for seed in range(4)
)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"


def extract(markup: str) -> str:
    return " ".join(select_blocks(Page(markup)))


def test_finds_article_by_ratios_without_semantic_markup():
    page = f"""
        <div>{MENU}</div><div><p>We use cookies.</p></div>
        <div><h1>Title</h1><p>{FIRST}<p>Yes.<ul><li>one<li>two</ul><p>{SECOND}</p>
            <table><tr><td>3<td>4</table></div>
        <div class="k3"><div class="k4"><p>First!</div><div class="k4"><p>Yes, thanks.</div></div>
        <div>All rights reserved.</div>"""
    assert extract(page) == f"Title {FIRST} Yes. one two {SECOND} 3 4"


def test_keeps_individually_wrapped_paragraphs_together():
    wrapped = "".join(
        f'<div class="t"><p>{text}</p></div>' for text in (FIRST * 5, "No.", THIRD)
    )
    assert (
        extract(f"<div>Log in</div><div>{wrapped}</div>") == f"{FIRST * 5} No. {THIRD}"
    )


def test_headline_distinguishes_unmarked_article_from_unmarked_comments():
    comments = f'<div class="c3"><b>someone</b><p>{REMARK}</p></div>' * 3
    page = f"<div class=c1><h1>Title</h1><p>{FIRST}<p>{SECOND}</div><div class=c2>{comments}</div>"
    assert extract(page) == f"Title {FIRST} {SECOND}"


def test_extracts_sibling_headline_and_body_from_wrapper_with_sidebar_class():
    page = f"""<div class="content-sidebar-wrap"><main><div><h1>Title</h1></div>
        <div><p>{FIRST}<p>{SECOND}</div></main><div class="sidebar"><article>{THIRD}</div></div>"""
    assert extract(page) == f"Title {FIRST} {SECOND}"


def test_keeps_longest_cell_of_table_layout():
    page = f"<table><tr><td>{MENU}<td><h2>Title</h2><p>{FIRST}<p>{SECOND}<td><p>Buy now</table>"
    assert extract(page) == f"Title {FIRST} {SECOND}"


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<!DOCTYPE html><head><title>{FIRST}</title><style>p {{}}</style></head>
        <body class="sidebar"><header>{FIRST}</header><div class="has-sidebar"><main>
        <article><header><h1>Title</h1><p>By someone</header>
            <p>Short<span class="ad">buy <span>this</span> now</span> text.<button>Like</button>
            <div class="topAdvert">{SECOND}</div><p hidden>{THIRD}</p>{MENU}
            <form><p>{THIRD}</form><p>A <a href="/x">link</a> stays, in a sentence.</article>
        <section id="comments"><article><p>{REMARK}</article></section></main>
        <aside><p>{SECOND}</aside></div><footer>{THIRD}</footer>"""
    assert extract(page) == "Title Short text. A link stays, in a sentence."


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{story}</article>',
        '<div class="app sidebar-open">{menu}<article>{story}</article></div>',
        '<div class="page-with-ads"><div>{story}</div><div class="sidebar">{remark}</div></div>',
        '<div class="ad-supported"><div class="blog-widget">{story}</div></div><p>Imprint',
        "<form>{menu}<div>{story}</div><footer>{remark}</footer></form>",
        '<div aria-hidden="true"><main>{story}</main></div><div role="dialog">{remark}</div>',
        '<nav><ul><li><a href="/">Home</a><main>{story}</main>',
        "<article><article>{story}</article></article>",
    ],
)
def test_finds_article_inside_misleading_wrapper(layout):
    page = layout.format(story=STORY, menu=MENU, remark=REMARK)
    assert extract(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    ("layout", "item"),
    [
        (
            "<article>{story}<div>{items}</div></article>",
            "<article><h1>Re</h1>{}</article>",
        ),
        (
            "<article>{story}</article><section>{items}</section>",
            "<article><p>{}</article>" * 20,
        ),
        ("<div>{story}</div><div class=more>{items}</div>", "<article><p>{}</article>"),
        (
            "<article>{story}<div><h3>2 Comments</h3>{items}</div></article>",
            "<div><p>{}</div>",
        ),
        ("<div>{story}</div><div><h2>Kommentare</h2>{items}</div>", "<p>{}" * 20),
        ("<article>{story}<ol class=commentlist>{items}</ol></article>", "<li>{}"),
        ("<article>{story}{items}</article>", "<div role=alert>{}</div>"),
        (
            "<div class=header><h1>Site</h1>{items}</div><article>{story}</article>",
            "<p>{}" * 2,
        ),
    ],
)
def test_removes_comments_teasers_and_notices(layout, item):
    page = layout.format(story=STORY, items=2 * item.replace("{}", REMARK))
    assert extract(page) == f"Title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div><section>{story}</section><section><p>The end.</section></div><div>Imprint</div>",
        "<div><div class=part>{story}</div><div class=x>Buy</div><div class=part><p>The end.</div>",
        "<div>{story}<div><div><div><blockquote>The</blockquote></div></div></div><p>end.</div>",
        "<article>{story}<h2 class=section-header>The</h2><h2><a href=#end>end.</a></h2></article>",
        "<article>{story}<section><header><h2>The end.</h2>By someone</header></section></article>",
        '<article>{story}<pre>The <span class="token comment">end.</span></pre></article>',
    ],
)
def test_keeps_short_article_sections(layout):
    assert extract(layout.format(story=STORY)) == f"Title {FIRST} {SECOND} The end."


@pytest.mark.parametrize(
    "layout",
    [
        "<main><header><h1>Title</h1>By someone</header><div>{body}</div></main>",
        "<div><div class=post-header><h1>Title</h1></div><div>{body}</div></div>",
        "<article><header><div class=header-inner><h2>Title</h2></div></header>{body}</article>",
        "<article><div class=banner><h1>Title</h1></div>{body}<aside><h1>More</h1></aside>",
        '<div><h1><a href="/">Site</a></h1></div><div><h1><a href="/a">Title</a></h1>{body}</div>',
    ],
)
def test_keeps_title_regardless_of_position(layout):
    assert (
        extract(layout.format(body=f"<p>{FIRST}<p>{SECOND}"))
        == f"Title {FIRST} {SECOND}"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<body>{story}<p>© 2020 Example. All rights reserved.",
        "<article>{story}<div>Advertisement</div><div><h3>More stories</h3>{menu}</div></article>",
        "<div>{story}<label>Email <input></label><h3>3 Comments</h3><div><p>{remark}</div></div>",
        "<div><div class=cookiebar>{remark}</div>{story}<div id=sitefooter>{remark}</div></div>",
        "<div><div class=row>{menu}</div><div class=row>{story}</div><div class=row><p>Imprint",
    ],
)
def test_removes_labels_and_legal_notices(layout):
    page = layout.format(story=STORY, menu=MENU, remark=REMARK)
    assert extract(page) == f"Title {FIRST} {SECOND}"


def test_keeps_article_paragraphs_that_resemble_boilerplate():
    page = f"<div>{STORY}<p>Advertisement<p>Copyright 2020 Example.</div>"
    assert (
        extract(page) == f"Title {FIRST} {SECOND} Advertisement Copyright 2020 Example."
    )


def test_keeps_lead_paragraph_between_headline_and_body():
    page = f"""<div><h1>Title</h1><div class=a>By someone</div><div class=b>In short.</div>
        <div class=c><p>{FIRST}<p>{SECOND}</div></div>"""
    assert extract(page) == f"Title In short. {FIRST} {SECOND}"


def test_keeps_short_top_level_divs_only_between_long_divs():
    parts = ["Example News", FIRST, "No.", SECOND, "Imprint"]
    assert (
        extract("".join(f"<div>{part}</div>" for part in parts))
        == f"{FIRST} No. {SECOND}"
    )


def test_keeps_article_headings_that_resemble_boilerplate():
    page = f"""<article><header><div><h1>Title</h1></div></header><p>{FIRST}
        <h2 id="related-work">Related work</h2><p>{SECOND}<h2>Comments</h2><p>{THIRD}</article>"""
    assert extract(page) == f"Title {FIRST} Related work {SECOND} Comments {THIRD}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just text, 1 < 2", "just text, 1 < 2"),
        (
            "<P>a&amp;lt;b &#233;&#xE9; &copy;&nbsp;\n x<BR/>y<b>z</b>",
            "a&lt;b éé © x yz",
        ),
        (
            '<script>var end = "</p>";</SCRIPT><p title="a > b">kept<!-- <p>not -->',
            "kept",
        ),
        ("<form><nav>menu</nav><article>in a form</article>Search</form>", "in a form"),
        ("<div class=a>same.</div><div class=b>same.</div>", "same. same."),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<div class=header><h1>Site</h1><p>A motto.</div>", ""),
        ('<div><a href="/">Home</a></div><div>A bare text.</div>', "A bare text."),
        ("</div></p>stray<p class='never closed", "stray"),
        ("text<script>never closed", "text"),
        pytest.param("&#" + "9" * 9000 + ";", "�", id="huge reference"),
        pytest.param(
            "<div>" * 30_000 + "deep" + "<a " * 30_000, "deep", id="deep nesting"
        ),
    ],
)
def test_handles_markup_edge_cases(markup, text):
    assert extract(markup) == text


def test_fuzzed_markup_yields_whitespace_normalized_text():
    rng = random.Random(1)
    tags = "p div h1 header article nav form a span li td tr svg br main button script".split()
    tags += ["body", "pre", "section", "h2"]
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        *"<>&' \nxy" * 3,
    ]
    fragments += [
        "<h2>Comments",
        "</h2>",
        "<h3>2 Comments",
        "<div class=ad>",
        "<a href=#>",
        FIRST,
    ]
    for _ in range(3000):
        text = extract("".join(rng.choices(fragments, k=rng.randrange(40))))
        assert text == " ".join(text.split())


def test_extract_text_preserves_rows_and_other_columns(spark):
    long_page = f"<nav>{MENU}</nav>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None, "old"),
        (None, "", "old"),
        (3, long_page, None),
        *[(4, "<p>a", "old")] * 2,
    ]
    pages = with_conflicting_columns(
        frame(spark, rows, "page_id bigint, html string, text string")
    )
    expected = [(1, ""), (None, ""), (3, " ".join([FIRST] * 5000)), (4, "a"), (4, "a")]
    assert_rows(
        extract_text(pages),
        [(*row, *["kept"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )
