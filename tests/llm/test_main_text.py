"""Tests that main text extraction returns the full article without boilerplate. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpusmill.llm.main_text import extract_main_text, extract_main_blocks
from tests.llm.samples import prose
from tests.support import make_df, plan_of, tuples

A, B, C, D = (
    f"{prose(n, 20)}, {prose(n + 10, 15)}, {prose(n + 20, 9)}." for n in range(4)
)
UNRELATED_TEXT = f"{prose(50, 12)}, {prose(51, 6)}."
LINKS_HTML = "".join(f'<li><a href="/{n}">{prose(60 + n, 6)}</a>' for n in range(8))
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
POSTS_HTML = f"<div><b>someone</b><p>{UNRELATED_TEXT}</p></div>" * 4

PAGES = {
    "tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><main><article><h1>Title</h1>"
        f"{ARTICLE_HTML}</article><aside><p>{D}</p></aside></main><footer><p>{UNRELATED_TEXT}</p></footer>",
        ["Title", A, B, C],
    ),
    "class names": (
        f'<div class="page has-sidebar"><div id="cookieNotice"><p>{D}</p></div><div class="post">'
        f'<p>{A}</p><div class="ad-slot">{UNRELATED_TEXT}</div><p>{B}</p></div>'
        f'<div id="comments">{f"<p>{D}</p>" * 9}</div></div>',
        [A, B],
    ),
    "no hints at all": (
        f'<div class="x1"><ul>{LINKS_HTML}</ul></div><div class="x2"><p>{UNRELATED_TEXT}</p></div>'
        f'<div class="x3">{ARTICLE_HTML}</div><div class="x4">{POSTS_HTML}</div><div class="x5">{UNRELATED_TEXT}</div>',
        [A, B, C],
    ),
    "a story in sibling parts": (
        f'<div><div class="t">{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div>'
        f'<div class="t"><p>{D}</p></div></div>',
        [A, B, C, D],
    ),
    "sections of an article": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><section><div>{ARTICLE_HTML * 9}</div>"
        f"</section><section><h2>End</h2><p>Short.</p></section><ul>{LINKS_HTML}</ul></article>{POSTS_HTML}",
        ["Title", *[A, B, C] * 9, "End", "Short."],
    ),
    "a short story under a long thread": (
        '<div class="content-sidebar"><article class="comments-open"><h1>Title</h1><p>Hi.</p>'
        f"</article><div>{POSTS_HTML * 9}</div></div>",
        ["Title", "Hi."],
    ),
    "a list of posts beside the story": (
        f"<div><div>{ARTICLE_HTML * 3}</div><p>{D}</p><ol>{f'<li>{UNRELATED_TEXT}' * 2}</ol></div>",
        [*[A, B, C] * 3, D],
    ),
    "plain sections": (
        f"<main><h1>Title</h1><section>{ARTICLE_HTML * 9}</section><section><p>End.</p></section></main>",
        ["Title", *[A, B, C] * 9, "End."],
    ),
    "boxes as paragraphs": (
        f"<div><div>{A} {B} {C}</div><div>End.</div></div><div><ul>{LINKS_HTML}</ul></div>",
        [f"{A} {B} {C}", "End."],
    ),
    "inline furniture": (
        f'<article><p>{A} <span class="ad">Buy!</span><pre><i class="comment"># why</i></pre>',
        [A, "# why"],
    ),
    "a table layout with line breaks": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{A}<br><br>{B}<tr><td>Copyright</table>",
        [f"{A} {B}"],
    ),
    "a form around everything": (
        f"<form><div><ul>{LINKS_HTML}</ul></div><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
        ["Title", A, B, C],
    ),
    "lists, quotes and links in the story": (
        f'<div><p>{A}<ul><li>one<li>two</ul><blockquote>{B}</blockquote><p><a href="/">all</a>'
        f' <a href="/">links</a></p><table><tr><td>1<td>2</table>tail</div>',
        [A, "one", "two", B, "all links", "1", "2", "tail"],
    ),
    "broken and hidden markup": (
        '<title>t</title><script>x="</p>"</script><article><p title="a>b"><b>Un<i>clo</i>sed<br>'
        "<p> &amp;lt;\n &eacute;&#x41;&nbsp;1 < 2 <!-- <p>no</p> --><p hidden>no<p>yes"
        '<span style="display: none">no</span><button>no</button></div></article><![x[ <script>no',
        ["Unclosed", "&lt; éA 1 < 2", "yes"],
    ),
    "comments under their heading": (
        f"<div><h1>Title</h1>{ARTICLE_HTML}<h2>Comments (4)</h2>{POSTS_HTML}<h2>Leave a reply</h2><p>{D}</div>"
        f"<div><h3>36 responses</h3>{POSTS_HTML * 9}</div>",
        ["Title", A, B, C],
    ),
    "sections about comments": (
        f"<article><h2>Comments</h2><p>{A}<h2>Loops</h2><p>{B}</p>"
        f'<section id="discussion"><p>{C}</section><div class="commentary">{D}</div></article>',
        ["Comments", A, "Loops", B, C, D],
    ),
    "comments as nested articles": (
        f"<article><h1>Title</h1>{ARTICLE_HTML}<div>{f'<article><p>{D}</article>' * 9}</div></article>",
        ["Title", A, B, C],
    ),
    "labels and microdata": (
        f'<main><p>{A}</p><section aria-label="Advertisement">{UNRELATED_TEXT}</section><p>{B}</p>'
        f'<div itemprop="comment"><p>{C}</div><div class="discussion"><p>{D}</div></main>',
        [A, B],
    ),
    "names run together": (
        f'<div class="cookiebar">{D}</div><div><p>{A}</p><div class="adbox">{UNRELATED_TEXT}</div>'
        f'<div class="address">{B}</div></div><div id="usercomments">{ARTICLE_HTML * 9}</div>',
        [A, B],
    ),
    "an article without a headline that allows comments": (
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        [A, B, C],
    ),
    "wrappers around a lesser heading": (
        f'<form><div class="content-sidebar-wrap"><div><h2>Title</h2>{ARTICLE_HTML}</div>'
        f'<div class="sidebar"><h2>More</h2>{UNRELATED_TEXT}</div></div></form>',
        ["Title", A, B, C],
    ),
    "a wrapper below the name of the site": (
        '<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article><h2>Title</h2>'
        f'{ARTICLE_HTML}</article><div class="sidebar">{UNRELATED_TEXT}</div></div>',
        ["Title", A, B, C],
    ),
    "a long form beside a short story": (
        f"<article><h1>Title</h1><p>Hi.</p><form><h3>Write to us</h3>{ARTICLE_HTML}</form></article>",
        ["Title", "Hi."],
    ),
    "a headline in a box of its own": (
        f'<div><div class="x1"><h1>Title</h1></div><div class="x2">{ARTICLE_HTML}</div></div>',
        ["Title", A, B, C],
    ),
    "a short story that the title names": (
        f"<title>Good news | Site</title><div><h1>Good news</h1><p>Hi.</div><div><p>{D}</div>",
        ["Good news", "Hi."],
    ),
    "a box named like an article": (
        '<div class="entry"><div class="entry-header"><h1>Title</h1><p>By someone</div><p>Hi.</div>'
        f'<div class="x1">{ARTICLE_HTML * 3}</div>',
        ["Title", "Hi."],
    ),
    "a list between the parts": (
        f'<div class="t">{ARTICLE_HTML * 3}</div><ul><li>one<li>two</ul><div class="t"><p>{D}</div>',
        [*[A, B, C] * 3, "one", "two", D],
    ),
    "bare cells side by side": (
        f"<table><tr><td>{A} {B}<td>Buy now</table>",
        [f"{A} {B}"],
    ),
    "an article of one word": (
        f"<div>{UNRELATED_TEXT}</div><article><p>Hi.</p></article>",
        ["Hi."],
    ),
    "endless references": (f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000};", ["A \ufffd"]),
    "plain text": ("just  text", ["just text"]),
    "only furniture": (f"<div><ul>{LINKS_HTML}</ul></div><footer>{A}</footer>", []),
    "very deep": ("<div>" * 20_000 + ARTICLE_HTML, [A, B, C]),
    "very long": (f"<article>{ARTICLE_HTML * 5_000}", [A, B, C] * 5_000),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_blocks_from_layout(name):
    html, expected = PAGES[name]
    assert extract_main_blocks(html)[0] == expected


TAGS = """
    <p> </p> <div> </div> <li> <td> <tr> <nav> <h1> <main> <article> <form> <b> </b> <a_href=x>
    <svg> </svg> <header> </header> <!-- &# < <div/> <script>
""".split()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([A, *TAGS])))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    blocks, score = extract_main_blocks("".join(fragments).replace("_", " "))
    assert (
        all(block and block == " ".join(block.split()) for block in blocks)
        and score >= 0
    )


def test_preserves_all_rows_without_shuffle(spark):
    rows = [(1, "u", PAGES["tags"][0])] * 2 + [(2, None, None), (None, "v", "")]
    pages_df = make_df(spark, rows, "pages").withColumns(
        {"blocks": F.lit(1), "score": F.lit("x")}
    )
    result_df = extract_main_text(pages_df)
    assert "Exchange" not in plan_of(result_df)
    assert [row[:3] for row in tuples(result_df)] == [
        (None, "v", []),
        *[(1, "u", PAGES["tags"][1])] * 2,
        (2, None, []),
    ]
    assert extract_main_text(make_df(spark, [], "pages")).count() == 0
