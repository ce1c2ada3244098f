import time

import pytest
from pyspark.sql import functions as F

from liftrank.llm.html_text import extract_main_text, main_text

# Made-up pages.
PROSE = "A long sentence, with some commas, about one thing. And a second one follows it here."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain   words", "plain words"),
        ("<p>One<p>Two &amp;amp; <b>three</b>four</p>", "One Two &amp; threefour"),
        ("<article><h1>T</h1><p><b>a\n b<br><p>c</p></article><footer>f</footer>", "T a b c"),
        ("<article><p>kept</p><div class='user-comments'><p>reply</p></div><form>f</form>tail</article>", "kept tail"),
        ("<script>var t='</p><p>x';</script><style>p{}</style><p>text</p><!-- <p>no</p> -->", "text"),
        ("<p title='a > b'>quoted</p><p>open <script>never closed", "quoted open"),
        ("<ul><li>one<li>two<ul><li>in</ul></ul>", "one two in"),
        ("<p>5 < 6 and &eacute;&#233;&nbsp;x</p>", "5 < 6 and éé x"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div class='layout has-sidebar'><article><p>{PROSE}</p></article><div class='sidebar'>s</div></div>", PROSE),
        (f"<div id=page-with-header><p>{PROSE}</p><div class=share>s</div></div><p>{PROSE[:40]}</p>", f"{PROSE} {PROSE[:40]}"),
        (f"<form id=f><div class='share-on'><main>{PROSE}</main></div></form>", PROSE),
        (f"<article><div class='article-header'><h1>Title</h1></div><p>{PROSE}</p></article>", f"Title {PROSE}"),
        (f"<div class='article-header'><h1>Title</h1></div><p>{PROSE}</p>", f"Title {PROSE}"),
        (f"<div class='post share'><article>{PROSE}</article></div><div class='post share'><article>Short.</article></div>", f"{PROSE} Short."),
        (f"<main><article>{PROSE}</article><div id=comments>{f'<article>{PROSE[:50]}</article>' * 9}</div></main>", PROSE),
        (f"<div class=menu>{'<a href=x>A long name of a page</a> ' * 9}</div><p>{PROSE} <span class=share>Share</span> End.</p>", f"{PROSE} End."),
    ],
)
def test_labels_do_not_remove_what_holds_the_article(page, text):
    assert main_text(page) == text


def test_short_cells_and_items_of_an_article_stay():
    prose = " ".join([PROSE] * 5)
    page = f"<article><p>{prose}</p><ul><li>Tin<li>Zinc</ul><table><tr><td>7<td>12<tr><td>8<td>9</table></article>"
    assert main_text(page) == f"{prose} Tin Zinc 7 12 8 9"


def test_paths_with_little_text_are_dropped():
    rows = "".join(f"<div><span>{w}</span></div>" for w in "abcdefgh")
    page = f"<body><table><tr><td>{rows}</td></tr></table><section><p>{PROSE}</p><p>{PROSE}</p><p>Yes.</p></section></body>"
    assert main_text(page) == f"{PROSE} {PROSE} Yes."


def test_hostile_markup_ends_quickly():
    assert main_text("<a" * 100_000) is not None
    assert main_text("<div>" * 3_000 + "deep") == "deep"
    assert main_text("<p x='" + "<b y=\"" * 5_000) is not None
    began = time.process_time()
    assert main_text("<div>" * 100_000 + "deep" + "<p>x</b></i>" * 50_000).startswith("deep")
    assert main_text("<div>a" * 50_000).startswith("a a")
    assert main_text("<ul><li><table><td>" * 20_000 + "cell") == "cell"
    assert time.process_time() - began < 30


def test_long_attributes_leave_no_trace():
    assert main_text(f'<p title="{"x" * 200_000} > tail">hello world.</p>') == "hello world."
    assert main_text("<p title=it's>one</p><p alt = 'a > b'>two</p>") == "one two"


def test_column(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "x"), (2, None, "y"), (2, "<p>b", "z")], "page_id int, html string, text string")
    assert [r[0] for r in pages.select(extract_main_text(F.col("html"))).collect()] == ["a", "", "b"]
    assert pages.limit(0).select(extract_main_text(F.col("html"))).count() == 0
