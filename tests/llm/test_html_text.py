"""Layout of the visible text of small pages."""

from __future__ import annotations

import time

from hypothesis import given
from hypothesis import strategies as st

from nutrispark.llm.html_text import extract_pages, visible_text


def test_blocks_lists_and_tables():
    assert visible_text("<p>one <b>two</b>\n three<p>four<br>five<div>six</div>seven") == "one two three\n\nfour\nfive\n\nsix\nseven"
    assert visible_text("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>") == "- a\n- b\n  1. x\n  2. y\n- c"
    assert visible_text("<table><tr><th>Name<th>Qty<tr><td>apple pie<td>3<tr><td colspan=2>both<tr><td>q<br>r<td>z</table>end") == (
        "Name       Qty\napple pie  3\nboth\nq          z\nr\n\nend")
    assert visible_text("<pre>a\n  b\n\nc</pre>d &amp; &eacute;") == "a\n  b\n\nc\n\nd & é"


def test_invisible_parts():
    page = """<!DOCTYPE html><head><title>t</title><style>p{}</style><script>var t="</p>";</script><body>
        <!-- no --><p hidden>no</p><div style="color:red; display: none"><p>no</div><template>no</template>yes"""
    assert visible_text(page) == "yes"


def test_only_attributes_hide():
    shown = ['class="nav hidden md:flex"', 'title="The hidden costs"', "data-style='display:none'", 'aria-hidden="false"',
             'title="style=display:none"', 'style="display:none; display:block"']
    for attributes in shown:
        assert visible_text(f"<div {attributes}>seen</div>") == "seen", attributes
    for attributes in ["hidden", 'class="a" HIDDEN=""', "style=display:none", "style='color:red;visibility: hidden'", 'title="x"hidden']:
        assert visible_text(f"<div {attributes}>unseen</div>") == "", attributes
    assert visible_text('<table><tr><td title="colspan=2">a<td>b<tr><td>long<td>c</table>') == "a     b\nlong  c"


def test_formulas_and_drawings():
    assert visible_text("<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds") == "so x=2 holds"
    drawing = """<svg viewBox="0 0 9 9"><title>t</title><defs><text>no</text></defs><style>a{}</style><path d="M0"/><g><text x="1">north
        <tspan>side</tspan></text><text>south</text><title/></g></svg>"""
    assert visible_text(f"<p>map {drawing} end") == "map north side south end"
    assert visible_text("<p>a<svg/>b") == "ab"


def test_implied_head_end_and_stray_tags():
    assert visible_text("<head><meta charset=x><p>a</b></i></p></p>b < c <3") == "a\n\nb < c <3"
    assert visible_text("<div>" * 50_000 + "deep") == "deep"


@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "</table>", "<td>", "<tr>", "<li>", "<ul>", "</ul>", "<head>", "<a b='", "word ",
                                 "<pre>", "\n", "<br>", "</td>", "<", "&lt;", "<script>", "</div>", "<div>"]), max_size=30))
def test_never_fails(parts):
    assert "script" not in visible_text("".join(parts))


@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "</table>", "<td>", "<tr>", "<li>", "<ul>", "</ul>", "<b>", "</div>", "<div>"]), max_size=20))
def test_all_visible_words_stay(tags):
    page = "".join(f"{tag}w{i} " for i, tag in enumerate(tags))
    assert sorted(w for w in visible_text(page).split() if w != "-") == sorted(f"w{i}" for i in range(len(tags)))


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "<p>a", "y"), (1, "", None)], "page_id bigint, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in extract_pages(pages).collect()) == [(0, "a"), (1, ""), (1, "")]
    assert extract_pages(pages.limit(0)).count() == 0


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for piece in ("<a x ", "<div title='", "</p ", "<!"):
        assert "seen" in visible_text("<p>seen</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 4
    assert visible_text("a<!-- b > c") == visible_text("a<!-- b") == "a"
