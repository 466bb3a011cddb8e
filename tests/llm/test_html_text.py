"""Tests for HTML text extraction. The pages are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmart.llm import queries
from hearthmart.llm.html_text import extract_text, extract_visible_text
from tests.compare import assert_same_rows, rows
from tests.llm.made_up import table

HTML_TO_TEXT_CASES = {
    "a <b> b</b><i>c </i>\n d": "a bc d",
    "<h1>T</h1>x<div>a</div><div><p>b<p>c</div>d<br>e<br><br>f<br>": "T\n\nx\na\n\nb\n\nc\n\nd\ne\n\nf",
    "<h1>a<h2>b</h1>c</p>d</br>e</span>": "a\n\nb\n\nc\n\nd\ne",
    "<pre>\n a\n\n  b <b>c</b></pre>d": " a\n\n  b c\n\nd",
    "1 < 2 &amp;amp; &copy &#x1F600;&nbsp;&nbsp;&unknown;": "1 < 2 &amp; © 😀  &unknown;",
    "<A title='a>b' href=x>c</A><!-- <p>d --><!DOCTYPE e><?f?>g<a href='": "cg",
    '<head><title>a<b></title><style>b</style><script>"</p>"</SCRIPT ><meta>c<body>d</html>e': "cde",
    "<p hidden>a<p>b<span style='DISPLAY: none !important'>c</span><template><p>d</template>e": "be",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<details><summary>a</summary>b<p>c</details><details open>d</details><dialog>e</dialog>": "a\nd",
    "<svg><title/><desc>a</desc></svg>b<noscript>c</noscript><textarea><i>&lt;</textarea>": "b<i><",
    "<ul><li>a<li hidden>b<li>c<ol start=9><li>d<br>e<li>f</ul>g": "- a\n- c\n  9. d\n     e\n  10. f\n\ng",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>": "a\n    b\nc\n\n    d\n\n    e",
    "<table><tr><th>Name<th>N<tr><td>食事<td>10<tr><td><td>2</table>": "Name  N\n食事  10\n      2",
    "<table><td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>d<td>e</table>": "a  b   c\n   bb\n   d      e",
    "<table>x<caption>c</caption><tfoot><td>z<tbody><td>a<td><table><td>1<td>2</table></table>": "x\nc\na  1  2\nz",
    "<td>a</td><tr>b": "ab",
}


@pytest.mark.parametrize(("markup", "text"), HTML_TO_TEXT_CASES.items())
def test_extracts_visible_text(markup, text):
    assert extract_visible_text(markup) == text


TAGS = "p div b a ul ol li dl dd h1 pre br table tr td th tbody tfoot caption blockquote select option button".split()


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=60
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(tags):
    text = extract_visible_text(
        "".join(f"<{slash}{tag}>w{n};" for n, (slash, tag) in enumerate(tags))
    )
    assert sorted(map(int, re.findall("w([0-9]+);", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<i></p>", f"&#{'9' * 5000};"],
    ids=len,
)
def test_deep_nesting_preserves_all_text(opening):
    assert extract_visible_text(f"{opening}x" * 5000).count("x") == 5000


def test_one_long_cell_does_not_widen_every_row():
    text = extract_visible_text(
        f"<table><td>{'w' * 100_000}<td>end" + "<tr><td>a<td>b" * 1000
    )
    assert "w  end" in text and len(text) < 200_000


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    pages = [(1, "u", "<p>é😀"), (1, "u", "<p>é😀"), (None, None, None), (2, None, "")]
    expected = [
        (1, "u", "é😀", 2),
        (1, "u", "é😀", 2),
        (None, None, "", 0),
        (2, None, "", 0),
    ]
    assert_same_rows(
        extract_text(table(spark, pages, f"{schema}, text int")).collect(), expected
    )
    assert extract_text(table(spark, [], schema)).isEmpty()


def test_preserves_all_body_words_in_sample_pages(spark, small_dir):
    texts = dict(rows(queries.page_texts(spark, small_dir), "page_id", "text"))
    for page_id, markup in rows(
        queries.read_table(spark, small_dir, "pages"), "page_id", "html"
    ):
        words = html.unescape(
            re.sub("<[^>]*>", " ", markup.partition("<body>")[2])
        ).split()
        assert words and re.sub("(?m)^- ", "", texts[page_id]).split() == words
