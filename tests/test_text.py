"""Visible text, white space and snippets, checked against the standard-library parser."""

import pytest
from pyspark.sql import functions as F

from leadforge.functions.text import HTML_MARKUP, collapse_ws, html_to_text, strip_ws
from leadforge.operators.probes import extract_text
from tests.html_reference import visible_text

CASES = [
    "a<b>c</b>",
    "<p>Title</p><script>var s = '</p>';</script><p>Body</p>",
    "<NOSCRIPT>hidden</NOSCRIPT><P>Shown</P>",
    "<STYLE>p { color: red }</STYLE>Text",
    "x&nbsp;y &#233; &#xE9; &amp;lt; &copy; &middot; &quot;q&quot;",
    '<a title="a > b" href="/x">link</a> after',
    "<p>before</p><script>never closed <p>lost</p>",
    "<!-- a comment <p>not text</p> -->visible",
    "<!DOCTYPE html><html><head><title>T</title></head><body> \t spaced \n out </body></html>",
    "<div>one</div><div>two</div>",
    "",
    "no tags at all",
    "<p>café — \U0001F600 emoji</p>",
    "<br/>line<br />break",
    "&unknown; & bare ampersand",
    "it&#146;s &#x80;5 &#150 &#8364 next &#0000000000065; &#99999999999999999999; &#xFFFFFFFFFFFFFFFFFFFFF;",
    "&copy 2024 AT&ampT &notit; &notin; &COPY, x&lt&gt &am &# &#x; &",
    "<p title=it's>unquoted</p> <a href=\"x\"\">stray</a> <i a = 'b > c' d>spaced</i>",
]


@pytest.mark.parametrize("html", CASES)
def test_html_to_text_matches_parser(spark, html):
    got = spark.createDataFrame([(html,)], "h string").select(html_to_text(F.col("h")).alias("t")).first().t
    assert got == visible_text(html)


def test_known_examples(spark):
    df = spark.createDataFrame([("a<b>c</b>",), ("&amp;lt;",), ("x&nbsp;&nbsp;y",)], "h string")
    got = [r.t for r in df.select(html_to_text(F.col("h")).alias("t")).collect()]
    assert got == ["a c", "&lt;", "x y"]


def test_markup_of_a_page_is_read_once(spark):
    text = spark.createDataFrame([("a &amp; b",)], "h string").select(html_to_text(F.col("h")).alias("t"))
    assert text._jdf.queryExecution().analyzed().toString().count(HTML_MARKUP) == 1


def test_unicode_white_space(spark):
    s = " \t x   y　\x1f"
    row = spark.createDataFrame([(s,)], "s string").select(
        strip_ws(F.col("s")).alias("a"), collapse_ws(F.col("s")).alias("b")
    ).first()
    assert row.a == s.strip()
    assert row.b == " x y "


def test_extract_text_matches_parser_on_stored_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/fetch_attempts.parquet")
    got = {r.attempt_id: r.site_text for r in extract_text(pages).collect()}
    want = {r.attempt_id: visible_text(r.html) for r in pages.filter("html is not null").collect()}
    assert got == want
