"""Main text of pages without an article element, with broken markup and of great length; all pages are made up."""

import time

import pytest

from leadforge.llm import main_text

PARAGRAPH = "A paragraph of the article, with a few words more. " * 6


@pytest.mark.parametrize("name", ["commentlist", "comment-body", "post-comments", "sidebar-right", "cookie-bar", "site-notice", "newsletter-box"])
def test_blocks_named_like_furniture_are_left_out(name):
    page = f"<body><div class=story><p>{PARAGRAPH}<p>{PARAGRAPH}</div><div class='{name} box'><p>Others say this. At length.</div></body>"
    assert main_text.main_text(page) == f"{PARAGRAPH.strip()}\n{PARAGRAPH.strip()}"


@pytest.mark.parametrize("name", ["has-sidebar", "content-sidebar-wrap", "comments-open", "sidebar-main"])
def test_names_of_what_holds_the_article_hide_nothing(name):
    assert main_text.main_text(f"<body><div class='{name}'><p>{PARAGRAPH}</div></body>") == PARAGRAPH.strip()


@pytest.mark.parametrize("rest", ["<!-- hidden <p>hidden", "<p title='hidden>hidden", "<script>hidden</scripty>", "<!doctype hidden", "<style>hidden<p>"])
def test_markup_that_is_never_closed_is_no_text(rest):
    assert main_text.main_text(f"<p>{PARAGRAPH}</p>{rest}") == PARAGRAPH.strip()


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<p x='", "<div><p>", "<li><ul>", "<td><i></td>", "<title>", "&amp", "<p a=b>x</b>"])
def test_work_on_broken_pages_grows_with_their_length(piece):
    """Work that grew with the square of the length would take hours."""
    began = time.monotonic()
    main_text.main_text(piece * (3_000_000 // len(piece)))
    assert time.monotonic() - began < 60


def test_every_page_has_a_row(spark):
    rows = [(1, "u", f"<p>{PARAGRAPH}"), (1, "u", f"<p>{PARAGRAPH}"), (2, None, None), (None, "v", "")]
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, text string")
    text = PARAGRAPH.strip()
    assert sorted(map(tuple, main_text.extract_main_text(pages).collect()), key=str) == sorted(
        [(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str
    )
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
